"""Readers and writers for the web API, raw and tidy files, the store, lookup tables and databases."""
