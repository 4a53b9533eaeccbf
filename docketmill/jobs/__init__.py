"""Batch entry points. Each job reads input directories, applies operators and publishes its result."""
