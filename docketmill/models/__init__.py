"""Statistical models of wins, subjects, durations and filing volumes."""
