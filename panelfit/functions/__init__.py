"""Column-expression helpers: names and paths, durations, R-dump text."""
