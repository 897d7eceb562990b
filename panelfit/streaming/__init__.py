"""Incremental jobs: run report, draw pooling and observation validation."""
