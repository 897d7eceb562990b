"""Readers and writers: source tables, model input files, chain output, work lists."""
