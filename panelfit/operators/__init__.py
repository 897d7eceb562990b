"""Relational operators of the prepare, fit and summarize stages."""
