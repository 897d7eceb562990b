"""Operators for preparing language-model training data.

Each module holds one operator; ``jobs`` applies them to a folder of tables.
Nothing outside this subpackage imports it.
"""
