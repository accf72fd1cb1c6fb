"""Preparing text for language-model training: filters, duplicates, leaks, privacy, mixing.

Each module is one operator over a table of documents; ``queries`` applies them to stored
tables. Nothing else in the library depends on this package.
"""
