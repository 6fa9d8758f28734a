"""Preparation of text corpora for language models.

Each module holds one operator over a table of documents; ``jobs`` applies the
operators to stored tables. Nothing outside this subpackage imports it.
"""
