"""Readers for the input tables and for delivered text files."""

from streamstar.sources.tables import read_table

__all__ = ["read_table"]
