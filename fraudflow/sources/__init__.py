"""Readers for delivered feed lines: landed tables and CSV feed files."""
