"""Readers and writers for input tables, the lake, the warehouse, SQL databases and text files."""
