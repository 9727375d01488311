"""Spark pipeline for football league data: stored HTML pages to match documents, facts, marts and queries."""

__version__ = "0.1.0"
