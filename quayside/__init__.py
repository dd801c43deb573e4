"""Bulk table ingestion on Spark: copy tables to files, store the copies safely, and validate them."""

__version__ = "0.1.0"
