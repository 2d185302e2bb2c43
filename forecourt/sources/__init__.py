"""Readers and writers for Parquet, catalog and database tables, CSV exports and models."""
