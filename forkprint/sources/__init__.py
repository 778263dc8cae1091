"""Readers and writers for source tables, CSV files, downloaded pages and stored results."""
