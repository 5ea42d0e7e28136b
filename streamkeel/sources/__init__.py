"""Readers for tables, topic records, databases and replayed streams."""
