"""Readers for tables, logs, CSV files and databases, and stores for results."""
