"""Data quality jobs across multiple tables: missing value audits and row count reconciliation."""
