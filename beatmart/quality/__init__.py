"""Data quality checks and audits for the raw tables and marts."""
