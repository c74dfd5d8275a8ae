"""Readers for Parquet tables, paginated web services, workbooks and the load log."""
