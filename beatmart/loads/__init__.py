"""Jobs that ingest source data into the raw tables and maintain those tables."""
