"""Spark ETL that loads police search, census area and population data into a validated star schema."""

__version__ = "0.1.0"
