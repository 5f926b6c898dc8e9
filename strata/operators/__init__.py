"""Reusable, lazy ``DataFrame -> DataFrame`` operators: relational shaping, aggregation and data quality."""
