"""Readers of raw tables and feeds, and the layered lake that stores bronze, silver and gold tables."""
from strata.sources.lake import Lake, RunStamp
from strata.sources.tables import all_text, read_table

__all__ = ["Lake", "RunStamp", "all_text", "read_table"]
