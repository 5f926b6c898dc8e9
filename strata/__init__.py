"""strata: a PySpark library that turns raw feeds into bronze, silver and gold tables.

The library is a set of lazy ``DataFrame -> DataFrame`` operators (``strata.operators``),
column expressions (``strata.functions``), readers and a small lake writer
(``strata.sources``), the tournament and sales jobs composed from them
(``strata.plans``) and their streaming variants (``strata.streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
