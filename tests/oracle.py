"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import re
from collections import Counter

import duckdb

TABLE_NAMES = (
    "fixture_feed player_standard_feed player_shooting_feed player_playing_time_feed player_misc_feed "
    "goalkeeping_feed sale_fact buyers products buyer_regions sale_records load_log events"
).split()


def duck(root: str):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def check(spark_df, con, sql: str, ordered: bool = False) -> None:
    """Assert equal columns and equal rows (as multisets, or in order when ``ordered``)."""
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    expected = rel.fetchall()
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = spark_df.collect()
    assert len(got) == len(expected), (len(got), len(expected))
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        a, b = normalise(got), normalise(expected)
        if a != b:
            diff = list((a - b).items())[:5], list((b - a).items())[:5]
            raise AssertionError(f"rows differ: spark-only {diff[0]} duckdb-only {diff[1]}")


def strip_sql(sql: str) -> str:
    return re.sub(r"\s+", " ", sql).strip()
