"""Aggregation and profiling: grouped statistics, collected lists, column profiles, quartiles and value domains.

All of these are single ``agg`` passes that Spark combines map-side (partial then
final aggregation), so a group holding a large share of rows is reduced in every task
before the shuffle. Profiles compute every column's statistics in one pass and
unpivot the one-row result with ``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def sales_totals(df: DataFrame, by: Sequence[str] = (), quantity: str = "quantity", price: str = "price") -> DataFrame:
    """Rows, units (sum of quantity) and revenue (sum of quantity x price), overall or per group.

    Revenue skips rows where either factor is NULL and is formed in 64 bits.
    """
    aggs = [
        F.count(F.lit(1)).alias("sales"),
        F.sum(_c(quantity).cast("long")).alias("units"),
        F.sum(_c(quantity).cast("long") * _c(price).cast("long")).alias("revenue"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def group_stats(df: DataFrame, keys: Sequence[str], column: str, quantity: str | None = None) -> DataFrame:
    """Rows, optional units, and mean, minimum and maximum of ``column`` per group, in one pass."""
    aggs = [F.count(F.lit(1)).alias("lines")]
    if quantity:
        aggs.append(F.sum(_c(quantity).cast("long")).alias("units"))
    aggs += [F.avg(_c(column)).alias(f"average_{column}"), F.min(_c(column)).alias(f"min_{column}"),
             F.max(_c(column)).alias(f"max_{column}")]
    return df.groupBy(*keys).agg(*aggs)


def collect(df: DataFrame, keys: Sequence[str], column: str, distinct: bool = False, alias: str | None = None) -> DataFrame:
    """Per group, the non-NULL values of ``column`` as a list sorted by code point.

    ``distinct=True`` keeps each value once. With repeats kept the list grows with its
    group, so use it where the list itself is the wanted output.
    """
    gather = F.collect_set if distinct else F.collect_list
    return df.groupBy(*keys).agg(F.sort_array(gather(_c(column))).alias(alias or column))


def collect_counted(df: DataFrame, keys: Sequence[str], column: str, alias: str | None = None) -> DataFrame:
    """Per group, the non-NULL values of ``column`` with repeats kept, sorted by code point.

    Lines are first counted per (group, value), combined map-side, so what is shuffled
    and held while aggregating grows with the distinct values of a group, not with its
    lines; the repeats are written out only in the final projection. The result equals
    ``collect(df, keys, column)``.
    """
    counted = df.groupBy(*keys, column).agg(F.count(F.lit(1)).alias("__n"))
    pairs = F.when(_c(column).isNotNull(), F.struct(_c(column).alias("v"), F.col("__n").alias("n")))
    lists = counted.groupBy(*keys).agg(F.sort_array(F.collect_list(pairs)).alias("__pairs"))
    expanded = F.flatten(F.transform("__pairs", lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))
    return lists.select(*keys, expanded.alias(alias or column))


def count_distinct_per(df: DataFrame, keys: Sequence[str], column: str, alias: str) -> DataFrame:
    """Rows and the exact number of distinct non-NULL values of ``column`` per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), F.count_distinct(_c(column)).alias(alias))


def column_stats(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL count, mean, sample deviation and variance, minimum and maximum of one column."""
    c = _c(column)
    return df.agg(
        F.count(c).alias(f"{column}_count"), F.avg(c).alias(f"{column}_mean"),
        F.stddev_samp(c).alias(f"{column}_stddev"), F.var_samp(c).alias(f"{column}_variance"),
        F.min(c).alias(f"{column}_min"), F.max(c).alias(f"{column}_max"),
    )


def profile(df: DataFrame, exclude: Sequence[str] = (), quartiles: bool = False, accuracy: int = 10000) -> DataFrame:
    """(column_name, non_null, mean, stddev, min_value, max_value) for every column, one pass.

    Mean and sample deviation are given for numeric columns only; extremes follow the
    column's own order and are written as text. With ``quartiles=True`` the approximate
    25th, 50th and 75th percentiles of numeric columns are computed in the same pass
    (``p25``, ``p50``, ``p75`` as text, between the minimum and the maximum).
    """
    columns = [f for f in df.schema.fields if f.name not in set(exclude)]
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    aggs, rows = [], []
    for i, field in enumerate(columns):
        c = _c(field.name)
        numeric = isinstance(field.dataType, NUMERIC)
        aggs += [F.count(c).alias(f"n{i}"), F.min(c).cast("string").alias(f"lo{i}"), F.max(c).cast("string").alias(f"hi{i}")]
        if numeric:
            aggs += [F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}")]
            if quartiles:
                aggs.append(F.percentile_approx(c, probs, accuracy).alias(f"q{i}"))
        fields = [
            F.lit(field.name).alias("column_name"), F.col(f"n{i}").alias("non_null"),
            (F.col(f"m{i}") if numeric else F.lit(None).cast("double")).alias("mean"),
            (F.col(f"s{i}") if numeric else F.lit(None).cast("double")).alias("stddev"),
            F.col(f"lo{i}").alias("min_value"),
        ]
        if quartiles:
            fields += [
                (F.get(F.col(f"q{i}"), k).cast("string") if numeric else F.lit(None).cast("string")).alias(name)
                for k, name in enumerate(("p25", "p50", "p75"))
            ]
        fields.append(F.col(f"hi{i}").alias("max_value"))
        rows.append(F.struct(*fields))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles of each column, one pass.

    Values are data values, never interpolated; the rank error is at most n / accuracy.
    """
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    row = df.agg(*[F.percentile_approx(_c(c), probs, accuracy).alias(f"q{i}") for i, c in enumerate(columns)])
    parts = [
        F.struct(F.lit(c).alias("column_name"), F.get(F.col(f"q{i}"), 0).alias("p25"),
                 F.get(F.col(f"q{i}"), 1).alias("p50"), F.get(F.col(f"q{i}"), 2).alias("p75"))
        for i, c in enumerate(columns)
    ]
    return row.select(F.inline(F.array(*parts)))


def value_domains(df: DataFrame, columns: Sequence[tuple[str, Column, bool]]) -> DataFrame:
    """(column_name, value, is_default) for each distinct non-NULL value of each named expression.

    ``columns`` holds (name, expression, numeric); the default is the smallest value,
    compared as a number when ``numeric``, else by code point. Rows come sorted by column and value.
    """
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), expr.cast("string").alias("value"),
                 (expr.cast("double") if numeric else F.lit(None).cast("double")).alias("number"))
        for name, expr, numeric in columns
    ])))
    values = stacked.filter(F.col("value").isNotNull()).distinct()
    # One row for each named column, so the broadcast has a fixed size. The distinct values are shuffled once and
    # used twice; with a plain minimum, Spark would leave them out here and scan the source again.
    least = values.groupBy("column_name").agg(F.min_by("value", F.struct("number", "value")).alias("least"))
    marked = values.join(F.broadcast(least), "column_name").orderBy("column_name", "number", "value")
    return marked.select("column_name", "value", (F.col("value") == F.col("least")).alias("is_default"))
