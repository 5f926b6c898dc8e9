"""Data quality: row rules, validation reports and gates, column contracts, and foreign-key splits.

A rule is a name and a boolean violation predicate. Reports evaluate every rule in
one aggregation pass (``count_if`` per rule), so validating a table costs one scan
however many rules there are. Gates read only the small report on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.relational import crowded, lookup, unique_dimension


class DataQualityError(RuntimeError):
    """Raised by a gate when data breaks its rules or its contract; ``rules`` names the broken rules."""

    def __init__(self, message: str, rules: Sequence[str] = ()):
        super().__init__(message)
        self.rules = tuple(rules)


@dataclass(frozen=True)
class Rule:
    """A named rule; ``violation`` is true for a row that breaks it.

    A NULL predicate counts as passing, as SQL three-valued logic gives it.
    """

    name: str
    violation: Column


def violations(df: DataFrame, rule: Rule) -> DataFrame:
    """The rows that break ``rule``, all columns unchanged."""
    return df.filter(rule.violation)


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Names of the rules that a row breaks, in rule order, joined by ', '; '' if it breaks none."""
    return F.concat_ws(", ", *[F.when(r.violation, F.lit(r.name)) for r in rules])


def validate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(position, rule, violations) for every rule, from a single pass over ``df``."""
    counts = df.agg(*[F.count_if(r.violation).alias(f"v{i}") for i, r in enumerate(rules)])
    rows = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(r.name).alias("rule"), F.col(f"v{i}").alias("violations"))
        for i, r in enumerate(rules)
    ]
    return counts.select(F.inline(F.array(*rows)))


def first_failure(report: DataFrame) -> DataFrame:
    """The lowest-position rule with violations, or no row when every rule passes."""
    return report.filter(F.col("violations") > 0).orderBy("position").limit(1)


def enforce(report: DataFrame) -> None:
    """Raise one error naming every rule of a validation report that has violations."""
    broken = [(r["rule"], r["violations"]) for r in report.filter(F.col("violations") > 0).orderBy("position").collect()]
    if broken:
        detail = ", ".join(f"{name} ({count} rows)" for name, count in broken)
        raise DataQualityError(f"rules broken: {detail}", [name for name, _ in broken])


def gate(report: DataFrame) -> None:
    """Stop at the first broken rule of a validation report."""
    first = first_failure(report).collect()
    if first:
        raise DataQualityError(f"rule {first[0]['rule']} broken by {first[0]['violations']} rows", [first[0]["rule"]])


def check_contract(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """(column_name, status, null_count) for every expected or present column.

    Status is 'present', 'missing' (expected only) or 'extra' (table only); names compare
    exactly and order and type are ignored. NULLs of all present columns are counted in
    one pass; a missing column has a NULL count.
    """
    wanted = list(dict.fromkeys(expected))
    nulls = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.lit("present" if c in wanted else "extra").alias("status"),
                 F.col(f"n{i}").alias("null_count"))
        for i, c in enumerate(df.columns)
    ] + [
        F.struct(F.lit(c).alias("column_name"), F.lit("missing").alias("status"),
                 F.lit(None).cast("long").alias("null_count"))
        for c in wanted if c not in df.columns
    ]
    return nulls.select(F.inline(F.array(*rows)))


def enforce_contract(report: DataFrame) -> None:
    """Raise when a contract report lists a missing or an extra column."""
    bad = report.filter(F.col("status") != "present").select("column_name", "status").collect()
    if bad:
        raise DataQualityError("column contract broken: " + ", ".join(f"{r[0]} {r[1]}" for r in bad))


@dataclass(frozen=True)
class ForeignKey:
    """A fact column that must be found in a dimension; ``attributes`` are looked up with it."""

    column: str
    dimension: DataFrame
    key: str
    attributes: tuple[str, ...] = ()
    label: str = ""

    @property
    def flag(self) -> str:
        return f"{self.column}_found"


def match_keys(fact: DataFrame, keys: Sequence[ForeignKey]) -> DataFrame:
    """Fact rows with a ``<column>_found`` flag per foreign key, plus the looked-up attributes.

    Each dimension is first reduced to one row per key (smallest non-NULL attribute),
    so dimension repeats never multiply fact rows. A NULL key is never found.

    The reduced dimension is rebalanced: were it still partitioned by its key, a sort-merge
    join would take that partitioning over, and adaptive execution could not split a hot key.
    The rows of crowded keys are dealt over several tasks.
    """
    out, crowds = fact, crowded(fact, [fk.column for fk in keys])
    for fk in keys:
        dim = unique_dimension(fk.dimension, fk.key, fk.attributes)
        dim = dim.select(F.col(fk.key).alias("__key"), *fk.attributes, F.lit(True).alias(fk.flag)).hint("rebalance")
        out = lookup(out, fk.column, dim, "left", crowds.get(fk.column))
        out = out.withColumn(fk.flag, F.coalesce(F.col(fk.flag), F.lit(False)))
    return out


def accepted_flag(keys: Sequence[ForeignKey]) -> Column:
    ok = F.lit(True)
    for fk in keys:
        ok = ok & F.col(fk.flag)
    return ok


def reasons(keys: Sequence[ForeignKey]) -> Column:
    """Names of the foreign-key columns not found, in fact order, joined by ', '."""
    return F.concat_ws(", ", *[F.when(~F.col(fk.flag), F.lit(fk.column)) for fk in keys])


def key_quality(flagged: DataFrame, keys: Sequence[ForeignKey]) -> DataFrame:
    """Per foreign key: total, valid and invalid rows, and the valid share in percent (2 decimals).

    The share is rounded half-up once, in whole numbers, and is NULL for an empty fact.
    """
    counts = flagged.agg(F.count(F.lit(1)).alias("total"),
                         *[F.count_if(F.col(fk.flag)).alias(f"ok{i}") for i, fk in enumerate(keys)])
    rows = [
        F.struct(F.lit(fk.label or fk.column).alias("dimension"), F.col("total").alias("total_sales"),
                 F.col(f"ok{i}").alias("valid_sales"), (F.col("total") - F.col(f"ok{i}")).alias("invalid_sales"))
        for i, fk in enumerate(keys)
    ]
    report = counts.select(F.inline(F.array(*rows)))
    hundredths = F.expr("(20000 * valid_sales + total_sales) div (2 * nullif(total_sales, 0))")
    return report.withColumn("valid_percentage", hundredths / 100)


def repeated_keys(df: DataFrame, key: str, label: str, key_name: str = "player_id") -> DataFrame:
    """Keys found in more than one row: (feed, key, rows, distinct_rows).

    Distinct rows compare every column, NULLs equal; 1 means exact repeats, more means
    conflicting versions. One aggregation: Spark plans the distinct count as a partial
    aggregation on (key, row), which collapses copies map-side, then a count per key, so
    a key holding a large share of the rows is never gathered in one task.
    """
    whole_row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    grouped = df.groupBy(F.col(f"`{key}`").alias(key_name)).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(whole_row).alias("distinct_rows"))
    return grouped.filter(F.col("rows") > 1).select(
        F.lit(label).alias("feed"), key_name, "rows", "distinct_rows")
