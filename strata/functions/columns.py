"""Small expressions shared by the jobs: outcomes, weighted scores and fault lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def outcome(a: Column | str, b: Column | str, labels: Sequence[str] = ("Win", "Loss", "Draw")) -> Column:
    """``labels[0]`` when a > b, ``labels[1]`` when a < b, ``labels[2]`` otherwise."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.when(a > b, labels[0]).when(a < b, labels[1]).otherwise(labels[2])


def weighted_sum(weights: Mapping[str, float | int], cast: str | None = None) -> Column:
    """Sum of ``column * weight`` in which a NULL column counts as 0."""
    total = None
    for name, weight in weights.items():
        term = F.coalesce(F.col(name), F.lit(0)) * F.lit(weight)
        total = term if total is None else total + term
    if total is None:
        raise ValueError("weights must name at least one column")
    return total.cast(cast) if cast else total


def null_column_names(columns: Sequence[str], faults: Mapping[str, Column] | None = None) -> Column:
    """Names of the faulty columns of a row, in the given order, joined by ', '.

    A column is faulty when it is NULL, or when ``faults`` gives it a predicate and
    that predicate is true. The empty string means no fault.
    """
    faults = faults or {}
    parts = []
    for name in columns:
        bad = faults.get(name, F.col(name).isNull())
        parts.append(F.when(bad, F.lit(name)))
    return F.concat_ws(", ", *parts)
