"""Exact quantiles of whole and decimal numbers, found by narrowing value ranges instead of sorting.

A quantile lies in one of a few thousand equal ranges of values. Counting the rows in each, which Spark combines
map-side, shows in which; that range is divided again, until it holds one value. Each pass reads the wanted columns
once, for all quantiles together, and shuffles counts only, so no value and no number of equal values burdens a task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BITS = 12  # a pass divides a range into 2 ** 12 parts at most
WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def as_long(df: DataFrame, name: str) -> tuple[Column, int]:
    """The column as a 64-bit integer, and how many of its digits are decimals."""
    kind, column = df.schema[name].dataType, F.col(f"`{name}`")
    if isinstance(kind, WHOLE):
        return column.cast("long"), 0
    if isinstance(kind, T.DecimalType) and kind.precision <= 18:
        return (column * F.lit(10 ** kind.scale)).cast("long"), kind.scale
    raise TypeError(f"column {name!r} must hold whole numbers, or decimals of up to 18 digits, not {kind.simpleString()}")


def exact_quantiles(df: DataFrame, columns: Sequence[str], fractions: Sequence[float]) -> dict[str, list]:
    """For each column and fraction, the least value that this share of the non-NULL values does not exceed.

    Values are data values, never interpolated; a column without values gives None. ``df`` is read once for the
    extremes and once for every 12 bits in which they differ, and must not change meanwhile.
    """
    numbers = {name: as_long(df, name) for name in columns}
    longs = df.select(*(column.alias(f"c{k}") for k, (column, _) in enumerate(numbers.values())))
    ends = longs.agg(*(f(f"c{k}") for k in range(len(columns)) for f in (F.count, F.min, F.max))).first()
    # An open search: column, place of its answer -> (low bits still unknown, high bits known, rank within that range).
    open_, answers = {}, {name: [None] * len(fractions) for name in columns}
    for k in range(len(columns)):
        count, least, most = ends[3 * k:3 * k + 3]
        if count:
            bits = (least ^ most).bit_length() if (least < 0) == (most < 0) else 64
            for at, fraction in enumerate(fractions):
                open_[k, at] = (bits, least >> bits, max(1, math.ceil(Fraction(str(fraction)) * count)))
    while any(bits for bits, _, _ in open_.values()):
        ranges = sorted({(k, bits, high) for (k, _), (bits, high, _) in open_.items() if bits})
        parts = []
        for number, (k, bits, high) in enumerate(ranges):
            value = F.col(f"c{k}")
            inside = value.isNotNull() if bits == 64 else F.shiftright(value, bits) == high
            parts.append(F.when(inside, F.struct(F.lit(number).alias("range"), F.shiftright(value, max(0, bits - BITS)).alias("part"))))
        counts: dict[int, list[tuple[int, int]]] = {}
        found = longs.select(F.explode(F.array(*parts)).alias("x")).where("x IS NOT NULL").groupBy("x.range", "x.part").count()
        for number, part, count in found.collect():  # 2 ** BITS rows at most for each range
            counts.setdefault(number, []).append((part, count))
        for key, (bits, high, rank) in open_.items():
            if bits:
                for part, count in sorted(counts[ranges.index((key[0], bits, high))]):
                    if rank <= count:
                        open_[key] = (max(0, bits - BITS), part, rank)
                        break
                    rank -= count
    for (k, at), (_, value, _) in open_.items():
        scale = numbers[columns[k]][1]
        answers[columns[k]][at] = Decimal(value).scaleb(-scale) if scale else value
    return answers
