"""Tables that keep their history: every version of a row, and from which delivery to which it held."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_key(delivery: DataFrame, key: str, details: Sequence[str]) -> DataFrame:
    """One row for each non-NULL key: the smallest details, compared column by column, NULLs last."""
    order = F.struct(*[part for c in details for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    least = delivery.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(order).alias("least"))
    return least.select(key, *[F.col(f"least.{c}").alias(c) for c in details])


def first_versions(delivery: DataFrame, key: str, details: Sequence[str], number: int) -> DataFrame:
    """The history after its first delivery."""
    return one_per_key(delivery, key, details).withColumns({
        "valid_from": F.lit(number), "valid_to": F.lit(None).cast("int")})


def apply_delivery(history: DataFrame, delivery: DataFrame, key: str, details: Sequence[str], number: int) -> DataFrame:
    """``history`` after delivery ``number``: versions that it no longer confirms are closed, new ones opened.

    Only open versions are compared, so closed ones are not shuffled. A delivery applied twice in a row changes nothing.
    """
    listed = one_per_key(delivery, key, details).withColumn("listed", F.lit(True))
    held = history.filter("valid_to IS NULL").withColumn("held", F.lit(True))
    both = held.alias("h").join(listed.alias("d"), F.col(f"h.{key}") == F.col(f"d.{key}"), "full")
    same = F.lit(True)
    for c in details:
        same = same & F.col(f"h.{c}").eqNullSafe(F.col(f"d.{c}"))
    stays = F.col("held").isNotNull() & F.col("listed").isNotNull() & same

    def version(side: str, start, end):
        return F.struct(F.col(f"{side}.{key}").alias(key), *[F.col(f"{side}.{c}").alias(c) for c in details],
                        start.cast("int").alias("valid_from"), end.cast("int").alias("valid_to"))

    before = F.when(F.col("held"), version("h", F.col("valid_from"), F.when(~stays, F.lit(number))))
    after = F.when(F.col("listed") & ~stays, version("d", F.lit(number), F.lit(None)))
    moved = both.select(F.explode(F.array_compact(F.array(before, after))).alias("v")).select("v.*")
    return history.filter("valid_to IS NOT NULL").unionByName(moved)
