"""Release of quarantined sales: mistyped product ids are repaired, and sales that now pass join the accepted ones.

A split of the sales is large and stays as it was written. What is released from it is kept in a journal beside it, and the
two tables are read through the journal: the accepted sales are those of the split and those released, the quarantine is
what is left. A release is thus one commit of a small table that takes a sale out of the one and into the other at
once. If it stops half-way, nothing has moved, and the next release starts from the same quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import accepted_flag, match_keys
from strata.plans.sales import star as S
from strata.session import lake_root
from strata.sources.lake import Lake, RunStamp
from strata.sources.tables import read_table

JOURNAL = "sales_released"
RELEASED_COLUMNS = S.ACCEPTED_COLUMNS + ["original_product_id"]
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def releasable(quarantine: DataFrame, buyers: DataFrame, products: DataFrame) -> DataFrame:
    """Quarantined sales that pass both key checks once their product id is free of outer spaces and in capitals."""
    repaired = F.translate(F.trim("product_id"), LOWER, UPPER)
    rows = quarantine.withColumn("original_product_id", F.col("product_id")).withColumn("product_id", repaired)
    keys = S.sale_keys(buyers, products)
    return match_keys(rows, keys).filter(accepted_flag(keys)).select(*RELEASED_COLUMNS)


def journal(split: RunStamp) -> str:
    """The table that holds what has been released from ``split``; runs over other splits never meet it."""
    return f"{JOURNAL}_{split.tag.replace('-', '_')}"


def released(lake: Lake, split: RunStamp) -> DataFrame | None:
    """What has been released from ``split`` so far; None if nothing has."""
    return lake.read("silver", journal(split)) if lake.exists("silver", journal(split)) else None


def accepted_now(lake: Lake, split: RunStamp) -> DataFrame:
    """The accepted sales of ``split`` with those released since."""
    before, moved = S.stored_accepted(lake, run=split), released(lake, split)
    return before if moved is None else before.unionByName(moved.select(*S.ACCEPTED_COLUMNS))


def quarantine_now(lake: Lake, split: RunStamp) -> DataFrame:
    """The quarantined sales of ``split`` without those released since. Equal rows are always released together."""
    before, moved = S.stored_quarantine(lake, run=split), released(lake, split)
    if moved is None:
        return before
    gone = moved.select("sale_id", "customer_id", F.col("original_product_id").alias("product_id"), "quantity", "amount").distinct()
    same = [F.col(f"q.{c}") == F.col(f"r.{c}") for c in ("sale_id", "customer_id", "product_id")]
    same += [F.col(f"q.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ("quantity", "amount")]
    return before.alias("q").join(gone.alias("r"), same, "left_anti")


def release(lake: Lake, split: RunStamp, buyers: DataFrame, products: DataFrame, run: RunStamp) -> int:
    """Release what now passes from the quarantine of ``split``; returns the number of sales released.

    The journal is replaced as a whole by what it held and what is new, each row with the run that released it.
    """
    known, fresh = released(lake, split), releasable(quarantine_now(lake, split), buyers, products)
    fresh = fresh.withColumn("released_by", F.lit(run.tag))
    written = lake.write(fresh if known is None else known.unionByName(fresh), "silver", journal(split), run, metrics=[
        F.count_if(F.col("released_by") == run.tag).alias("fresh")])
    return int(written["fresh"])


def run_quarantine_release(spark: SparkSession, root: str) -> DataFrame:
    """Split the sales, release those whose product id was only mistyped, and list them."""
    lake, split, run = Lake(spark, lake_root(spark)), RunStamp.now(), RunStamp.now()
    buyers, products = read_table(spark, root, "buyers"), read_table(spark, root, "products")
    S.write_split(lake, S.checked_sales(read_table(spark, root, "sale_fact"), buyers, products), split)
    release(lake, split, buyers, products, run)
    return lake.read("silver", journal(split), run).select(*RELEASED_COLUMNS)


# -- expected results as DuckDB SQL, used by the tests to check the job above -------
QUARANTINE_RELEASE_SQL = """
WITH c AS (SELECT customer_id, min(customer_name) AS customer_name FROM buyers WHERE customer_id IS NOT NULL GROUP BY customer_id),
p AS (SELECT product_id, min(product_name) AS product_name FROM products WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT f.sale_id, f.customer_id, p.product_id, f.quantity, f.amount, c.customer_name, p.product_name,
       f.product_id AS original_product_id
FROM sale_fact f JOIN c ON c.customer_id = f.customer_id
JOIN p ON p.product_id = translate(trim(f.product_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE f.product_id NOT IN (SELECT product_id FROM p)
"""
