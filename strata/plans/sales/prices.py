"""Missing unit prices of the sales sheet, filled with the price last charged for the product in the same country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.tables import read_table

COLUMNS = ["record_id", "sale_date", "product", "country", "quantity", "price"]
ITEM = ["product", "country"]


def daily_prices(lines: DataFrame) -> DataFrame:
    """The price last known on each day that an item was sold: (product, country, sale_date, last), ``last`` with the sale's id.

    Lines are reduced to one row for each item and day first, combined before the shuffle, so the window over an item's days
    stays small however often the item was sold.
    """
    known = F.when(F.col("price").isNotNull(), F.struct("record_id", "price"))
    days = lines.filter("sale_date IS NOT NULL").groupBy(*ITEM, "sale_date").agg(F.max(known).alias("own"))
    return days.select(*ITEM, "sale_date", F.last("own", ignorenulls=True).over(
        Window.partitionBy(*ITEM).orderBy("sale_date")).alias("last"))


def filled_prices(lines: DataFrame) -> DataFrame:
    """Every line with ``price_used`` and the line it comes from, ``priced_by``; both NULL if no price was known by that day.

    Only lines without a price are joined; the others are passed on as they are. Filled prices never serve other lines.
    """
    rows = lines.select(*COLUMNS)
    priced = rows.filter("price IS NOT NULL").withColumns({"price_used": F.col("price"), "priced_by": F.col("record_id")})
    # Rebalanced, so that adaptive execution can still split an item with very many lines in a sort-merge join.
    last = daily_prices(rows).filter("last IS NOT NULL").hint("rebalance")
    missing = rows.filter("price IS NULL").join(last, [*ITEM, "sale_date"], "left").select(
        *COLUMNS, F.col("last.price").alias("price_used"), F.col("last.record_id").alias("priced_by"))
    return priced.unionByName(missing)


def run_sale_price_fill(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the sales sheet with the price to reckon with."""
    return filled_prices(read_table(spark, root, "sale_records"))


# -- expected results as DuckDB SQL, used by the tests to check the job above -------
SALE_PRICE_FILL_SQL = """
WITH known AS (SELECT DISTINCT product, country, sale_date, record_id, price FROM sale_records WHERE price IS NOT NULL AND sale_date IS NOT NULL),
asked AS (SELECT DISTINCT product, country, sale_date FROM sale_records WHERE price IS NULL AND sale_date IS NOT NULL),
best AS (SELECT a.product, a.country, a.sale_date, k.record_id, k.price FROM asked a
  JOIN known k ON k.product = a.product AND k.country = a.country AND k.sale_date <= a.sale_date
  QUALIFY row_number() OVER (PARTITION BY a.product, a.country, a.sale_date ORDER BY k.sale_date DESC, k.record_id DESC) = 1)
SELECT r.record_id, r.sale_date, r.product, r.country, r.quantity, r.price, coalesce(r.price, b.price) AS price_used,
  CASE WHEN r.price IS NOT NULL THEN r.record_id ELSE b.record_id END AS priced_by
FROM sale_records r LEFT JOIN best b ON r.price IS NULL AND b.product = r.product AND b.country = r.country AND b.sale_date = r.sale_date
"""
