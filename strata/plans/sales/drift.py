"""How far each month's sales lines differ from the month before, column by column, so that a faulty load stands out.

A month's profile says how often each value of each column occurs. Profiles are stored, so a month is compared with the one
before without reading its lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import lake_root
from strata.sources.lake import Lake, RunStamp
from strata.sources.tables import read_table

TEXTS = ["product", "category", "country", "region", "seller"]
NUMBERS = ["quantity", "price"]
PROFILE = "sale_month_profile"


def month_profile(lines: DataFrame) -> DataFrame:
    """(month, column_name, text, number, lines): how many lines of each month hold each value, in one pass over the lines."""
    values = [F.struct(F.lit(c).alias("column_name"), (F.col(c) if c in TEXTS else F.lit(None)).cast("string").alias("text"),
                       (F.col(c) if c in NUMBERS else F.lit(None)).cast("long").alias("number")) for c in TEXTS + NUMBERS]
    month = F.trunc("sale_date", "month").alias("month")
    rows = lines.filter("sale_date IS NOT NULL").select(month, F.inline(F.array(*values)))
    return rows.groupBy("month", "column_name", "text", "number").agg(F.count(F.lit(1)).alias("lines"))


def drift(profile: DataFrame) -> DataFrame:
    """(month, previous_month, column_name, null_share, drift) for every month but the first.

    Of texts it is half the sum of the differences between the shares that values have in the two months; of numbers the
    largest difference between the shares of lines up to any value. Both run from 0 (alike) to 1 (nothing in common).
    """
    by_month = Window.partitionBy("column_name").orderBy("month")  # one row for each month
    empty = F.col("text").isNull() & F.col("number").isNull()
    totals = profile.groupBy("month", "column_name").agg(
        F.sum("lines").alias("all"), F.coalesce(F.sum(F.when(empty, F.col("lines"))), F.lit(0)).alias("empty"))
    totals = totals.select("column_name", "month", (F.col("empty") / F.col("all")).alias("null_share"),
                           (F.col("all") - F.col("empty")).alias("known"), F.lag("month").over(by_month).alias("previous_month"),
                           F.lead("month").over(by_month).alias("next_month"))
    shares = profile.filter(~empty).join(totals, ["month", "column_name"]).withColumn("share", F.col("lines") / F.col("known"))
    # Each share counts for its own month, and against it for the next one.
    both = shares.select("column_name", "text", "number", F.inline(F.array(
        F.struct("month", "share"), F.struct(F.col("next_month").alias("month"), (-F.col("share")).alias("share")))))
    change = both.groupBy("month", "column_name", "text", "number").agg(F.sum("share").alias("change"))
    so_far = Window.partitionBy("month", "column_name", F.col("number").isNull()).orderBy("number").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    sums = change.withColumn("so_far", F.when(F.col("number").isNotNull(), F.abs(F.sum("change").over(so_far))))
    found = sums.groupBy("month", "column_name").agg(
        F.least(F.lit(1.0), F.when(F.col("column_name").isin(TEXTS), F.sum(F.abs("change")) / 2).otherwise(F.max("so_far"))).alias("drift"))
    before = totals.select("column_name", F.col("next_month").alias("month"), F.col("known").alias("known_before"))
    return totals.filter("previous_month IS NOT NULL").join(before, ["column_name", "month"]).join(
        found, ["month", "column_name"], "left").select(
        "month", "previous_month", "column_name", "null_share",
        F.when((F.col("known") > 0) & (F.col("known_before") > 0), F.col("drift")).alias("drift"))


def run_sales_drift(spark: SparkSession, root: str) -> DataFrame:
    """Store the profile of every month of the sales sheet, and compare each month with the one before."""
    lake, run = Lake(spark, lake_root(spark)), RunStamp.now()
    lake.write(month_profile(read_table(spark, root, "sale_records")), "silver", PROFILE, run)
    return drift(lake.read("silver", PROFILE, run))


# -- expected results as DuckDB SQL, used by the tests to check the job above -------
_MONTHS = """WITH r AS (SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS month FROM sale_records WHERE sale_date IS NOT NULL),
m AS (SELECT month, lag(month) OVER (ORDER BY month) AS previous_month FROM (SELECT DISTINCT month FROM r))"""


def _drift_sql(column: str) -> str:
    def share(month: str, test: str) -> str:
        return f"(SELECT count(*) FILTER (WHERE {column} {test} v.x) / nullif(count({column}), 0) FROM r WHERE r.month = {month})"

    test, total = ("=", "sum(abs(a - b)) / 2") if column in TEXTS else ("<=", "max(abs(a - b))")
    return f"""SELECT month, previous_month, '{column}' AS column_name,
  (SELECT count(*) FILTER (WHERE {column} IS NULL) / count(*) FROM r WHERE r.month = d.month) AS null_share,
  CASE WHEN count(a) > 0 AND count(b) > 0 THEN {total} END AS drift
FROM (SELECT m.month, m.previous_month, {share("m.month", test)} AS a, {share("m.previous_month", test)} AS b
      FROM m LEFT JOIN (SELECT DISTINCT month, {column} AS x FROM r WHERE {column} IS NOT NULL) v
        ON v.month = m.month OR v.month = m.previous_month AND v.x NOT IN (SELECT {column} FROM r WHERE r.month = m.month AND {column} IS NOT NULL)
      WHERE m.previous_month IS NOT NULL) d
GROUP BY month, previous_month"""


SALES_DRIFT_SQL = _MONTHS + "\n" + "\nUNION ALL\n".join(map(_drift_sql, TEXTS + NUMBERS))
