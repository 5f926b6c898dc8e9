"""The flat sales sheet (one row per sale line): parameterised totals, choice lists and profiles."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import aggregates as A
from strata.operators.quantiles import exact_quantiles
from strata.operators.relational import slice_by, top_k, with_literal
from strata.session import lake_root
from strata.sources.csv import conform_types, read_csv
from strata.sources.lake import Lake, RunStamp
from strata.sources.tables import read_table

SHEET_COLUMNS = ["record_id", "sale_date", "product", "category", "country", "region", "seller", "quantity", "price"]
SHEET_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("sale_date", T.DateType()),
    *[T.StructField(c, T.StringType()) for c in ["product", "category", "country", "region", "seller"]],
    T.StructField("quantity", T.IntegerType()), T.StructField("price", T.IntegerType()),
])
DEFAULT_CATEGORY = "Computo"
DEFAULT_REGIONS = ("Norte", "Sur")
DEFAULT_YEAR, DEFAULT_COUNTRY = 2025, "Mexico"
NAMED_CHOICES = 100  # valid choices written out in the message about a wrong one
REPORT, REPORT_CHOICES = "seller_report", "seller_report_choices"


def sheet(spark: SparkSession, root: str) -> DataFrame:
    """The flat sales sheet under ``root``."""
    return read_table(spark, root, "sale_records")


def read_sheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the sheet from headered CSV with types inferred from the values, then cast to the sheet's types.

    Inference costs one extra pass over the files; where it picks another type than the
    sheet's (int for record_id, say), the column is cast.
    """
    return conform_types(read_csv(spark, path, infer=True, multiline=True), SHEET_SCHEMA)


def in_year(year: int):
    """Sale date within ``year``, as a date range so the Parquet scan can skip row groups."""
    return (F.col("sale_date") >= F.lit(dt.date(year, 1, 1))) & (F.col("sale_date") < F.lit(dt.date(year + 1, 1, 1)))


def category_totals(df: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Sales totals of one category."""
    return A.sales_totals(slice_by(df, category=category))


def regions_totals(df: DataFrame, regions: Sequence[str] = DEFAULT_REGIONS) -> DataFrame:
    """Sales totals over a set of regions."""
    return A.sales_totals(slice_by(df, region=list(regions)))


def totals_by_region(df: DataFrame, regions: Sequence[str] = DEFAULT_REGIONS) -> DataFrame:
    """Sales totals per region, for a set of regions."""
    return A.sales_totals(slice_by(df, region=list(regions)), by=["region"])


def domains(df: DataFrame) -> DataFrame:
    """Choice lists of the seller report: countries, categories and years, smallest first by default."""
    return A.value_domains(df, [
        ("country", F.col("country"), False),
        ("category", F.col("category"), False),
        ("year", F.year("sale_date"), True),
    ])


def check_choices(choices: DataFrame, year: int, country: str, category: str) -> None:
    """Raise ValueError, naming the valid choices, unless ``choices`` (see ``domains``) offers all three."""
    for name, value in (("year", str(year)), ("country", country), ("category", category)):
        offered = choices.filter(F.col("column_name") == name)
        if offered.filter(F.col("value") == value).isEmpty():
            valid = [r["value"] for r in offered.orderBy("value").limit(NAMED_CHOICES + 1).collect()]
            more = " and more" if len(valid) > NAMED_CHOICES else ""
            raise ValueError(f"{name} {value!r} is not on offer; choose from {valid[:NAMED_CHOICES]}{more}")


def seller_report(df: DataFrame, year: int = DEFAULT_YEAR, country: str = DEFAULT_COUNTRY,
                  category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Sales totals per seller for one year, country and category."""
    rows = slice_by(df.filter(in_year(year)), country=country, category=category)
    return A.sales_totals(rows, by=["seller"])


def seller_reports(df: DataFrame) -> DataFrame:
    """The seller report of every year, country and category on offer, in one aggregation."""
    known = df.filter(F.col("sale_date").isNotNull() & F.col("country").isNotNull() & F.col("category").isNotNull())
    return A.sales_totals(known.withColumn("sale_year", F.year("sale_date")), by=["sale_year", "country", "category", "seller"])


def publish_reports(df: DataFrame, lake: Lake, run: RunStamp) -> None:
    """Store all seller reports and their choice lists in gold."""
    lake.write(domains(df), "gold", REPORT_CHOICES, run)
    lake.write(seller_reports(df), "gold", REPORT, run)


def published_report(lake: Lake, year: int, country: str, category: str, run: RunStamp | None = None) -> DataFrame:
    """One published seller report; a choice that isn't on offer is answered with the valid ones."""
    check_choices(lake.read("gold", REPORT_CHOICES, run), year, country, category)
    return slice_by(lake.read("gold", REPORT, run), sale_year=year, country=country, category=category).select(
        "seller", "sales", "units", "revenue")


def price_stats_by_category(df: DataFrame) -> DataFrame:
    """Per category: lines, units and mean, minimum and maximum unit price."""
    stats = A.group_stats(df, ["category"], "price", quantity="quantity")
    return stats.select("category", "lines", "units", "average_price", "min_price", "max_price")


def price_global_stats(df: DataFrame) -> DataFrame:
    """Whole-sheet statistics of the unit price."""
    return A.column_stats(df, "price")


def describe(df: DataFrame) -> DataFrame:
    """Column profile of the sheet (the sale date excluded)."""
    return A.profile(df, exclude=["sale_date"])


def price_quartiles(df: DataFrame) -> DataFrame:
    """Approximate quartiles of quantity and unit price."""
    return A.quartiles(df, ["quantity", "price"])


def daily_seller_products(df: DataFrame) -> DataFrame:
    """Per seller and day, every product line sold, as a sorted list."""
    return A.collect_counted(df, ["seller", "sale_date"], "product", alias="products")


def category_countries(df: DataFrame) -> DataFrame:
    """Per category, the distinct countries it sold in."""
    return A.collect(df, ["category"], "country", distinct=True, alias="countries")


def distinct_products_per_seller(df: DataFrame) -> DataFrame:
    """Lines and exact distinct products per seller."""
    return A.count_distinct_per(df, ["seller"], "product", "distinct_products")


# -- jobs: each takes (spark, root) -----------------------------------------------------------
def run_category_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sales totals for one chosen category."""
    return category_totals(sheet(spark, root))


def run_selected_regions_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sales totals over a chosen set of regions."""
    return regions_totals(sheet(spark, root))


def run_sales_by_selected_region(spark: SparkSession, root: str) -> DataFrame:
    """Sales totals per region, for a chosen set of regions."""
    return totals_by_region(sheet(spark, root))


def run_value_domains(spark: SparkSession, root: str) -> DataFrame:
    """Choice lists for the seller report, smallest value marked default."""
    return domains(sheet(spark, root))


def run_seller_sales_report(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                            country: str = DEFAULT_COUNTRY, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """The seller report for choices offered by the data itself; other choices are answered with the valid ones.

    The choice lists are only looked up if no sale matches, so a report reads the filtered rows alone.
    """
    df = sheet(spark, root)
    if slice_by(df.filter(in_year(year)), country=country, category=category).isEmpty():
        check_choices(domains(df), year, country, category)
    return seller_report(df, year, country, category)


def run_seller_report_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the seller report for every choice on offer, with the choice lists."""
    lake, run = Lake(spark, lake_root(spark)), RunStamp.now()
    publish_reports(sheet(spark, root), lake, run)
    return lake.read("gold", REPORT, run)


def run_price_stats_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per-category unit-price statistics in one pass."""
    return price_stats_by_category(sheet(spark, root))


def run_price_global_stats(spark: SparkSession, root: str) -> DataFrame:
    """Whole-sheet unit-price statistics."""
    return price_global_stats(sheet(spark, root))


def run_sale_records_describe(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of the flat sales sheet."""
    return describe(sheet(spark, root))


def run_exact_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles of quantity and unit price, for reports that must not change with the cluster's size."""
    found = exact_quantiles(sheet(spark, root), ["quantity", "price"], [0.25, 0.5, 0.75])
    return spark.createDataFrame([(name, *values) for name, values in found.items()],
                                 "column_name string, p25 long, p50 long, p75 long")


def run_sale_records_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of quantity and unit price."""
    return price_quartiles(sheet(spark, root))


def run_daily_seller_products(spark: SparkSession, root: str) -> DataFrame:
    """Per seller and day, the sorted list of product lines sold."""
    return daily_seller_products(sheet(spark, root))


def run_category_countries(spark: SparkSession, root: str) -> DataFrame:
    """Per category, the sorted distinct countries."""
    return category_countries(sheet(spark, root))


def run_distinct_products_per_seller(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct products each seller sold."""
    return distinct_products_per_seller(sheet(spark, root))


# -- expected results as DuckDB SQL, used by the tests to check the jobs above -------
def _totals_sql(where: str, by: str = "") -> str:
    cols = f"{by}, " if by else ""
    group = f" GROUP BY {by}" if by else ""
    return (f"SELECT {cols}CAST(count(*) AS BIGINT) AS sales, CAST(sum(quantity) AS BIGINT) AS units, "
            f"CAST(sum(CAST(quantity AS BIGINT) * price) AS BIGINT) AS revenue FROM sale_records WHERE {where}{group}")


EXACT_QUARTILES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, " + ", ".join(f"CAST(quantile_disc({c}, 0.{p}) AS BIGINT) AS p{p}" for p in (25, 50, 75))
    + " FROM sale_records" for c in ("quantity", "price"))
CATEGORY_SALES_TOTALS_SQL = _totals_sql("category = 'Computo'")
SELECTED_REGIONS_TOTALS_SQL = _totals_sql("region IN ('Norte', 'Sur')")
SALES_BY_SELECTED_REGION_SQL = _totals_sql("region IN ('Norte', 'Sur')", by="region")
SELLER_SALES_REPORT_SQL = _totals_sql(
    "year(sale_date) = 2025 AND country = 'Mexico' AND category = 'Computo'", by="seller")

SELLER_REPORT_PUBLISH_SQL = _totals_sql(
    "sale_date IS NOT NULL AND country IS NOT NULL AND category IS NOT NULL", by="year(sale_date), country, category, seller"
).replace("SELECT year(sale_date)", "SELECT CAST(year(sale_date) AS INTEGER) AS sale_year", 1)

VALUE_DOMAINS_SQL = """
WITH v AS (
  SELECT DISTINCT 'country' AS column_name, country AS value, NULL::DOUBLE AS number FROM sale_records WHERE country IS NOT NULL
  UNION SELECT DISTINCT 'category', category, NULL::DOUBLE FROM sale_records WHERE category IS NOT NULL
  UNION SELECT DISTINCT 'year', CAST(year(sale_date) AS VARCHAR), CAST(year(sale_date) AS DOUBLE) FROM sale_records
    WHERE sale_date IS NOT NULL),
m AS (SELECT column_name, min(value) AS min_value, min(number) AS min_number FROM v GROUP BY column_name)
SELECT v.column_name, v.value,
  CASE WHEN v.number IS NOT NULL THEN v.number = m.min_number ELSE v.value = m.min_value END AS is_default
FROM v JOIN m USING (column_name)
"""

PRICE_STATS_BY_CATEGORY_SQL = """
SELECT category, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
  CAST(avg(price) AS DOUBLE) AS average_price, min(price) AS min_price, max(price) AS max_price
FROM sale_records GROUP BY category
"""

PRICE_GLOBAL_STATS_SQL = """
SELECT CAST(count(price) AS BIGINT) AS price_count, CAST(avg(price) AS DOUBLE) AS price_mean,
  stddev_samp(price) AS price_stddev, var_samp(price) AS price_variance, min(price) AS price_min, max(price) AS price_max
FROM sale_records
"""


def _describe_sql() -> str:
    numeric = {"record_id", "quantity", "price"}
    parts = []
    for c in [c for c in SHEET_COLUMNS if c != "sale_date"]:
        mean = f"CAST(avg({c}) AS DOUBLE)" if c in numeric else "NULL::DOUBLE"
        sd = f"stddev_samp({c})" if c in numeric else "NULL::DOUBLE"
        parts.append(f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS non_null, {mean} AS mean, "
                     f"{sd} AS stddev, CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value "
                     "FROM sale_records")
    return "\nUNION ALL\n".join(parts)


SALE_RECORDS_DESCRIBE_SQL = _describe_sql()

DAILY_SELLER_PRODUCTS_SQL = """
SELECT seller, sale_date, list_sort(list(product) FILTER (WHERE product IS NOT NULL)) AS products
FROM sale_records GROUP BY seller, sale_date
"""

CATEGORY_COUNTRIES_SQL = """
SELECT category, list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)) AS countries
FROM sale_records GROUP BY category
"""

DISTINCT_PRODUCTS_PER_SELLER_SQL = """
SELECT seller, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT product) AS BIGINT) AS distinct_products
FROM sale_records GROUP BY seller
"""


# -- single-operator views of the sheet -------------------------------------------------------
PRICE_THRESHOLD = 1000


def run_project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Pick, order and alias columns: one projection, pruned at the scan."""
    return sheet(spark, root).select(F.col("record_id").alias("line_id"), "seller", "product", "quantity",
                                     F.col("price").alias("unit_price"))


def run_literal_column(spark: SparkSession, root: str) -> DataFrame:
    """Every line with a constant column naming the sheet it came from."""
    return with_literal(sheet(spark, root), "source_table", "sale_records")


def run_filter_compare(spark: SparkSession, root: str) -> DataFrame:
    """Lines with a unit price above 1000 (NULL prices never pass)."""
    return sheet(spark, root).filter(F.col("price") > PRICE_THRESHOLD)


def run_filter_parameter(spark: SparkSession, root: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Lines of one chosen country, exact text."""
    return slice_by(sheet(spark, root), country=country)


def run_filter_in_list(spark: SparkSession, root: str, regions: Sequence[str] = DEFAULT_REGIONS) -> DataFrame:
    """Lines of a chosen list of regions."""
    return slice_by(sheet(spark, root), region=list(regions))


def run_filter_conjunction(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, country: str = DEFAULT_COUNTRY,
                           category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Lines matching a year, a country and a category at once."""
    return slice_by(sheet(spark, root).filter(in_year(year)), country=country, category=category)


def run_group_sum(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per seller."""
    return sheet(spark, root).groupBy("seller").agg(F.sum(F.col("quantity").cast("long")).alias("units"))


def run_group_count(spark: SparkSession, root: str) -> DataFrame:
    """Lines per category."""
    return sheet(spark, root).groupBy("category").agg(F.count(F.lit(1)).alias("lines"))


def run_group_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean unit price per category, NULL prices skipped."""
    return sheet(spark, root).groupBy("category").agg(F.avg("price").alias("average_price"))


def run_group_min_max(spark: SparkSession, root: str) -> DataFrame:
    """Cheapest and dearest unit price per category."""
    return sheet(spark, root).groupBy("category").agg(F.min("price").alias("min_price"),
                                                      F.max("price").alias("max_price"))


def run_sort_single_key(spark: SparkSession, root: str) -> DataFrame:
    """Every line, dearest unit price first (NULL prices last).

    The line id breaks ties, so the range partitioner of the sort can split a price
    shared by many lines across tasks instead of sending them all to one.
    """
    return sheet(spark, root).orderBy(F.col("price").desc_nulls_last(), F.col("record_id").asc())


def run_sort_multi_key(spark: SparkSession, root: str) -> DataFrame:
    """Every line by country ascending, then price descending, then line id."""
    return sheet(spark, root).orderBy(F.col("country").asc(), F.col("price").desc_nulls_last(),
                                      F.col("record_id").asc())


def run_limit_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first 20 lines by line id (a bounded top-n, never a full sort)."""
    return top_k(sheet(spark, root), [F.col("record_id").asc()], n)


def run_profile_summary(spark: SparkSession, root: str) -> DataFrame:
    """The column profile plus approximate quartiles of the numeric columns, in one pass."""
    return A.profile(sheet(spark, root), exclude=["sale_date"], quartiles=True)


PROJECT_COLUMNS_SQL = ("SELECT record_id AS line_id, seller, product, quantity, price AS unit_price "
                       "FROM sale_records")
LITERAL_COLUMN_SQL = "SELECT *, 'sale_records' AS source_table FROM sale_records"
FILTER_COMPARE_SQL = "SELECT * FROM sale_records WHERE price > 1000"
FILTER_PARAMETER_SQL = "SELECT * FROM sale_records WHERE country = 'Mexico'"
FILTER_IN_LIST_SQL = "SELECT * FROM sale_records WHERE region IN ('Norte', 'Sur')"
FILTER_CONJUNCTION_SQL = ("SELECT * FROM sale_records WHERE year(sale_date) = 2025 AND country = 'Mexico' "
                          "AND category = 'Computo'")
GROUP_SUM_SQL = "SELECT seller, CAST(sum(quantity) AS BIGINT) AS units FROM sale_records GROUP BY seller"
GROUP_COUNT_SQL = "SELECT category, CAST(count(*) AS BIGINT) AS lines FROM sale_records GROUP BY category"
GROUP_AVG_SQL = "SELECT category, CAST(avg(price) AS DOUBLE) AS average_price FROM sale_records GROUP BY category"
GROUP_MIN_MAX_SQL = ("SELECT category, min(price) AS min_price, max(price) AS max_price FROM sale_records "
                     "GROUP BY category")
SORT_SINGLE_KEY_SQL = "SELECT * FROM sale_records ORDER BY price DESC NULLS LAST, record_id"
SORT_MULTI_KEY_SQL = "SELECT * FROM sale_records ORDER BY country NULLS FIRST, price DESC NULLS LAST, record_id"
LIMIT_ROWS_SQL = "SELECT * FROM sale_records ORDER BY record_id LIMIT 20"
