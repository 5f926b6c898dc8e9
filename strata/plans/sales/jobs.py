"""Sales jobs over a folder of raw tables: each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.relational import enrich, ordering, top_k
from strata.plans.sales import star as S
from strata.session import lake_root
from strata.sources.lake import Lake, RunStamp
from strata.sources.tables import read_table


def _star(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, root, "sale_fact"), read_table(spark, root, "buyers"),
            read_table(spark, root, "products"))


def _checked(spark: SparkSession, root: str, names: bool = True) -> DataFrame:
    return S.checked_sales(*_star(spark, root), names=names)


def _split(spark: SparkSession, root: str) -> tuple[Lake, dict, RunStamp]:
    lake, run = Lake(spark, lake_root(spark)), RunStamp.now()
    metrics = S.write_split(lake, _checked(spark, root), run)
    S.register_split_views(lake)
    return lake, metrics, run


def run_sales_validation_run(spark: SparkSession, root: str) -> DataFrame:
    """Split sales into accepted and quarantined tables and report counts and key quality."""
    _, metrics, _ = _split(spark, root)
    return S.validation_report(spark, metrics)


def run_accepted_sales(spark: SparkSession, root: str) -> DataFrame:
    """Write the split and serve the accepted sales."""
    lake, _, run = _split(spark, root)
    return S.stored_accepted(lake, run=run)


def run_quarantined_sales(spark: SparkSession, root: str) -> DataFrame:
    """Write the split and serve the quarantined sales with their reasons."""
    lake, _, run = _split(spark, root)
    return S.stored_quarantine(lake, run=run)


def run_split_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sale ids found both accepted and quarantined; 0 for a correct split."""
    return S.split_overlap(_checked(spark, root, names=False), read_table(spark, root, "sale_fact"))


def run_reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Source, accepted and dropped sale rows, from one pass."""
    return S.reconcile_counts(_checked(spark, root, names=False))


def run_foreign_key_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per dimension, the share of sales whose key is found in it."""
    fact, buyers, products = _star(spark, root)
    return S.foreign_key_quality(S.checked_sales(fact, buyers, products, names=False), buyers, products)


def run_sales_star_inner(spark: SparkSession, root: str) -> DataFrame:
    """Sales joined to customers and products, keeping only sales that match both."""
    return S.star(*_star(spark, root), how="inner")


def run_sales_star_left(spark: SparkSession, root: str) -> DataFrame:
    """Every sale with its customer and product names, NULL where unknown."""
    return S.star(*_star(spark, root), how="left")


def run_customer_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose customer is NULL or unknown."""
    return S.customer_orphans(read_table(spark, root, "sale_fact"), read_table(spark, root, "buyers"))


def run_product_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose product is NULL or unknown (exact text)."""
    return S.product_orphans(read_table(spark, root, "sale_fact"), read_table(spark, root, "products"))


def run_discarded_sales(spark: SparkSession, root: str) -> DataFrame:
    """Source sales whose id never reached the accepted set."""
    return S.discarded_sales(_checked(spark, root, names=False), source=read_table(spark, root, "sale_fact"))


def run_customer_master(spark: SparkSession, root: str) -> DataFrame:
    """The master customer table, stored in silver: one row per customer id."""
    lake, run = Lake(spark, lake_root(spark)), RunStamp.now()
    lake.write(S.customer_master(read_table(spark, root, "buyers"), read_table(spark, root, "buyer_regions")),
               "silver", "customer_master", run)
    return lake.read("silver", "customer_master", run)


def run_sales_with_region(spark: SparkSession, root: str) -> DataFrame:
    """Accepted sales with each region of their customer."""
    accepted = _checked(spark, root, names=False).filter("accepted")
    return S.sales_with_region(accepted, read_table(spark, root, "buyer_regions"), read_table(spark, root, "sale_fact"))


def run_regions_without_sales(spark: SparkSession, root: str) -> DataFrame:
    """Regions that have no accepted sale."""
    accepted = _checked(spark, root, names=False).filter("accepted")
    return S.regions_without_sales(accepted, read_table(spark, root, "buyer_regions"))


def run_regional_report(spark: SparkSession, root: str) -> DataFrame:
    """Per region: accepted sales, distinct customers and amount, highest amount first."""
    accepted = _checked(spark, root, names=False).filter("accepted")
    report = S.regional_report(accepted, read_table(spark, root, "buyer_regions"))
    return report.orderBy(*ordering(S.REGIONAL_ORDER))


def run_sales_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Sale count and amount per customer name, highest amount first."""
    report = S.sales_by_customer(read_table(spark, root, "sale_fact"), read_table(spark, root, "buyers"))
    return report.orderBy(*ordering(S.CUSTOMER_ORDER))


def run_sales_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Sales, units and amount per product name, highest amount first."""
    report = S.sales_by_product(read_table(spark, root, "sale_fact"), read_table(spark, root, "products"))
    return report.orderBy(*ordering(S.PRODUCT_ORDER))


def run_top_customer(spark: SparkSession, root: str) -> DataFrame:
    """The customer name with the highest sales amount."""
    return S.top_customer(S.sales_by_customer(read_table(spark, root, "sale_fact"), read_table(spark, root, "buyers")))


def run_approx_distinct_buyers_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers with sales per region, for dashboards at scale."""
    return S.approx_buyers_by_region(read_table(spark, root, "sale_fact"), read_table(spark, root, "buyer_regions"))


def run_buyer_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display label and normalised name for each customer row."""
    return S.buyer_labels(read_table(spark, root, "buyers"))


def run_first_nonpositive_sale(spark: SparkSession, root: str) -> DataFrame:
    """The first sale, by id, with a zero or negative quantity."""
    return S.first_nonpositive_sale(read_table(spark, root, "sale_fact"))


# -- single-operator views of the star ----------------------------------------------------------
def run_join_inner(spark: SparkSession, root: str) -> DataFrame:
    """Sales joined to the customer dimension only; unknown or NULL customers drop out."""
    fact, buyers, _ = _star(spark, root)
    return enrich(fact.select(*S.SALE_COLUMNS), [(buyers.select("customer_id", "customer_name"), "customer_id")],
                    "inner").select(*S.SALE_COLUMNS, "customer_name")


def run_join_left(spark: SparkSession, root: str) -> DataFrame:
    """Every sale with its customer name, NULL where the customer is unknown."""
    fact, buyers, _ = _star(spark, root)
    return enrich(fact.select(*S.SALE_COLUMNS), [(buyers.select("customer_id", "customer_name"), "customer_id")],
                    "left").select(*S.SALE_COLUMNS, "customer_name")


def run_top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten customer names with the largest amounts; ties go to the smaller name."""
    by_customer = S.sales_by_customer(read_table(spark, root, "sale_fact"), read_table(spark, root, "buyers"))
    return top_k(by_customer, [F.col("amount").desc_nulls_last(), F.col("customer_name").asc_nulls_last()], k)
