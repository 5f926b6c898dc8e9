"""The sales star: foreign-key validation, the accepted/quarantine split, star joins and revenue reports.

Scale notes. The sales fact is the only large input; customers, products and regions
are dimensions. Key lookups first reduce a dimension to one row per key, so a lookup
never multiplies fact rows, and Spark picks broadcast or sort-merge per join from
measured sizes (the sales of a hot customer or product are dealt over several tasks).
Revenue reports aggregate the fact per key *before* joining, so the join sees one row
per customer or product, not one per sale, and a customer holding a large share of
all sales costs no more than any other.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.quality import ForeignKey, accepted_flag, key_quality, match_keys, reasons
from strata.operators.relational import enrich, orphans, parts_for, top_k
from strata.sources.lake import Lake, RunStamp

SALE_COLUMNS = ["sale_id", "customer_id", "product_id", "quantity", "amount"]
ACCEPTED_COLUMNS = SALE_COLUMNS + ["customer_name", "product_name"]
QUARANTINE_COLUMNS = SALE_COLUMNS + ["reasons"]
MONEY_TOTAL = "decimal(28,2)"
CHECKED_TABLE = "sales_checked"


def sale_keys(buyers: DataFrame, products: DataFrame, names: bool = True) -> list[ForeignKey]:
    """The two foreign keys of a sale: customer_id in buyers, product_id in products (exact text)."""
    return [
        ForeignKey("customer_id", buyers, "customer_id", ("customer_name",) if names else (), "customers"),
        ForeignKey("product_id", products, "product_id", ("product_name",) if names else (), "products"),
    ]


def checked_sales(fact: DataFrame, buyers: DataFrame, products: DataFrame, names: bool = True,
                  required: tuple[str, ...] = ()) -> DataFrame:
    """Every sale with found flags, looked-up names, ``accepted`` and the reasons for rejection.

    By default only the two foreign keys reject a sale. Columns named in ``required``
    also reject it when NULL. Reasons list the failing columns in the fact's column order.
    """
    keys = sale_keys(buyers, products, names)
    flagged = match_keys(fact.select(*SALE_COLUMNS), keys)
    if not required:
        return flagged.withColumns({"accepted": accepted_flag(keys), "reasons": reasons(keys)})
    found = {fk.column: F.col(fk.flag) for fk in keys}
    faults = []
    for column in SALE_COLUMNS:
        bad = None
        if column in found:
            bad = ~found[column]
        if column in required:
            bad = F.col(column).isNull() if bad is None else (bad | F.col(column).isNull())
        if bad is not None:
            faults.append(F.when(bad, F.lit(column)))
    why = F.concat_ws(", ", *faults)
    return flagged.withColumns({"reasons": why, "accepted": why == F.lit("")})


def accepted_sales(checked: DataFrame) -> DataFrame:
    """Sales whose customer and product both exist, with their names."""
    return checked.filter(F.col("accepted")).select(*ACCEPTED_COLUMNS)


def quarantined_sales(checked: DataFrame) -> DataFrame:
    """Rejected sales with the fact's own key values and the failing key columns."""
    return checked.filter(~F.col("accepted")).select(*QUARANTINE_COLUMNS)


def split_overlap(checked: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Number of distinct sale ids found both accepted and quarantined (0 for a correct split).

    Nearly every sale has an id of its own, so the ids are dealt over an explicit number of tasks, each with a small table of them;
    ``source`` as for ``discarded_sales``.
    """
    tasks = _parts(checked, source)
    per_id = checked.select("sale_id", "accepted").repartition(tasks, "sale_id").groupBy("sale_id").agg(F.max(F.col("accepted").cast("int")).alias("a"),
                                            F.min(F.col("accepted").cast("int")).alias("b"))
    return per_id.agg(F.count_if(F.col("a") != F.col("b")).alias("overlap_ids"))


def reconcile_counts(checked: DataFrame) -> DataFrame:
    """Source, accepted and dropped sale rows, from one pass."""
    counts = checked.agg(F.count(F.lit(1)).alias("source_rows"), F.count_if(F.col("accepted")).alias("accepted_rows"))
    return counts.withColumn("dropped_rows", F.col("source_rows") - F.col("accepted_rows"))


def foreign_key_quality(checked: DataFrame, buyers: DataFrame, products: DataFrame) -> DataFrame:
    """Per dimension: total, valid and invalid sales and the valid share in percent."""
    return key_quality(checked, sale_keys(buyers, products, names=False))


def star(fact: DataFrame, buyers: DataFrame, products: DataFrame, how: str) -> DataFrame:
    """Plain star join (repeated dimension keys multiply rows): 'inner' or 'left'."""
    joined = enrich(fact.select(*SALE_COLUMNS), [(buyers.select("customer_id", "customer_name"), "customer_id"),
                                                 (products.select("product_id", "product_name"), "product_id")], how)
    return joined.select(*ACCEPTED_COLUMNS)


COPIES_PER_TASK = 100_000  # copies of one row written out by one task
COUNTED_APART = 64  # groups of tasks whose copies of a row are counted apart


def _parts(checked: DataFrame, source: DataFrame | None) -> int:
    """In how many parts to deal checked sales: the session's number, or one that fits the rows of ``source``."""
    return parts_for(source.count()) if source is not None else int(checked.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def discarded_sales(checked: DataFrame, copies_per_task: int = COPIES_PER_TASK, source: DataFrame | None = None) -> DataFrame:
    """Source sales whose id never reached the accepted set, repeats kept.

    Of an accepted sale only the id is of interest, so its other columns are blanked before
    the shuffle: whole rows travel for rejected sales alone. Copies are collapsed next, those
    from different tasks apart, so a sale whose copies make up a large share of the rows is counted
    by several tasks and becomes a few rows with counts. Whether an id reached the accepted set is then a window over
    the few versions of each id. Finally the copies are written back out in chunks of
    at most ``copies_per_task`` rows, spread over tasks by a shuffle of the small
    chunk descriptors, so no task has to produce a hot sale's copies alone.

    All rows are dealt in explicit numbers of parts, since adaptive execution would merge parts by their
    compressed size, which says little about the memory that their rows take. The rows of ``source``, the table
    that was checked, are counted for this.
    """
    parts = _parts(checked, source)
    blanked = [F.when(~F.col("accepted"), F.col(c)).alias(c) for c in SALE_COLUMNS[1:]]
    version = [*SALE_COLUMNS, "accepted", "__from"]
    rows = checked.select("sale_id", *blanked, "accepted", F.pmod(F.spark_partition_id(), F.lit(COUNTED_APART)).alias("__from"))
    versions = rows.repartition(parts, *version).groupBy(*version).agg(F.count(F.lit(1)).alias("__n")).repartition(parts, "sale_id")
    reached = F.max(F.col("accepted")).over(Window.partitionBy("sale_id"))
    lost = versions.withColumn("__reached", reached).filter(~F.col("__reached"))
    chunks = lost.select(*SALE_COLUMNS, "__from", "__n", F.explode(
        F.sequence(F.lit(0), F.floor((F.col("__n") - 1) / copies_per_task).cast("long"))).alias("__chunk"))
    size = F.least(F.lit(copies_per_task).cast("long"), F.col("__n") - F.col("__chunk") * copies_per_task)
    # An explicit partition count keeps adaptive execution from merging the small
    # descriptor shuffle back into one task.
    tasks = int(checked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(tasks, "sale_id", "__from", "__chunk").withColumn("__size", size)
    return spread.select(*SALE_COLUMNS, F.explode(F.array_repeat(F.lit(0), F.col("__size").cast("int"))).alias(
        "__copy")).select(*SALE_COLUMNS)


def customer_master(buyers: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per customer id of either table: whether it is in the catalogue, its smallest name, how many names
    it has (exact text), and its distinct regions in order. Repeats change nothing; a NULL id is no customer."""
    both = buyers.select("customer_id", F.lit(True).alias("listed"), "customer_name", F.lit(None).cast("string").alias("region"))
    both = both.unionByName(regions.select("customer_id", F.lit(False).alias("listed"),
                                           F.lit(None).cast("string").alias("customer_name"), "region"))
    return both.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("listed").alias("in_catalogue"), F.min("customer_name").alias("customer_name"),
        F.count_distinct("customer_name").alias("name_count"), F.sort_array(F.collect_set("region")).alias("regions"))


def sales_with_region(accepted: DataFrame, regions: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Accepted sales with each region row of their customer (customers without one drop out); ``source`` as for ``enrich``."""
    return enrich(accepted.select(*SALE_COLUMNS), [(regions.select("customer_id", "region"), "customer_id")],
                  source=source).select(*SALE_COLUMNS, "region")


def regions_without_sales(accepted: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct non-NULL regions with no accepted sale, from one pass over the regions.

    Accepted sales are first reduced to their distinct customers (combined map-side).
    """
    buyers_with_sales = accepted.select("customer_id").distinct().withColumn("__sold", F.lit(True))
    flagged = regions.filter(F.col("region").isNotNull()).select("customer_id", "region").join(
        buyers_with_sales, "customer_id", "left")
    per_region = flagged.groupBy("region").agg(F.max(F.coalesce(F.col("__sold"), F.lit(False))).alias("__sold"))
    return per_region.filter(~F.col("__sold")).select("region")


def regional_report(accepted: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region: accepted sales, distinct customers and amount (pre-aggregated per customer)."""
    per_customer = accepted.groupBy("customer_id").agg(F.count("sale_id").alias("n"), F.sum("amount").alias("s"))
    joined = per_customer.join(regions.select("customer_id", "region"), "customer_id")
    report = joined.groupBy("region").agg(
        F.sum("n").alias("sales"), F.count_distinct("customer_id").alias("customers"),
        F.sum("s").cast(MONEY_TOTAL).alias("amount"))
    return report


REGIONAL_ORDER = [("amount", "desc_nulls_last"), ("region", "asc_nulls_last")]


def sales_by_customer(fact: DataFrame, buyers: DataFrame) -> DataFrame:
    """Sale count and amount per customer name; every buyers row with the id joins."""
    per_id = fact.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
    joined = per_id.join(buyers.select("customer_id", "customer_name"), "customer_id")
    return joined.groupBy("customer_name").agg(F.sum("n").alias("sales"), F.sum("s").cast(MONEY_TOTAL).alias("amount"))


CUSTOMER_ORDER = [("amount", "desc_nulls_last"), ("customer_name", "asc_nulls_last")]


def sales_by_product(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, units and amount per product name; every products row with the id joins."""
    per_id = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"),
                                            F.sum("amount").alias("s"))
    joined = per_id.join(products.select("product_id", "product_name"), "product_id")
    return joined.groupBy("product_name").agg(F.sum("n").alias("sales"), F.sum("q").cast("long").alias("units"),
                                              F.sum("s").cast(MONEY_TOTAL).alias("amount"))


PRODUCT_ORDER = [("amount", "desc_nulls_last"), ("product_name", "asc_nulls_last")]


def top_customer(by_customer: DataFrame) -> DataFrame:
    """The customer name with the largest amount; ties go to the smallest name."""
    return top_k(by_customer, [F.col("amount").desc_nulls_last(), F.col("customer_name").asc_nulls_last()], 1)


def approx_buyers_by_region(fact: DataFrame, regions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers with sales per region (HyperLogLog++, relative error ``rsd``).

    Sales are first reduced to their distinct customers, which Spark combines map-side.
    """
    buyers_with_sales = fact.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    joined = buyers_with_sales.join(regions.select("customer_id", "region"), "customer_id")
    return joined.groupBy("region").agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))


def buyer_labels(buyers: DataFrame) -> DataFrame:
    """Display label ('<trimmed name> #<id>') and normalised (trimmed, lower-case) name per buyers row."""
    name = F.trim(F.col("customer_name"))
    return buyers.select(
        "customer_id",
        F.concat(name, F.lit(" #"), F.col("customer_id").cast("string")).alias("label"),
        F.lower(name).alias("normalized_name"),
    )


def first_nonpositive_sale(fact: DataFrame) -> DataFrame:
    """The sale with the smallest id among those with a zero or negative quantity."""
    return top_k(fact.select(*SALE_COLUMNS).filter(F.col("quantity") <= 0), [F.col("sale_id").asc()], 1)


def customer_orphans(fact: DataFrame, buyers: DataFrame) -> DataFrame:
    """Sales whose customer is NULL or found in no customer row."""
    return orphans(fact.select(*SALE_COLUMNS), buyers, "customer_id")


def product_orphans(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales whose product is NULL or found in no product row (exact text)."""
    return orphans(fact.select(*SALE_COLUMNS), products, "product_id")


# -- the validation run ---------------------------------------------------------------------
RUN_SCHEMA = T.StructType([
    T.StructField("source_rows", T.LongType()), T.StructField("accepted_rows", T.LongType()),
    T.StructField("quarantined_rows", T.LongType()), T.StructField("customer_valid_percentage", T.DoubleType()),
    T.StructField("product_valid_percentage", T.DoubleType()),
])


def _percent(valid: int, total: int) -> float | None:
    if not total:
        return None
    return float((Decimal(valid) * 100 / Decimal(total)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def write_split(lake: Lake, checked: DataFrame, run: RunStamp, layer: str = "silver") -> dict:
    """Write accepted and quarantined sales in one job, as the two partitions of one table.

    One job means one scan, one set of joins, and a single commit: the accepted and
    quarantined outputs are replaced together, so readers always see a disjoint split
    that covers the source. Row and key counts are observed during the write.
    """
    table = checked.select(*ACCEPTED_COLUMNS, "reasons", "customer_id_found", "product_id_found",
                           F.when(F.col("accepted"), "accepted").otherwise("quarantined").alias("outcome"))
    return lake.write(table, layer, CHECKED_TABLE, run, partition_by=["outcome"], metrics=[
        F.count_if(F.col("outcome") == "accepted").alias("accepted"),
        F.count_if(F.col("customer_id_found")).alias("customer_ok"),
        F.count_if(F.col("product_id_found")).alias("product_ok"),
    ])


def stored_accepted(lake: Lake, layer: str = "silver", run: RunStamp | None = None) -> DataFrame:
    """The accepted sales of ``run``'s split, or of the newest (a partition-pruned read)."""
    return lake.read(layer, CHECKED_TABLE, run).filter(F.col("outcome") == "accepted").select(*ACCEPTED_COLUMNS)


def stored_quarantine(lake: Lake, layer: str = "silver", run: RunStamp | None = None) -> DataFrame:
    """The quarantined sales of ``run``'s split, or of the newest, with reasons (a partition-pruned read)."""
    return lake.read(layer, CHECKED_TABLE, run).filter(F.col("outcome") == "quarantined").select(*QUARANTINE_COLUMNS)


def register_split_views(lake: Lake, layer: str = "silver") -> None:
    """Expose the newest split to SQL as the views ``accepted_sales`` and ``quarantined_sales``."""
    stored_accepted(lake, layer).createOrReplaceTempView("accepted_sales")
    stored_quarantine(lake, layer).createOrReplaceTempView("quarantined_sales")


def validation_report(spark: SparkSession, metrics: dict) -> DataFrame:
    """One row of split counts and key quality from the metrics observed by ``write_split``."""
    total, accepted = int(metrics["rows"]), int(metrics["accepted"])
    row = (total, accepted, total - accepted, _percent(int(metrics["customer_ok"]), total),
           _percent(int(metrics["product_ok"]), total))
    return spark.createDataFrame([row], RUN_SCHEMA)


# -- expected results as DuckDB SQL, used by the tests to check the jobs above -------
_SALE = ", ".join(f"f.{c}" for c in SALE_COLUMNS)
_NAMED_DIMS = """c AS (SELECT customer_id, min(customer_name) AS customer_name FROM buyers
       WHERE customer_id IS NOT NULL GROUP BY customer_id),
  p AS (SELECT product_id, min(product_name) AS product_name FROM products
       WHERE product_id IS NOT NULL GROUP BY product_id)"""
_CHECKED_SQL = f"""
  SELECT {_SALE}, c.customer_name, p.product_name, c.customer_id IS NOT NULL AS customer_found,
         p.product_id IS NOT NULL AS product_found,
         c.customer_id IS NOT NULL AND p.product_id IS NOT NULL AS accepted
  FROM sale_fact f LEFT JOIN c ON f.customer_id = c.customer_id LEFT JOIN p ON f.product_id = p.product_id"""

ACCEPTED_SALES_SQL = f"""
WITH {_NAMED_DIMS}, k AS ({_CHECKED_SQL})
SELECT {', '.join(ACCEPTED_COLUMNS)} FROM k WHERE accepted
"""

QUARANTINED_SALES_SQL = f"""
WITH {_NAMED_DIMS}, k AS ({_CHECKED_SQL})
SELECT {', '.join(SALE_COLUMNS)},
  concat_ws(', ', CASE WHEN NOT customer_found THEN 'customer_id' END,
                  CASE WHEN NOT product_found THEN 'product_id' END) AS reasons
FROM k WHERE NOT accepted
"""

SPLIT_OVERLAP_SQL = f"""
WITH {_NAMED_DIMS}, k AS ({_CHECKED_SQL})
SELECT CAST(count(*) AS BIGINT) AS overlap_ids FROM
  (SELECT DISTINCT sale_id FROM k WHERE accepted) a JOIN (SELECT DISTINCT sale_id FROM k WHERE NOT accepted) q USING (sale_id)
"""

RECONCILE_COUNTS_SQL = f"""
WITH {_NAMED_DIMS}, k AS ({_CHECKED_SQL})
SELECT CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) FILTER (WHERE accepted) AS BIGINT) AS accepted_rows,
       CAST(count(*) FILTER (WHERE NOT accepted) AS BIGINT) AS dropped_rows FROM k
"""

FOREIGN_KEY_QUALITY_SQL = f"""
WITH {_NAMED_DIMS}, k AS ({_CHECKED_SQL}),
t AS (SELECT count(*) AS total, count(*) FILTER (WHERE customer_found) AS cv,
             count(*) FILTER (WHERE product_found) AS pv FROM k)
SELECT 'customers' AS dimension, CAST(total AS BIGINT) AS total_sales, CAST(cv AS BIGINT) AS valid_sales,
       CAST(total - cv AS BIGINT) AS invalid_sales,
       CAST(round(CAST(cv AS DECIMAL(38,4)) * 100 / NULLIF(total, 0), 2) AS DOUBLE) AS valid_percentage FROM t
UNION ALL
SELECT 'products', CAST(total AS BIGINT), CAST(pv AS BIGINT), CAST(total - pv AS BIGINT),
       CAST(round(CAST(pv AS DECIMAL(38,4)) * 100 / NULLIF(total, 0), 2) AS DOUBLE) FROM t
"""

SALES_VALIDATION_RUN_SQL = f"""
WITH {_NAMED_DIMS}, k AS ({_CHECKED_SQL}),
t AS (SELECT count(*) AS total, count(*) FILTER (WHERE accepted) AS acc, count(*) FILTER (WHERE customer_found) AS cv,
             count(*) FILTER (WHERE product_found) AS pv FROM k)
SELECT CAST(total AS BIGINT) AS source_rows, CAST(acc AS BIGINT) AS accepted_rows,
       CAST(total - acc AS BIGINT) AS quarantined_rows,
       CAST(round(CAST(cv AS DECIMAL(38,4)) * 100 / NULLIF(total, 0), 2) AS DOUBLE) AS customer_valid_percentage,
       CAST(round(CAST(pv AS DECIMAL(38,4)) * 100 / NULLIF(total, 0), 2) AS DOUBLE) AS product_valid_percentage
FROM t
"""

SALES_STAR_INNER_SQL = f"""
SELECT {_SALE}, b.customer_name, p.product_name
FROM sale_fact f JOIN buyers b ON f.customer_id = b.customer_id JOIN products p ON f.product_id = p.product_id
"""

SALES_STAR_LEFT_SQL = f"""
SELECT {_SALE}, b.customer_name, p.product_name
FROM sale_fact f LEFT JOIN buyers b ON f.customer_id = b.customer_id LEFT JOIN products p ON f.product_id = p.product_id
"""

CUSTOMER_ORPHANS_SQL = f"""
SELECT {_SALE} FROM sale_fact f
WHERE f.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM buyers b WHERE b.customer_id = f.customer_id)
"""

PRODUCT_ORPHANS_SQL = f"""
SELECT {_SALE} FROM sale_fact f
WHERE f.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = f.product_id)
"""

DISCARDED_SALES_SQL = f"""
WITH {_NAMED_DIMS}, k AS ({_CHECKED_SQL})
SELECT {_SALE} FROM sale_fact f WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.accepted AND k.sale_id = f.sale_id)
"""

CUSTOMER_MASTER_SQL = """
WITH ids AS (SELECT customer_id FROM buyers UNION SELECT customer_id FROM buyer_regions),
n AS (SELECT customer_id, min(customer_name) AS customer_name, count(DISTINCT customer_name) AS names FROM buyers GROUP BY customer_id),
r AS (SELECT customer_id, list_sort(list(DISTINCT region) FILTER (WHERE region IS NOT NULL)) AS regions
      FROM buyer_regions GROUP BY customer_id)
SELECT i.customer_id, n.customer_id IS NOT NULL AS in_catalogue, n.customer_name,
       CAST(coalesce(n.names, 0) AS BIGINT) AS name_count, coalesce(r.regions, []) AS regions
FROM ids i LEFT JOIN n ON i.customer_id = n.customer_id LEFT JOIN r ON i.customer_id = r.customer_id
WHERE i.customer_id IS NOT NULL
"""

SALES_WITH_REGION_SQL = f"""
WITH {_NAMED_DIMS}, k AS ({_CHECKED_SQL})
SELECT {', '.join('k.' + c for c in SALE_COLUMNS)}, r.region FROM k JOIN buyer_regions r ON k.customer_id = r.customer_id
WHERE k.accepted
"""

REGIONS_WITHOUT_SALES_SQL = f"""
WITH {_NAMED_DIMS}, k AS ({_CHECKED_SQL})
SELECT DISTINCT region FROM buyer_regions WHERE region IS NOT NULL AND region NOT IN (
  SELECT r.region FROM k JOIN buyer_regions r ON k.customer_id = r.customer_id WHERE k.accepted AND r.region IS NOT NULL)
"""

REGIONAL_REPORT_SQL = f"""
WITH {_NAMED_DIMS}, k AS ({_CHECKED_SQL})
SELECT r.region, CAST(count(k.sale_id) AS BIGINT) AS sales, CAST(count(DISTINCT k.customer_id) AS BIGINT) AS customers,
       CAST(sum(k.amount) AS DECIMAL(28,2)) AS amount
FROM k JOIN buyer_regions r ON k.customer_id = r.customer_id WHERE k.accepted GROUP BY r.region
"""

SALES_BY_CUSTOMER_SQL = """
SELECT b.customer_name, CAST(count(*) AS BIGINT) AS sales, CAST(sum(f.amount) AS DECIMAL(28,2)) AS amount
FROM sale_fact f JOIN buyers b ON f.customer_id = b.customer_id GROUP BY b.customer_name
"""

SALES_BY_PRODUCT_SQL = """
SELECT p.product_name, CAST(count(*) AS BIGINT) AS sales, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(f.amount) AS DECIMAL(28,2)) AS amount
FROM sale_fact f JOIN products p ON f.product_id = p.product_id GROUP BY p.product_name
"""

TOP_CUSTOMER_SQL = f"""
SELECT * FROM ({SALES_BY_CUSTOMER_SQL}) ORDER BY amount DESC NULLS LAST, customer_name ASC NULLS LAST LIMIT 1
"""

BUYER_LABELS_SQL = """
SELECT customer_id, trim(customer_name) || ' #' || CAST(customer_id AS VARCHAR) AS label,
       lower(trim(customer_name)) AS normalized_name FROM buyers
"""

JOIN_INNER_SQL = f"SELECT {_SALE}, b.customer_name FROM sale_fact f JOIN buyers b ON f.customer_id = b.customer_id"
JOIN_LEFT_SQL = f"SELECT {_SALE}, b.customer_name FROM sale_fact f LEFT JOIN buyers b ON f.customer_id = b.customer_id"
TOP_K_SQL = f"""
SELECT * FROM ({SALES_BY_CUSTOMER_SQL}) ORDER BY amount DESC NULLS LAST, customer_name ASC NULLS LAST LIMIT 10
"""

FIRST_NONPOSITIVE_SALE_SQL = f"""
SELECT {', '.join(SALE_COLUMNS)} FROM sale_fact WHERE quantity <= 0 ORDER BY sale_id LIMIT 1
"""
