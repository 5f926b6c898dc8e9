"""Physical plans: built-in expressions only, single scans, pushed filters, pruned columns and top-k."""

import os

import pytest

from strata.plans import loads
from strata.plans.sales import jobs as sales
from strata.plans.sales import sheet
from strata.plans.tournament import jobs as tournament
from strata.plans.tournament import matches as M


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


READ_ONLY = [
    (tournament, ["team_label_parse", "parse_score", "played_matches", "team_match_results", "group_stage_standings",
                  "typed_players", "typed_goalkeepers", "duplicate_player_ids"]),
    (loads, ["load_log_validation", "gate_first_failure", "schema_contract", "loads_enriched", "loads_by_day",
             "high_volume_countries"]),
    (sheet, ["price_stats_by_category", "sale_records_describe", "sale_records_quartiles", "daily_seller_products",
             "value_domains", "category_sales_totals"]),
    (sales, ["split_overlap", "foreign_key_quality", "sales_star_left", "discarded_sales", "regional_report",
             "sales_by_customer", "approx_distinct_buyers_by_region", "first_nonpositive_sale"]),
]


@pytest.mark.parametrize("module,name", [(m, n) for m, names in READ_ONLY for n in names],
                         ids=[n for _, names in READ_ONLY for n in names])
def test_no_python_evaluation(spark, root, module, name):
    text = plan(getattr(module, f"run_{name}")(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text, (name, node)


def test_team_results_scan_fixtures_once(spark, root):
    text = plan(M.team_results(M.played_matches(M.fixtures(spark, root))))
    assert text.count("FileScan parquet") == 1
    assert "Generate inline" in text


def test_validation_is_one_pass(spark, root):
    assert plan(loads.run_load_log_validation(spark, root)).count("FileScan parquet") == 1


def test_top_k_is_bounded(spark, root):
    text = plan(sales.run_first_nonpositive_sale(spark, root))
    assert "TakeOrderedAndProject" in text
    assert "PushedFilters: [IsNotNull(quantity), LessThanOrEqual(quantity,0)]" in text


def test_filters_reach_the_scan_and_columns_are_pruned(spark, root):
    text = plan(sheet.run_category_sales_totals(spark, root))
    assert "EqualTo(category,Computo)" in text
    assert "ReadSchema: struct<category:string,quantity:int,price:int>" in text
    seller = plan(sheet.seller_report(sheet.sheet(spark, root)))
    pushed = seller[seller.index("PushedFilters"):]
    assert "IsNotNull(country)" in pushed and "GreaterThanOrEqual(sale_date" in pushed


def test_revenue_is_aggregated_before_the_join(spark, root):
    text = plan(sales.run_sales_by_customer(spark, root))
    assert "ReadSchema: struct<customer_id:bigint,amount:decimal(18,2)>" in text
    # partial and final aggregation per customer id below the join, then per name above it
    assert text.count("HashAggregate") >= 4


def test_hot_keys_are_split_when_dimensions_are_too_big_to_broadcast(spark, tmp_path):
    from pyspark.sql import functions as F

    from strata.plans.sales import star as S

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # One customer holds a third of the sales, one product a quarter (made up for the test).
        fact = spark.range(120000).select(
            F.col("id").alias("sale_id"),
            F.when(F.col("id") % 3 == 0, F.lit(100)).otherwise(F.col("id") % 4000).alias("customer_id"),
            F.concat(F.lit("P"), F.when(F.col("id") % 4 == 0, 7).otherwise(F.col("id") % 500).cast("string")).alias("product_id"),
            F.lit(1).cast("long").alias("quantity"), F.lit(2).cast("decimal(18,2)").alias("amount"))
        buyers = spark.range(4000).select(F.col("id").alias("customer_id"), F.lit("name").alias("customer_name"))
        products = spark.range(500).select(F.concat(F.lit("P"), F.col("id").cast("string")).alias("product_id"),
                                           F.lit("item").alias("product_name"))
        for name, table in (("fact", fact), ("buyers", buyers), ("products", products)):
            table.write.parquet(f"{tmp_path}/{name}")
        checked = S.checked_sales(*(spark.read.parquet(f"{tmp_path}/{name}") for name in ("fact", "buyers", "products")))
        rows = checked.collect()
        assert len(rows) == 120000 and all(r.accepted for r in rows)
        assert "SortMergeJoin(skew=true) [customer_id" in plan(checked)
        assert "SortMergeJoin(skew=true) [product_id" in plan(checked)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def final_plan(df) -> str:
    df.collect()
    return plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize("module,name,table", [
    (sales, "discarded_sales", "sale_id"),
    (sheet, "value_domains", "sale_date"),
    (sheet, "profile_summary", "record_id"),
    (sales, "split_overlap", "sale_id"),
])
def test_source_is_scanned_once(spark, root, module, name, table):
    text = final_plan(getattr(module, f"run_{name}")(spark, root))
    scans = [line for line in text.split("\n") if "FileScan parquet" in line and table in line]
    assert len(scans) == 1, scans


def test_hot_copies_of_a_sale_are_written_out_by_many_tasks(spark):
    from pyspark.sql import functions as F

    from strata.plans.sales import star as S

    # A third of the rows are copies of sale -7, whose customers are unknown (made up for the test).
    hot = F.col("id") % 3 == 0
    fact = spark.range(90000).select(
        F.when(hot, F.lit(-7)).otherwise(F.col("id")).alias("sale_id"),
        F.when(hot, F.lit(5000)).otherwise(F.col("id") % 1000).alias("customer_id"),
        F.lit("P1").alias("product_id"), F.lit(1).cast("long").alias("quantity"),
        F.lit(1).cast("decimal(18,2)").alias("amount"))
    buyers = spark.range(1000).select(F.col("id").alias("customer_id"), F.lit("c").alias("customer_name"))
    products = spark.createDataFrame([("P1", "p")], "product_id string, product_name string")
    discarded = S.discarded_sales(S.checked_sales(fact, buyers, products, names=False), copies_per_task=1000)
    per_task = discarded.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in per_task) == 30000
    assert len(per_task) > 1 and max(r["count"] for r in per_task) < 30000


def test_hot_customer_is_split_in_region_and_orphan_joins(spark):
    from pyspark.sql import functions as F

    from strata.plans.sales import star as S

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # One customer holds a third of the sales (made up for the test).
        fact = spark.range(120000).select(
            F.col("id").alias("sale_id"),
            F.when(F.col("id") % 3 == 0, F.lit(100)).otherwise(F.col("id") % 4000).alias("customer_id"),
            F.concat(F.lit("P"), (F.col("id") % 500).cast("string")).alias("product_id"),
            F.lit(1).cast("long").alias("quantity"), F.lit(2).cast("decimal(18,2)").alias("amount"))
        buyers = spark.range(4000).select(F.col("id").alias("customer_id"), F.lit("n").alias("customer_name"))
        products = spark.range(500).select(F.concat(F.lit("P"), F.col("id").cast("string")).alias("product_id"),
                                           F.lit("i").alias("product_name"))
        regions = spark.range(4000).select(F.col("id").alias("customer_id"), F.lit("Norte").alias("region"))
        accepted = S.checked_sales(fact, buyers, products, names=False).filter("accepted")
        with_region = S.sales_with_region(accepted, regions)
        assert with_region.count() == 120000
        assert "SortMergeJoin(skew=true) [customer_id" in final_plan(with_region)
        trimmed = buyers.filter("customer_id <> 100")
        orphans = S.customer_orphans(fact, trimmed)
        assert orphans.count() == fact.filter("customer_id = 100").count()
        assert "SortMergeJoin(skew=true) [customer_id" in final_plan(orphans)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.fixture
def hot_star(spark, tmp_path, monkeypatch):
    """(fact, buyers, products): one customer holds a third of the sales, one product a quarter (made up for the test)."""
    from pyspark.sql import functions as F

    from strata.operators import relational

    monkeypatch.setattr(relational, "ROWS_TOGETHER", 2000)
    key = F.when(F.col("id") % 3 == 0, F.lit(100)).when(F.col("id") % 50 != 1, F.col("id") % 4000)
    fact = spark.range(60000).select(
        F.col("id").alias("sale_id"), key.alias("customer_id"),
        F.concat(F.lit("P"), F.when(F.col("id") % 4 == 0, 7).otherwise(F.col("id") % 500).cast("string")).alias("product_id"),
        F.lit(1).cast("long").alias("quantity"), F.lit(2).cast("decimal(18,2)").alias("amount"))
    fact.write.parquet(f"{tmp_path}/fact")
    names = spark.range(3000).select(F.col("id").alias("customer_id"), F.lit("n").alias("customer_name"))
    buyers = names.union(names.filter("customer_id = 100"))
    products = spark.range(7, 400).select(F.concat(F.lit("P"), F.col("id").cast("string")).alias("product_id"), F.lit("i").alias("product_name"))
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark.read.parquet(f"{tmp_path}/fact"), buyers, products
    for k, v in saved.items():
        spark.conf.set(k, v)


def test_sales_of_hot_keys_are_joined_by_many_tasks(spark, hot_star, monkeypatch):
    from collections import Counter

    from pyspark.sql import functions as F

    from strata.operators import relational
    from strata.plans.sales import star as S

    fact, buyers, products = hot_star

    def jobs():
        checked = S.checked_sales(fact, buyers, products)
        return [checked, S.sales_with_region(checked, buyers.withColumnRenamed("customer_name", "region"), fact),
                S.star(fact, buyers, products, "inner"), S.star(fact, buyers, products, "left"),
                S.customer_orphans(fact, buyers.filter("customer_id <> 100")), S.product_orphans(fact, products.filter("product_id <> 'P7'"))]

    dealt = jobs()
    found = [Counter(df.collect()) for df in dealt]
    for df in dealt:  # the hot product's quarter, or the hot customer's third, would all be in one task
        largest = df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert largest < 0.25 * df.count()
    monkeypatch.setattr(relational, "ROWS_TOGETHER", 1 << 20)
    assert found == [Counter(df.collect()) for df in jobs()]


def test_no_part_gets_several_large_shares_of_a_crowded_key(spark, hot_star):
    from strata.operators.relational import crowded

    found = crowded(hot_star[0], ["customer_id", "product_id"])  # of 60,000 rows, 20,000 have one customer and 15,000 one product
    assert max(found["customer_id"].tasks) >= 40 and max(found["product_id"].tasks) >= 30


def test_sales_are_dealt_out_before_they_are_looked_up(spark, hot_star):
    from strata.plans.sales import star as S

    fact, buyers, _ = hot_star
    orphans = plan(S.customer_orphans(fact, buyers))  # outermost first
    assert orphans.index("Join") < orphans.index("REPARTITION_BY_NUM")


def test_sales_are_grouped_in_explicit_numbers_of_parts(spark, hot_star):
    from strata.plans.sales import star as S

    fact, buyers, products = hot_star
    discarded = plan(S.discarded_sales(S.checked_sales(fact, buyers, products, names=False), source=fact))
    by_sale = [line for line in discarded.split("\n") if "hashpartitioning(sale_id" in line]
    assert len(by_sale) == 3 and all("REPARTITION_BY_NUM" in line for line in by_sale)
