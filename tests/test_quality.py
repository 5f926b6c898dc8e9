"""Rules, gates, contracts and the foreign-key split on small invented rows."""

import decimal

import pytest
from pyspark.sql import functions as F

from strata.operators import quality as Q
from strata.plans import loads
from strata.plans.sales import star as S

LOG_SCHEMA = "load_id bigint, load_date string, country string, file_name string, records bigint, status string"


def log(spark):
    # Made-up deliveries for the test, including deliberately broken dates, codes and names.
    rows = [
        (1, "2025-01-31", "MX", "a.csv", 10, "OK"),
        (2, "2025/01/31", "US", "b.csv", 5, "ERROR"),
        (3, "2024-02-30", "BR", "c.CSV", 0, "ok"),       # bad date, suffix, count, status
        (4, None, None, None, None, None),              # only the date rule catches NULLs
        (5, "31/01/2025", "MEX", "dir/d.csv.gz", -1, "Error "),
        (5, "31/01/2025", "MEX", "dir/d.csv.gz", -1, "Error "),  # a repeated row counts twice
        (6, "2025-1-5", "mx", "e.csv", 3, "PENDING"),
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_rules_null_semantics_and_report(spark):
    df = log(spark)
    report = {r.rule: (r.position, r.violations) for r in Q.validate(df, loads.load_log_rules()).collect()}
    assert report == {
        "valid_date": (1, 5), "country_code": (2, 3), "file_suffix": (3, 3),
        "positive_records": (4, 3), "allowed_status": (5, 4),
    }
    assert [r.load_id for r in Q.violations(df, loads.rule("valid_date")).collect()] == [3, 4, 5, 5, 6]
    first = Q.first_failure(Q.validate(df, loads.load_log_rules())).collect()
    assert [(r.position, r.rule) for r in first] == [(1, "valid_date")]


def test_enforce_and_gate_raise_with_every_rule(spark):
    report = Q.validate(log(spark), loads.load_log_rules())
    with pytest.raises(Q.DataQualityError) as err:
        Q.enforce(report)
    for name in ["valid_date", "country_code", "file_suffix", "positive_records", "allowed_status"]:
        assert name in str(err.value)
    with pytest.raises(Q.DataQualityError, match="valid_date"):
        Q.gate(report)
    clean = log(spark).filter("load_id <= 2")
    Q.enforce(Q.validate(clean, loads.load_log_rules()))
    Q.gate(Q.validate(clean, loads.load_log_rules()))
    assert Q.first_failure(Q.validate(clean, loads.load_log_rules())).count() == 0


def test_schema_contract(spark):
    df = log(spark).drop("status")
    report = {r.column_name: (r.status, r.null_count) for r in Q.check_contract(df, loads.EXPECTED_COLUMNS).collect()}
    assert report == {"load_id": ("extra", 0), "load_date": ("present", 1), "country": ("present", 1),
                      "file_name": ("present", 1), "records": ("present", 1), "status": ("missing", None)}
    with pytest.raises(Q.DataQualityError):
        Q.enforce_contract(Q.check_contract(df, loads.EXPECTED_COLUMNS))
    Q.enforce_contract(Q.check_contract(log(spark).drop("load_id"), loads.EXPECTED_COLUMNS))


def star_tables(spark):
    # Made-up sales, customers and products for the test, with unknown, NULL and repeated keys.
    d = decimal.Decimal
    fact = spark.createDataFrame([
        (1, 10, "P1", 2, d("10.00")), (2, 10, "P9", 1, d("5.00")), (3, 99, "P1", 1, d("3.50")),
        (4, None, "P2", 1, d("1.00")), (5, 11, None, None, None), (6, 11, "p1", 1, d("2.00")),
        (7, 11, "P1 ", 1, d("2.00")), (8, 12, "P2", 3, None), (8, 12, "P2", 3, None),
    ], "sale_id bigint, customer_id bigint, product_id string, quantity bigint, amount decimal(18,2)")
    buyers = spark.createDataFrame([(10, "Ana"), (10, "ana"), (11, None), (12, "Beto")],
                                   "customer_id bigint, customer_name string")
    products = spark.createDataFrame([("P1", "Laptop"), ("P1", "Laptop"), ("P2", None)],
                                     "product_id string, product_name string")
    return fact, buyers, products


def test_split_partitions_the_fact(spark):
    fact, buyers, products = star_tables(spark)
    checked = S.checked_sales(fact, buyers, products)
    accepted = S.accepted_sales(checked).orderBy("sale_id").collect()
    rejected = S.quarantined_sales(checked).orderBy("sale_id").collect()
    assert [(r.sale_id, r.customer_name, r.product_name) for r in accepted] == [
        (1, "Ana", "Laptop"), (8, "Beto", None), (8, "Beto", None)]
    assert [(r.sale_id, r.customer_id, r.product_id, r.reasons) for r in rejected] == [
        (2, 10, "P9", "product_id"), (3, 99, "P1", "customer_id"), (4, None, "P2", "customer_id"),
        (5, 11, None, "product_id"), (6, 11, "p1", "product_id"), (7, 11, "P1 ", "product_id")]
    assert len(accepted) + len(rejected) == fact.count()
    assert S.split_overlap(checked).collect()[0].overlap_ids == 0
    assert tuple(S.reconcile_counts(checked).collect()[0]) == (9, 3, 6)
    quality = {r.dimension: tuple(r)[1:] for r in S.foreign_key_quality(checked, buyers, products).collect()}
    assert quality == {"customers": (9, 7, 2, 77.78), "products": (9, 5, 4, 55.56)}


def test_empty_fact_gives_null_share(spark):
    fact, buyers, products = star_tables(spark)
    empty = fact.filter(F.lit(False))
    quality = S.foreign_key_quality(S.checked_sales(empty, buyers, products), buyers, products).collect()
    assert [(r.total_sales, r.valid_percentage) for r in quality] == [(0, None), (0, None)]


def test_star_joins_multiply_on_repeated_keys(spark):
    fact, buyers, products = star_tables(spark)
    inner = S.star(fact, buyers, products, "inner").collect()
    assert sorted(r.sale_id for r in inner) == [1, 1, 1, 1, 8, 8]  # two buyers x two products rows for sale 1
    left = S.star(fact, buyers, products, "left")
    assert left.count() == 14  # sale 1: 2 x 2 rows; sales 2 and 3: 2 rows each
    assert sorted(r.sale_id for r in S.customer_orphans(fact, buyers).collect()) == [3, 4]
    assert sorted(r.sale_id for r in S.product_orphans(fact, products).collect()) == [2, 5, 6, 7]


def test_revenue_reports_pre_aggregate_correctly(spark):
    fact, buyers, products = star_tables(spark)
    by_customer = {r.customer_name: (r.sales, r.amount) for r in S.sales_by_customer(fact, buyers).collect()}
    # customer 10 is listed twice, so its two sales join twice
    assert by_customer == {"Ana": (2, decimal.Decimal("15.00")), "ana": (2, decimal.Decimal("15.00")),
                           None: (3, decimal.Decimal("4.00")), "Beto": (2, None)}
    top = S.top_customer(S.sales_by_customer(fact, buyers)).collect()
    assert [(r.customer_name, r.sales) for r in top] == [("Ana", 2)]
    by_product = {r.product_name: (r.sales, r.units) for r in S.sales_by_product(fact, products).collect()}
    assert by_product == {"Laptop": (4, 6), None: (3, 7)}


def test_load_stops_on_broken_rules_and_writes_nothing(spark):
    import tempfile

    from strata.sources.lake import Lake, RunStamp

    lake = Lake(spark, tempfile.mkdtemp(prefix="strata-lake-"))
    with pytest.raises(Q.DataQualityError, match="valid_date"):
        loads.load_if_valid(log(spark), lake, RunStamp.now())
    with pytest.raises(Q.DataQualityError, match="allowed_status"):
        loads.load_if_valid(log(spark), lake, RunStamp.now(), fail_fast=False)
    clean = log(spark).filter("load_id <= 2")
    with pytest.raises(Q.DataQualityError, match="status missing"):
        loads.load_if_valid(clean.drop("status"), lake, RunStamp.now())
    with pytest.raises(Q.DataQualityError, match="note extra"):
        loads.load_if_valid(clean.withColumn("note", F.lit("x")), lake, RunStamp.now())
    assert not lake.exists("silver", "load_log")
    assert loads.load_if_valid(log(spark).filter("load_id <= 2"), lake, RunStamp.now()) == 2
    assert lake.read("silver", "load_log").count() == 2


def test_stored_split_is_readable_by_name(spark, data_dir):
    import os

    from strata.plans.sales import jobs

    report = jobs.run_sales_validation_run(spark, os.path.join(data_dir, "sf0.001")).first()
    assert spark.table("accepted_sales").count() == report.accepted_rows
    assert spark.table("quarantined_sales").count() == report.quarantined_rows
    assert report.accepted_rows + report.quarantined_rows == report.source_rows


def test_discarded_sales_follow_ids_not_rows(spark):
    fact, buyers, products = star_tables(spark)
    # Made-up conflict: sale 1 appears again with an unknown product; its id was reached, so it stays.
    extra = spark.createDataFrame([(1, 10, "P404", 1, None)], fact.schema)
    both = fact.unionByName(extra)
    discarded = sorted(r.sale_id for r in S.discarded_sales(S.checked_sales(both, buyers, products)).collect())
    assert discarded == [2, 3, 4, 5, 6, 7]


def test_required_columns_add_reasons(spark):
    fact, buyers, products = star_tables(spark)
    checked = S.checked_sales(fact, buyers, products, required=("quantity", "amount"))
    got = {r.sale_id: (r.accepted, r.reasons) for r in checked.collect()}
    assert got[1] == (True, "")
    assert got[8] == (False, "amount")  # known keys, but no amount
    assert got[5] == (False, "product_id, quantity, amount")
    assert got[3] == (False, "customer_id")


def test_strict_match_parsing_fails_on_unreadable_scores(spark):
    from strata.plans.tournament import matches as M

    rows = spark.createDataFrame([("Group stage", "Valdoria vd", "ab Brenta", "w/o")],
                                 "tournament_round string, home_team string, away_team string, final_score string")
    for c in ["tournament_week", "match_day", "match_date", "match_time", "attendance", "venue", "referee",
              "match_notes"]:
        rows = rows.withColumn(c, F.lit(None).cast("string"))
    assert M.played_matches(rows).count() == 0
    with pytest.raises(Exception, match="unreadable score"):
        M.played_matches(rows, strict=True).collect()


def test_key_quality_is_rounded_once(spark):
    flagged = spark.range(3_000_005).select((F.col("id") < 1_200_152).alias("key_found"))
    report = Q.key_quality(flagged, [Q.ForeignKey("key", spark.range(1), "id")])
    assert report.first()["valid_percentage"] == 40.0


def test_keeper_scores_near_the_int_limit(spark):
    from strata.plans.tournament import players

    columns = players.KEEPER_RANKING
    row = [1_500_000_000 if c == "saves" else 1 if c == "clean_sheets" else 50.0 if c == "save_percentage" else "x" for c in columns]
    kinds = ", ".join(f"`{c}` " + ("int" if c in ("saves", "clean_sheets") else "double" if c == "save_percentage" else "string")
                      for c in columns)
    scored = players.goalkeeper_ranking(spark.createDataFrame([tuple(row)], kinds)).first()
    assert scored["goalkeeper_score"] == 3_000_000_010.0
