"""Profiles, quartiles, collected lists and value domains, checked against brute force."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from strata.operators import aggregates as A
from strata.plans.sales import sheet

SHEET = ("record_id bigint, sale_date date, product string, category string, country string, region string, "
         "seller string, quantity int, price int")


def small_sheet(spark):
    # Made-up sales lines for the test, with repeated rows, NULLs and padded country names.
    rows = [
        (1, dt.date(2025, 3, 1), "Mouse", "Computo", "Mexico", "Norte", "Ana", 2, 100),
        (2, dt.date(2025, 3, 1), "Laptop", "Computo", "Mexico", "Sur", "Ana", 1, 900),
        (2, dt.date(2025, 3, 1), "Laptop", "Computo", "Mexico", "Sur", "Ana", 1, 900),   # repeated row
        (3, dt.date(2024, 7, 9), "Silla", "Hogar", "MEXICO", None, None, None, 50),
        (4, None, "Mesa", None, "Mexico ", "Norte", "Luis", 3, None),
        (5, dt.date(2026, 1, 2), "Mouse", "Computo", "Chile", "Sur", "Luis", 4, 120),
    ]
    return spark.createDataFrame(rows, SHEET)


def test_totals_and_parameters(spark):
    df = small_sheet(spark)
    assert tuple(sheet.category_totals(df).collect()[0]) == (4, 8, 2480)
    assert tuple(sheet.category_totals(df, "computo").collect()[0]) == (0, None, None)
    assert tuple(sheet.regions_totals(df).collect()[0]) == (5, 11, 2480)
    by_region = {r.region: tuple(r)[1:] for r in sheet.totals_by_region(df, ["Sur", "Este"]).collect()}
    assert by_region == {"Sur": (3, 6, 2280)}
    report = {r.seller: tuple(r)[1:] for r in sheet.seller_report(df, 2025, "Mexico", "Computo").collect()}
    assert report == {"Ana": (3, 4, 2000)}


def test_value_domains_and_choice_check(spark):
    df = small_sheet(spark)
    doms = {(r.column_name, r.value): r.is_default for r in sheet.domains(df).collect()}
    assert doms[("country", "Chile")] and not doms[("country", "Mexico")]
    assert ("country", "Mexico ") in doms and ("country", "MEXICO") in doms
    assert doms[("year", "2024")] and not doms[("year", "2026")]
    assert doms[("category", "Computo")] and ("category", None) not in doms
    assert [r.value for r in sheet.domains(df).collect()] == [
        "Computo", "Hogar", "Chile", "MEXICO", "Mexico", "Mexico ", "2024", "2025", "2026"]
    sheet.check_choices(sheet.domains(df), 2025, "Mexico", "Computo")
    try:
        sheet.check_choices(sheet.domains(df), 2023, "Mexico", "Computo")
        raise AssertionError("a year outside the data was accepted")
    except ValueError as err:
        assert "2023" in str(err) and "['2024', '2025', '2026']" in str(err)


def test_profile_and_stats(spark):
    df = small_sheet(spark)
    prof = {r.column_name: r for r in sheet.describe(df).collect()}
    assert "sale_date" not in prof
    assert prof["quantity"].non_null == 5 and prof["quantity"].min_value == "1" and prof["quantity"].max_value == "4"
    assert prof["country"].mean is None and prof["country"].min_value == "Chile"
    assert prof["country"].max_value == "Mexico "
    prices = [100, 900, 900, 50, 120]
    mean = sum(prices) / 5
    var = sum((p - mean) ** 2 for p in prices) / 4
    stats = sheet.price_global_stats(df).collect()[0]
    assert stats.price_count == 5 and math.isclose(stats.price_mean, mean)
    assert math.isclose(stats.price_variance, var) and math.isclose(stats.price_stddev, math.sqrt(var))
    assert (stats.price_min, stats.price_max) == (50, 900)


def test_quartiles_within_rank_error(spark):
    rng = random.Random(7)
    values = [rng.choice([1, 2, 2, 3, 5, 8, 13, 21, 1000]) for _ in range(5000)] + [None] * 30
    df = spark.createDataFrame([(v, v) for v in values], "quantity int, price int")
    got = {r.column_name: (r.p25, r.p50, r.p75) for r in A.quartiles(df, ["quantity", "price"]).collect()}
    data = sorted(v for v in values if v is not None)
    n = len(data)
    for name in ["quantity", "price"]:
        q = got[name]
        assert q[0] <= q[1] <= q[2]
        for value, p in zip(q, (0.25, 0.5, 0.75)):
            exact = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(data) if v == value]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n


def test_collected_lists(spark):
    df = small_sheet(spark)
    daily = {(r.seller, r.sale_date): r.products for r in sheet.daily_seller_products(df).collect()}
    assert daily[("Ana", dt.date(2025, 3, 1))] == ["Laptop", "Laptop", "Mouse"]
    countries = {r.category: r.countries for r in sheet.category_countries(df).collect()}
    assert countries["Computo"] == ["Chile", "Mexico"]
    distinct = {r.seller: (r.lines, r.distinct_products) for r in sheet.distinct_products_per_seller(df).collect()}
    assert distinct == {"Ana": (3, 2), None: (1, 1), "Luis": (2, 2)}
    empty = df.withColumn("product", F.lit(None).cast("string"))
    assert all(r.products == [] for r in sheet.daily_seller_products(empty).collect())


def test_counted_collection_equals_plain_collection(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", 1, None), ("a", 1, "b"), ("b", 2, None), (None, 3, "z"),
            (None, 3, "z"), (None, 3, "Z"), ("c", 4, "é"), ("c", 4, "e")]
    df = spark.createDataFrame(rows, "seller string, day int, product string")
    plain = {(r.seller, r.day): r.products for r in A.collect(df, ["seller", "day"], "product", alias="products").collect()}
    counted = {(r.seller, r.day): r.products
               for r in A.collect_counted(df, ["seller", "day"], "product", alias="products").collect()}
    assert plain == counted
    assert counted[("a", 1)] == ["b", "x", "x"] and counted[("b", 2)] == [] and counted[(None, 3)] == ["Z", "z", "z"]
