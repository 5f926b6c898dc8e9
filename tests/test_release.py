"""Release of quarantined sales: written-out rows, a stop half-way, and a second run. The sales are made up."""

import os
import tempfile

import pytest

from strata.plans import loads
from strata.plans.sales import release as R
from strata.plans.sales import star as S
from strata.sources.lake import Lake, RunStamp

SALES = [  # sale, customer, product, quantity
    (1, 1, "P1", 5), (2, 1, " p1", 5), (3, 1, "p2 ", None), (3, 1, "p2 ", None), (4, 9, "p1", 5), (5, 1, "p9", 5),
    (6, 1, None, 5), (7, None, "p1", 5), (8, 1, "\tP1", 5),
]


@pytest.fixture
def sales(spark):
    lake, split = Lake(spark, tempfile.mkdtemp(prefix="strata-lake-")), RunStamp.now()
    fact = spark.createDataFrame(SALES, "sale_id long, customer_id long, product_id string, quantity long").selectExpr(
        "*", "cast(1.5 AS decimal(18,2)) AS amount")
    buyers = spark.createDataFrame([(1, "Ann"), (1, "Bo")], "customer_id long, customer_name string")
    products = spark.createDataFrame([("P1", "Tea"), ("P2", "Oil"), ("P2", "Oil")], "product_id string, product_name string")
    S.write_split(lake, S.checked_sales(fact, buyers, products), split)
    return lake, split, buyers, products


def ids(df):
    return sorted(r.sale_id for r in df.collect())


def test_release_moves_repaired_sales_once(sales):
    lake, split, buyers, products = sales
    run = RunStamp.now()
    assert R.release(lake, split, buyers, products, run) == 3
    rows = sorted((r.sale_id, r.product_id, r.original_product_id, r.customer_name, r.product_name)
                  for r in R.released(lake, split).collect())
    assert rows == [(2, "P1", " p1", "Ann", "Tea"), (3, "P2", "p2 ", "Ann", "Oil"), (3, "P2", "p2 ", "Ann", "Oil")]
    assert ids(R.accepted_now(lake, split)) == [1, 2, 3, 3]
    assert ids(R.quarantine_now(lake, split)) == [4, 5, 6, 7, 8]
    assert R.release(lake, split, buyers, products, RunStamp.now()) == 0
    assert ids(R.accepted_now(lake, split)) == [1, 2, 3, 3]


def test_a_later_catalogue_releases_more(spark, sales):
    lake, split, buyers, products = sales
    R.release(lake, split, buyers, products, RunStamp.now())
    more = products.union(spark.createDataFrame([("P9", "Rye")], products.schema))
    assert R.release(lake, split, buyers, more, RunStamp.now()) == 1
    assert ids(R.accepted_now(lake, split)) == [1, 2, 3, 3, 5] and ids(R.quarantine_now(lake, split)) == [4, 6, 7, 8]


def test_a_stopped_release_moves_nothing(sales):
    lake, split, buyers, products = sales
    run = RunStamp.now()
    R.release(lake, split, buyers, products, run)
    journal = f"{lake.table_dir('silver', R.journal(split))}/{run.tag}"
    os.remove(f"{journal}/_SUCCESS")  # as if the job had stopped before its commit
    assert ids(R.accepted_now(lake, split)) == [1] and len(ids(R.quarantine_now(lake, split))) == 8
    assert R.release(lake, split, buyers, products, RunStamp.now()) == 3
    assert ids(R.accepted_now(lake, split)) == [1, 2, 3, 3] and ids(R.quarantine_now(lake, split)) == [4, 5, 6, 7, 8]


def test_a_log_with_wrong_columns_is_reported_as_stopped(spark):
    log = spark.createDataFrame([(1, "2025-01-01")], "load_id long, load_date string")
    lake = Lake(spark, tempfile.mkdtemp(prefix="strata-lake-"))
    assert loads.load_in_two_attempts(log, lake) == [(1, "stopped", 1, "", 0), (2, "stopped", 1, "", 0)]
