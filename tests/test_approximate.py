"""Approximate answers on the real tables stay within their stated error."""

import math

import pytest

import oracle
from conftest import scale_dir
from strata.plans.sales import jobs as sales
from strata.plans.sales import sheet


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_dir):
    root = scale_dir(data_dir, request.param)
    return root, oracle.duck(root)


def test_distinct_buyers_within_five_percent(spark, scale):
    root, con = scale
    exact = dict(con.execute(
        "SELECT r.region, count(DISTINCT f.customer_id) FROM sale_fact f "
        "JOIN buyer_regions r ON f.customer_id = r.customer_id GROUP BY r.region").fetchall())
    got = {r.region: r.approx_customers for r in sales.run_approx_distinct_buyers_by_region(spark, root).collect()}
    assert set(got) == set(exact)
    for region, n in exact.items():
        assert abs(got[region] - n) <= 0.05 * n, (region, got[region], n)


def test_quartiles_are_values_near_their_exact_rank(spark, scale):
    root, con = scale
    got = {r.column_name: (r.p25, r.p50, r.p75) for r in sheet.run_sale_records_quartiles(spark, root).collect()}
    for column in ("quantity", "price"):
        values = [v for (v,) in con.execute(
            f"SELECT {column} FROM sale_records WHERE {column} IS NOT NULL ORDER BY {column}").fetchall()]
        n = len(values)
        q = got[column]
        assert q[0] <= q[1] <= q[2]
        for value, p in zip(q, (0.25, 0.5, 0.75)):
            exact = math.ceil(p * n)
            first = values.index(value) + 1
            last = n - values[::-1].index(value)
            distance = 0 if first <= exact <= last else min(abs(first - exact), abs(last - exact))
            assert distance <= 0.01 * n, (column, p, value)


def test_profile_summary_adds_quartiles_to_the_profile(spark, scale):
    root, con = scale
    summary = {r.column_name: r for r in sheet.run_profile_summary(spark, root).collect()}
    profile = {r.column_name: r for r in sheet.run_sale_records_describe(spark, root).collect()}
    quartiles = {r.column_name: r for r in sheet.run_sale_records_quartiles(spark, root).collect()}
    assert set(summary) == set(profile)
    for name, row in summary.items():
        assert (row.non_null, row.min_value, row.max_value) == (
            profile[name].non_null, profile[name].min_value, profile[name].max_value)
        if name in quartiles:
            assert (row.p25, row.p50, row.p75) == tuple(str(v) for v in (
                quartiles[name].p25, quartiles[name].p50, quartiles[name].p75))
        elif name != "record_id":
            assert (row.p25, row.p50, row.p75) == (None, None, None)
