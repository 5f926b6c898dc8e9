"""Exact quantiles against sorted values, on made-up numbers."""

import math
import random
from decimal import Decimal

import pytest

from strata.operators.quantiles import exact_quantiles

FRACTIONS = [0, 0.1, 0.25, 0.5, 0.75, 0.9, 1]


def test_quantiles_equal_those_of_sorted_values(spark):
    source = random.Random(1)
    rows = [(source.choice([7, 7, 7, source.randint(-2**63, 2**63 - 1)]), source.choice([None, source.randint(-50, 70_000)]),
             Decimal(source.randint(-10**6, 10**9)).scaleb(-2), None, 5) for _ in range(1000)]
    df = spark.createDataFrame(rows, "`any.long` long, small int, amount decimal(18,2), empty long, same short")
    found = exact_quantiles(df, df.columns, FRACTIONS)
    for k, name in enumerate(df.columns):
        values = sorted(row[k] for row in rows if row[k] is not None)
        expected = [values[max(1, math.ceil(round(f * len(values), 6))) - 1] if values else None for f in FRACTIONS]
        assert found[name] == expected, name


def test_no_rows_and_other_types(spark):
    df = spark.createDataFrame([], "a long, b double")
    assert exact_quantiles(df, ["a"], [0.5]) == {"a": [None]}
    with pytest.raises(TypeError, match="'b'"):
        exact_quantiles(df, ["b"], [0.5])
