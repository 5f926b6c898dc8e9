"""Whitening, against statistics in whole numbers and numpy's own covariance."""

import math

import numpy as np
import pytest

from strata.llm import whitening
from strata.sources.tables import read_table


@pytest.mark.parametrize("spread", [1, 700, 1 << 41])
def test_products_are_exact(spread):
    numbers = np.random.default_rng(3).integers(-spread, spread, (300, 5)) + 100_000
    wide = np.column_stack([np.ones(300, np.int64), numbers]).astype(object)
    assert (whitening.products(numbers) == wide.T @ wide).all()


def check(vectors, found, sizes=8):
    """Compare the rows of ``found`` with a plain calculation over {key: vector}."""
    x = {k: [math.floor(1024 * float(c)) + 100_000 for c in v] for k, v in vectors.items()}
    n, sums = len(x), [sum(column) for column in zip(*x.values())]
    values, directions = np.linalg.eigh(np.cov(np.array(list(x.values()), float).T, bias=True))
    assert len(found) == n * min(sizes, len(sums))
    whitened = {}
    for row in found:
        assert row.n == n and row.identity_error < 1e-9
        assert row.deviation == sum((n * c - s) ** 2 for c, s in zip(x[row.vec_id], sums))
        value, direction = values[-row.component], directions[:, -row.component]
        assert row.explained == pytest.approx(value / values.sum(), rel=1e-6)
        expected = (np.array(x[row.vec_id]) - np.array(sums) / n) @ direction / np.sqrt(value)
        assert abs(row.whitened) == pytest.approx(abs(expected), abs=1e-6)
        whitened.setdefault(row.component, []).append(row.whitened)
    covariance = np.cov(np.array(list(whitened.values())), bias=True)
    assert np.abs(covariance - np.eye(len(whitened))).max() < 1e-6


def test_given_vectors(spark, data_dir):
    rows = read_table(spark, f"{data_dir}/sf0.01", "embeddings")
    vectors = {r.vec_id: r.embedding for r in rows.collect()}
    check(vectors, whitening.run_whitened_embeddings(spark, f"{data_dir}/sf0.01").collect())


def test_incomplete_and_other_vectors_have_no_rows(spark):
    source = np.random.default_rng(1)
    vectors = {k: source.normal(size=3).tolist() for k in range(50)}
    odd = [(100, None), (101, []), (102, [1.0, None, 2.0]), (103, [math.nan, 0.0, 0.0]), (104, [math.inf, 0.0, 0.0]), (105, [1.0, 2.0])]
    table = spark.createDataFrame([(k, v, 0) for k, v in [*vectors.items(), *odd]], "vec_id long, embedding array<double>, n int")
    check(vectors, whitening.whiten(table.repartition(4)).collect())
    assert whitening.whiten(table.limit(0)).count() == 0
    assert whitening.whiten(table.where("vec_id = 100")).count() == 0


def test_repeated_vectors_have_no_component(spark):
    table = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(5)] + [(None, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(table).count() == 0
    line = spark.createDataFrame([(k, [float(k), float(k)]) for k in range(5)], "vec_id long, embedding array<float>")
    assert {r.component for r in whitening.whiten(line).collect()} == {1}
