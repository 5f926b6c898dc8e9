"""Whitening of embeddings by exact integer statistics.

Every entry becomes an integer. The sums of products that a covariance needs are taken by bit slices: a block of vectors
is turned into one row of bits for each dimension and binary digit, 64 vectors to a word, and the number of ones in the AND of
two such rows, weighted by their digits, is exactly what they add to the sum. Shifting each dimension to start at zero keeps
the digits few; the shift is taken out again in whole numbers. No rounding happens before the covariance is complete and
centred, so neither the order of rows nor a large common offset changes a result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

SCALE, OFFSET = 1024, 100_000  # an entry c becomes floor(SCALE * c) + OFFSET
LARGEST = float(1 << 40)  # larger numbers count as this
ENTRIES = 1 << 20  # entries handled at once
WORDS = 128  # words of bits handled at once: 8,192 vectors


def integers(lists: pa.Array):
    """(rows, numbers) for each length of vector in ``lists``: row numbers of its complete vectors, and their integers.

    Null and empty vectors are left out, and those with a null, infinite or undefined entry.
    """
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # a null becomes NaN
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]).tolist():
        own, step = np.flatnonzero(lengths == length), max(64, ENTRIES // length)
        for k in range(0, len(own), step):
            rows = own[k:k + step]
            found = entries[starts[rows, None] + np.arange(length)]
            whole = np.isfinite(found).all(1)
            found = np.clip(np.floor(found[whole] * SCALE) + OFFSET, -LARGEST, LARGEST)
            yield rows[whole], found.astype(np.int64)


def products(numbers: np.ndarray) -> np.ndarray:
    """Exact sums of products of every two columns, as Python integers; column 0 of the result stands for a column of ones."""
    count, size = numbers.shape
    low = numbers.min(0)
    shifted = np.ascontiguousarray((numbers - low).T)
    digits = max(1, int(shifted.max()).bit_length())
    kind = np.int64 if 2 * digits + count.bit_length() < 63 else object
    bits = np.zeros((digits, size + 1, -(-count // 64) * 8), np.uint8)
    bits[0, 0, :-(-count // 8)] = np.packbits(np.ones(count, np.uint8))
    for digit in range(digits):
        bits[digit, 1:, :-(-count // 8)] = np.packbits((shifted >> digit & 1).astype(np.uint8), axis=1)
    bits = bits.view(np.uint64)
    weights = np.array([[1 << digit] for digit in range(digits)], kind)
    total = np.zeros((size + 1, size + 1), kind)
    for start in range(0, bits.shape[2], WORDS):
        part = np.ascontiguousarray(bits[:, :, start:start + WORDS])
        for i in range(size + 1):
            for digit in range(digits if i else 1):
                ones = np.bitwise_count(part[:, i:] & part[digit, i]).sum(2, dtype=np.int64)
                total[i, i:] += (ones.astype(kind) * weights).sum(0) * (1 << digit)
    total = np.triu(total).astype(object)
    total += np.triu(total, 1).T
    shift = np.array([0, *low.tolist()], object)
    return total + np.outer(shift, total[0]) + np.outer(total[0], shift) + count * np.outer(shift, shift)


@dataclass(frozen=True)
class Whitening:
    """Statistics of a list of vectors: their number, the sums of their integers, and the components in order of variance."""

    count: int
    sums: np.ndarray  # of Python integers
    components: np.ndarray  # one row each, already divided by the deviation along it
    explained: np.ndarray  # share of the whole variance
    identity_error: float  # how far the covariance of whitened vectors is from the identity, at most

    @property
    def size(self) -> int:
        return len(self.sums)


def fit(vectors: DataFrame, column: str, components: int = 8) -> Whitening | None:
    """The whitening of all complete vectors in ``column``, with up to ``components`` components; None if there are none.

    If vectors differ in length, those of the commonest length count, of the longest one among equals. A direction without
    variance is no component. The driver gets one number for each pair of dimensions.
    """
    def run(batches):
        found = {}
        for batch in batches:
            for _, numbers in integers(batch.column(0)):
                if len(numbers):
                    size = numbers.shape[1]
                    found[size] = found.get(size, 0) + products(numbers)
        for size, total in found.items():
            i, j = np.triu_indices(size + 1)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(i), size), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                pa.array(total[i, j].tolist(), pa.decimal128(38, 0))], ["size", "i", "j", "total"])

    rows = (vectors.select(column).mapInArrow(run, "size int, i int, j int, total decimal(38,0)")
            .groupBy("size", "i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect())
    if not rows:
        return None
    size = max((int(row.total), row["size"]) for row in rows if row.i == row.j == 0)[1]
    total = np.zeros((size + 1, size + 1), object)
    for row in rows:
        if row["size"] == size:
            total[row.i, row.j] = total[row.j, row.i] = int(row.total)
    count, sums = total[0, 0], total[0, 1:]
    centred = count * total[1:, 1:] - np.outer(sums, sums)
    covariance = (centred / count**2).astype(np.float64)  # a quotient of whole numbers is rounded once
    values, directions = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > size * np.finfo(np.float64).eps * max(values.max(), 0)]
    scaled = directions[:, order].T / np.sqrt(values[order])[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(order))).max(initial=0)
    return Whitening(count, sums, scaled, values[order] / np.trace(covariance), float(error))


def deviations(numbers: np.ndarray, model: Whitening) -> list[int]:
    """Exact squared distance of each vector from the mean, times the squared number of vectors in the fit."""
    mean = model.sums // model.count
    rest = model.sums - mean * model.count
    away = numbers.astype(object) - mean
    widest = max(map(abs, away.ravel().tolist()), default=0)
    if model.size * widest * max(widest, model.count) < 1 << 62:
        away, rest = away.astype(np.int64), rest.astype(np.int64)
    squares, mixed = (away * away).sum(1).astype(object), (away * rest).sum(1).astype(object)
    return (model.count**2 * squares - 2 * model.count * mixed + sum(x * x for x in rest.tolist())).tolist()


def whiten(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = 8) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) for each complete vector and component.

    ``whitened`` is the vector's centred place along the component, in standard deviations. ``deviation`` is the exact sum over
    dimensions of (n * x - sum of x)^2. Repeated rows count as often as they occur. Vectors that ``fit`` leaves out have no
    rows, and an empty table gives none.
    """
    model = fit(vectors, column, components)
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"key {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)

    def run(batches):
        mean = model.sums // model.count
        part = ((model.sums - mean * model.count) / model.count).astype(np.float64)
        width = len(model.components)
        for batch in batches:
            for rows, numbers in integers(batch.column("vector")):
                if numbers.shape[1] != model.size or not len(numbers):
                    continue
                places = ((numbers - mean.astype(np.int64)) - part) @ model.components.T
                each = pa.array(np.repeat(np.arange(len(rows)), width))
                yield pa.RecordBatch.from_arrays([
                    batch.column("key").take(pa.array(rows)).take(each),
                    pa.array(np.tile(np.arange(1, width + 1), len(rows)), pa.int32()),
                    pa.array(np.full(len(each), model.count), pa.int64()),
                    pa.array(deviations(numbers, model), pa.decimal128(38, 0)).take(each),
                    pa.array(places.ravel()), pa.array(np.tile(model.explained, len(rows))),
                    pa.array(np.full(len(each), model.identity_error))],
                    ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select(F.col(key).alias("key"), F.col(column).alias("vector")).mapInArrow(run, schema).withColumnRenamed("key", key)


def run_whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every complete embedding along the eight components with the most variance."""
    return whiten(read_table(spark, root, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
