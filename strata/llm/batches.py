"""Helpers shared by the text operators: document columns, bounded Arrow slices, stored intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import scratch_root
from strata.sources.tables import read_table

SLICE_BYTES = 4 << 20  # text handled at once inside a task


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table under ``root``."""
    return read_table(spark, root, "documents")


def slices(batches, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices that hold about ``limit`` bytes of ``column``, one row at least,
    so that memory does not grow with the length of the documents in a batch."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under the shared scratch folder, and read back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation of earlier jobs.
    """
    spark = df.sparkSession
    path = f"{scratch_root(spark)}/strata-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs``, stored, with a number of its own for every row in ``row``, also for equal rows and rows without id."""
    return stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")


def text_bytes(docs: DataFrame, column: str = "text") -> int:
    """UTF-8 bytes in ``column`` over all rows."""
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0


def packed(docs: DataFrame) -> DataFrame:
    """(doc_id, text, rest): all other columns in one struct, so that an operator's own names never meet theirs."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("_"), *others).alias("rest"))


def unpacked(df: DataFrame, columns: list[str]) -> DataFrame:
    """The named columns of the documents that ``packed`` took apart."""
    return df.select(*(c if c in ("doc_id", "text") else F.col(f"rest.`{c}`").alias(c) for c in columns))


def blocks(size: int, least: int = 1 << 19, most: int = 1 << 23, many: int = 4096) -> int:
    """How many blocks to deal ``size`` bytes of text into: blocks of ``least`` bytes, and from ``many``
    blocks on larger ones, up to ``most`` bytes."""
    return max(1, min(size // least, max(many, size // most)))


def words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text between ASCII white space, unchanged."""
    return text.split() if text else []


def word_hashes(found: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of ``length`` consecutive words, from the hashes of the words.

    Windows of doubled length are put together from two of the half, so a window of 35 words takes 8 steps.
    """
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    with np.errstate(over="ignore"):
        power, part, done, out = np.uint64(0x9E3779B97F4A7C15), hashes, 1, None
        covered = 0
        while True:
            if length & done:  # the next part of the window starts where the last ended
                n = len(hashes) - length + 1
                own = part[covered:covered + n]
                out = own.copy() if out is None else out * power + own
                covered += done
            if covered == length:
                break
            part = part[:-done] * power + part[done:]
            power *= power
            done *= 2
        out ^= out >> np.uint64(32)
        out *= np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return out


def planes(values: np.ndarray, size: int = 8) -> bytes:
    """The first bytes of all values, then the second ones, and so on: small numbers compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def from_planes(data: bytes, size: int = 8) -> np.ndarray:
    out = np.zeros((len(data) // size, 8), np.uint8)
    out[:, :size] = np.frombuffer(data, np.uint8).reshape(size, -1).T
    return out.view("<u8").ravel().astype(np.int64)
