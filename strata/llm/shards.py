"""Shards of near equal size that keep equal texts together, by longest-processing-time scheduling.

The largest groups are dealt first, each to the shard with the least so far, kept in a heap. A corpus has too many
groups to schedule one by one, so only those that hold a notable part of all bytes are; the rest are put into as many
bundles, by a hash of their text, and the bundles scheduled among them. The scheduler thus sees a fixed number of items.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.llm.batches import documents, stored

ITEMS = 1 << 15  # bundles, and at most as many single groups
ROW_BYTES = 16  # added to the size of each text


def schedule(sizes: dict, shards: int) -> dict:
    """The shard of each item: largest first, each to the least loaded shard; of equals, the first name and shard."""
    loads = [(0, shard) for shard in range(shards)]
    found = {}
    for item, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        found[item] = shard
        heapq.heappush(loads, (load + size, shard))
    return found


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row of ``docs``.

    Equal texts share a shard; a null text counts as an empty one. ``slot`` numbers a shard's rows from 0 without a gap.
    A group larger than a fair share has a shard almost to itself, and the others stay near equal.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("same")), "sizes")
    key = ["same", "text_crc32"]
    groups = stored(rows.groupBy(*key).agg(F.sum("size").alias("bytes")), "groups")
    total, count = groups.agg(F.sum("bytes")).first()[0] or 0, rows.count()
    large = F.col("bytes") * ITEMS > total
    bundle = F.pmod("same", F.lit(ITEMS)).cast("int")
    sizes = {(1, *row[:2]): row[2] for row in groups.where(large).select(*key, "bytes").collect()}
    sizes |= {(0, row[0], 0): row[1] for row in groups.where(~large).groupBy(bundle).agg(F.sum("bytes")).collect()}
    found = [(*item, shard) for item, shard in schedule(sizes, shards).items()]
    spark = docs.sparkSession
    placed = stored(spark.createDataFrame(found, "single int, same long, text_crc32 long, own int"), "placed")
    single = placed.where("single = 1").select(*key, F.col("own").alias("shard_single"))
    bundled = placed.where("single = 0").select(F.col("same").cast("int").alias("bundle"), F.col("own").alias("shard_bundle"))
    rows = (rows.withColumn("bundle", bundle).join(F.broadcast(single), key, "left")  # both have ITEMS rows at most
            .join(F.broadcast(bundled), "bundle", "left")
            .withColumn("shard", F.coalesce("shard_single", "shard_bundle"))
            .withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(max(64, count // 20_000)))))
    before = rows.groupBy("shard", "chunk").count().select("shard", "chunk", (
        F.sum("count").over(Window.partitionBy("shard").orderBy("chunk")) - F.col("count")).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32")) - 1
    return rows.withColumn("place", place).join(before, ["shard", "chunk"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))


def run_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    return assign_shards(documents(spark, root)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
