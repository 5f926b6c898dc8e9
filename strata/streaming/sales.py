"""Streaming sales split: arriving sales are checked against static customer and product dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.sales import star as S
from strata.streaming.sources import start


def split_stream(sales: DataFrame, buyers: DataFrame, products: DataFrame, table: str, checkpoint: str,
                 every: str | None = None):
    """Append every arriving sale to the accepted or quarantined side of ``table``.

    The dimensions are static, reduced to one row per key, and joined to each
    micro-batch (a stream-static left join), so the split is the batch split. With
    ``every`` the query keeps running and is returned.
    """
    checked = S.checked_sales(sales, buyers, products)
    rows = checked.select(*S.ACCEPTED_COLUMNS, "reasons",
                          F.when(F.col("accepted"), "accepted").otherwise("quarantined").alias("outcome"))
    writer = (rows.writeStream.format("parquet").partitionBy("outcome").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return start(writer, every, table)


def split_counts(spark: SparkSession, table: str) -> DataFrame:
    """One row: source, accepted and quarantined rows committed so far."""
    rows = spark.read.parquet(table)
    return rows.agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count_if(F.col("outcome") == "accepted").alias("accepted_rows"),
        F.count_if(F.col("outcome") == "quarantined").alias("quarantined_rows"),
    )
