"""Incremental bronze ingestion: feed files are appended to bronze as they land, each exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.streaming.sources import file_stream, launch, run_until_done, start


def bronze_stream(rows: DataFrame) -> DataFrame:
    """Stream rows as bronze: every column as text, plus the micro-batch's load time and the file name."""
    text = [F.col(f"`{c}`").cast("string").alias(c) for c in rows.columns]
    return rows.select(*text, F.current_timestamp().alias("load_date"),
                       F.col("_metadata.file_name").alias("source_file"))


def _writer(spark: SparkSession, landing: str, bronze: str, checkpoint: str, columns: list[str], fmt: str,
            max_files_per_trigger: int | None):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    rows = file_stream(spark, landing, schema, fmt, max_files_per_trigger,
                       **({"header": "true"} if fmt == "csv" else {}))
    return (bronze_stream(rows).writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .outputMode("append"))


def ingest_feeds(spark: SparkSession, feeds: dict[str, tuple[str, str, str, list[str]]], fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> None:
    """Catch up several feeds at once: ``feeds`` maps a name to (landing, bronze, checkpoint, columns).

    One streaming query per feed, all running side by side in the session; returns when
    every feed has ingested what has landed. Each keeps its own checkpoint.
    """
    queries = [launch(_writer(spark, landing, bronze, checkpoint, columns, fmt, max_files_per_trigger), None, bronze)
               for landing, bronze, checkpoint, columns in feeds.values()]
    for query in queries:
        run_until_done(query)


def ingest_feed(spark: SparkSession, landing: str, bronze: str, checkpoint: str, columns: list[str],
                fmt: str = "parquet", max_files_per_trigger: int | None = None, every: str | None = None):
    """Append every file that has landed in ``landing`` and was not ingested before to ``bronze``.

    Progress lives in ``checkpoint``: a run stopped at any point resumes with the first
    unprocessed file, and the file sink's commit log keeps retried batches from being
    appended twice. Without ``every`` it stops once it has caught up; with it, it keeps
    running on that schedule and the running query is returned.
    """
    return start(_writer(spark, landing, bronze, checkpoint, columns, fmt, max_files_per_trigger), every, bronze)


def bronze_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """(table_name, rows) for bronze tables written by ``ingest_feed``; only committed files count."""
    out = None
    for name, path in tables.items():
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out
