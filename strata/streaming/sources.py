"""Streaming sources: files landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """A stream of the rows of files landing in ``folder``; each file is read once.

    A streaming file source needs its schema up front. ``max_files_per_trigger`` bounds
    the size of a micro-batch.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(folder)


def launch(writer, every: str | None, path: str | None = None):
    """Start a stream writer without waiting: on a schedule with ``every`` (such as
    '1 minute'), otherwise to process what has landed and then stop."""
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start(path) if path else writer.start()


def start(writer, every: str | None, path: str | None = None):
    """Start a stream writer: with ``every`` it keeps running and the query is returned;
    otherwise it processes what has landed, stops, and None is returned."""
    query = launch(writer, every, path)
    if every:
        return query
    run_until_done(query)
    return None


def run_until_done(query) -> None:
    """Wait for an available-now query to process what has landed, and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
