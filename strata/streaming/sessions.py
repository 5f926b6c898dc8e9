"""Sessions of users, from events that arrive in any order.

Events of one user less than the longest pause apart belong together, so all that fall into one slot of that length are in one
session. A slot's first and last event, its events and their types are kept in the state store and grow as
events arrive, late ones too. After every micro-batch the slots that changed are appended to a table. Since slots only grow, the
fullest row of a slot is its latest one, and a batch that is written twice after a stop changes nothing. Sessions are read
off that table by joining slots of a user that are close enough, one row for each slot, however many events it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.streaming.sources import start

LONGEST_PAUSE = 8 * 3600  # seconds


def seconds(ts: Column) -> Column:
    """Seconds since 1970, to the microsecond, by the clock that ``ts`` shows: no time zone makes a day longer or shorter."""
    return F.unix_date(F.to_date(ts)).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.extract(F.lit("SECOND"), ts)


def slots(events: DataFrame, pause: int = LONGEST_PAUSE) -> DataFrame:
    """(user_id, slot, first, last, seen, types): ``seen`` has the distinct events by id and time.

    Events without user or time are left out.
    """
    known = events.filter("user_id IS NOT NULL AND ts IS NOT NULL")
    return known.groupBy("user_id", F.floor(seconds(F.col("ts")) / pause).alias("slot")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.collect_set(F.struct("event_id", "ts")).alias("seen"),
        F.collect_set("event_type").alias("types"))


def track_sessions(events: DataFrame, table: str, checkpoint: str, pause: int = LONGEST_PAUSE, every: str | None = None):
    """Append the slots that each micro-batch changes to ``table``; with ``every`` the query keeps running and is returned."""
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.select("user_id", "slot", "first", "last", F.size("seen").alias("events"), "types").write.mode("append").parquet(table)

    writer = slots(events, pause).writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
    return start(writer, every)


def sessions(spark: SparkSession, table: str, pause: int = LONGEST_PAUSE) -> DataFrame:
    """One row for each session so far: its user, first and last event, number of events and their types in order."""
    rows = spark.read.parquet(table)
    fullest = F.max(F.struct("events", F.size("types").alias("kinds"), "first", "last", "types")).alias("now")
    latest = rows.groupBy("user_id", "slot").agg(fullest).select("user_id", "slot", "now.*")
    order = Window.partitionBy("user_id").orderBy("slot")
    opens = F.coalesce(seconds(F.col("first")) - seconds(F.lag("last").over(order)) > pause, F.lit(True))
    numbered = latest.withColumn("opens", opens.cast("int")).withColumn("session", F.sum("opens").over(order))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("events").alias("events"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("types")))).alias("event_types")).drop("session")
