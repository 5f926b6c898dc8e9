"""Streaming validation of the load log: each arriving row is checked by the five rules and
appended to the clean or the quarantine side of one outcome-partitioned table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import Rule
from strata.streaming.sources import start

CLEAN, QUARANTINE = "clean", "quarantine"


def flag_rules(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows with one ``breaks_<rule>`` flag per rule (NULL predicates pass) and their outcome."""
    flags = {f"breaks_{r.name}": F.coalesce(r.violation, F.lit(False)) for r in rules}
    flagged = rows.withColumns(flags)
    any_broken = F.lit(False)
    for name in flags:
        any_broken = any_broken | F.col(name)
    return flagged.withColumn("outcome", F.when(any_broken, QUARANTINE).otherwise(CLEAN))


def validate_stream(rows: DataFrame, rules: Sequence[Rule], table: str, checkpoint: str, every: str | None = None):
    """Append flagged rows to ``table`` (partitioned by outcome): until the landed files are
    done, or, with ``every``, continuously (the running query is returned)."""
    writer = (flag_rules(rows, rules).writeStream.format("parquet").partitionBy("outcome")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return start(writer, every, table)


def clean_rows(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).filter(F.col("outcome") == CLEAN)


def quarantined_rows(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).filter(F.col("outcome") == QUARANTINE)


def violation_counts(spark: SparkSession, table: str, rules: Sequence[Rule]) -> DataFrame:
    """(position, rule, violations) over everything the stream has committed; one pass over the quarantine side."""
    bad = quarantined_rows(spark, table)
    counts = bad.agg(*[F.count_if(F.col(f"breaks_{r.name}")).alias(f"v{i}") for i, r in enumerate(rules)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(r.name).alias("rule"), F.col(f"v{i}").alias("violations"))
        for i, r in enumerate(rules)
    ])))
