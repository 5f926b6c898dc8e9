"""Streaming jobs on small invented files: exactly-once across a stop and restart, equal to batch."""

import os
import tempfile

from pyspark.sql import functions as F

from strata.operators import quality as Q
from strata.plans import loads
from strata.plans.tournament import jobs, matches as M
from strata.sources.lake import Lake
from strata.streaming import ingest, standings, validation
from strata.streaming.sources import file_stream


def land_waves(spark, df, parts):
    """Write ``df`` as ``parts`` files into a staging folder; return a landing folder and the files."""
    base = tempfile.mkdtemp(prefix="run-")
    staging, landing = os.path.join(base, "staged"), os.path.join(base, "landing")
    df.repartition(parts).write.parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.startswith("part-"))
    os.makedirs(landing)
    return base, staging, landing, files


def move(staging, landing, names):
    for n in names:
        os.rename(os.path.join(staging, n), os.path.join(landing, n))


def test_ingest_resumes_without_loss_or_duplicates(spark):
    rows = spark.createDataFrame([(str(i), None if i % 7 == 0 else f"name {i}") for i in range(200)],
                                 "player_id string, player string")
    base, staging, landing, files = land_waves(spark, rows, 4)
    bronze, checkpoint = os.path.join(base, "bronze"), os.path.join(base, "checkpoint")
    move(staging, landing, files[:2])
    ingest.ingest_feed(spark, landing, bronze, checkpoint, ["player_id", "player"], max_files_per_trigger=1)
    first = spark.read.parquet(bronze).count()
    ingest.ingest_feed(spark, landing, bronze, checkpoint, ["player_id", "player"])  # nothing new: no change
    assert spark.read.parquet(bronze).count() == first
    move(staging, landing, files[2:])
    ingest.ingest_feed(spark, landing, bronze, checkpoint, ["player_id", "player"], max_files_per_trigger=1)
    out = spark.read.parquet(bronze)
    assert out.count() == 200 and out.select("player_id").distinct().count() == 200
    assert out.filter(F.col("player").isNull()).count() == len([i for i in range(200) if i % 7 == 0])
    assert set(r.source_file for r in out.select("source_file").distinct().collect()) == set(files)


def test_stream_validation_equals_batch(spark):
    # Made-up deliveries for the test, some deliberately broken.
    log = spark.createDataFrame([
        (1, "2025-01-31", "MX", "a.csv", 10, "OK"), (2, "2024-02-30", "ZZ", "b.CSV", 0, "ok"),
        (3, None, None, None, None, None), (4, "2025/01/31", "US", "c.csv", 3, "ERROR"),
        (4, "2025/01/31", "US", "c.csv", 3, "ERROR"), (5, "", "mx", "d.txt", -2, "RETRY"),
    ], "load_id bigint, load_date string, country string, file_name string, records bigint, status string")
    base, staging, landing, files = land_waves(spark, log, 3)
    table, checkpoint = os.path.join(base, "validated"), os.path.join(base, "checkpoint")
    for wave in (files[:1], files[1:]):
        move(staging, landing, wave)
        rows = file_stream(spark, landing, log.schema, max_files_per_trigger=1)
        validation.validate_stream(rows, loads.load_log_rules(), table, checkpoint)
    streamed = validation.violation_counts(spark, table, loads.load_log_rules()).orderBy("position").collect()
    batch = Q.validate(log, loads.load_log_rules()).orderBy("position").collect()
    assert streamed == batch
    assert validation.clean_rows(spark, table).count() == 3
    assert validation.quarantined_rows(spark, table).count() == 3


def test_live_standings_equal_batch(spark, data_dir):
    fixtures = spark.read.parquet(os.path.join(data_dir, "sf0.001", "fixture_feed.parquet"))
    base, staging, landing, files = land_waves(spark, fixtures, 4)
    lake = Lake(spark, os.path.join(base, "lake"))
    for wave in (files[:2], files[2:]):
        move(staging, landing, wave)
        rows = file_stream(spark, landing, fixtures.schema, max_files_per_trigger=1)
        standings.publish_standings(rows, lake, "standings_live", os.path.join(base, "checkpoint"))
    live = standings.current_standings(lake, "standings_live").collect()
    batch = M.standings(M.team_results(M.played_matches(M.fixtures(spark, os.path.join(data_dir, "sf0.001")))))
    assert sorted(map(tuple, live)) == sorted(map(tuple, batch.collect()))
    assert len(lake.versions("gold", "standings_live")) >= 2
    assert [tuple(r)[:2] for r in live] == [tuple(r)[:2] for r in jobs.run_team_performance(
        spark, os.path.join(data_dir, "sf0.001")).collect()]


def test_continuous_validation_picks_up_new_files(spark):
    log = spark.createDataFrame([(i, "2025-01-31", "MX" if i % 2 else "ZZ", "a.csv", 1, "OK") for i in range(40)],
                                "load_id bigint, load_date string, country string, file_name string, records bigint, "
                                "status string")
    base, staging, landing, files = land_waves(spark, log, 2)
    table = os.path.join(base, "validated")
    move(staging, landing, files[:1])
    rows = file_stream(spark, landing, log.schema)
    query = validation.validate_stream(rows, loads.load_log_rules(), table, os.path.join(base, "cp"), every="1 second")
    try:
        query.processAllAvailable()
        move(staging, landing, files[1:])
        query.processAllAvailable()
    finally:
        query.stop()
    counts = {r.rule: r.violations for r in validation.violation_counts(spark, table, loads.load_log_rules()).collect()}
    assert counts["country_code"] == 20 and sum(counts.values()) == 20


def test_several_feeds_catch_up_side_by_side(spark):
    a = spark.createDataFrame([(str(i),) for i in range(30)], "player_id string")
    b = spark.createDataFrame([(str(i), "x") for i in range(50)], "player_id string, player string")
    base_a, staging_a, landing_a, files_a = land_waves(spark, a, 2)
    base_b, staging_b, landing_b, files_b = land_waves(spark, b, 3)
    move(staging_a, landing_a, files_a)
    move(staging_b, landing_b, files_b)
    specs = {
        "a": (landing_a, os.path.join(base_a, "bronze"), os.path.join(base_a, "cp"), ["player_id"]),
        "b": (landing_b, os.path.join(base_b, "bronze"), os.path.join(base_b, "cp"), ["player_id", "player"]),
    }
    ingest.ingest_feeds(spark, specs)
    ingest.ingest_feeds(spark, specs)  # nothing new has landed: no change
    counts = {r.table_name: r.rows for r in ingest.bronze_counts(
        spark, {name: spec[1] for name, spec in specs.items()}).collect()}
    assert counts == {"a": 30, "b": 50}
