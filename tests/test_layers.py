"""The layered lake: all-or-nothing versions, a full refresh into 22 tables, and repeatable runs."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans.tournament import jobs, layers
from strata.sources.lake import Lake, RunStamp
from strata.sources.tables import read_table


def fresh_lake(spark):
    return Lake(spark, tempfile.mkdtemp(prefix="strata-lake-"))


def test_readers_skip_half_written_versions(spark):
    lake = fresh_lake(spark)
    first = RunStamp.at(dt.datetime(2026, 1, 1))
    assert lake.write(spark.range(3), "gold", "t", first) == 3
    # A later version that never committed (no _SUCCESS marker) must stay invisible.
    broken = os.path.join(lake.table_dir("gold", "t"), RunStamp.at(dt.datetime(2026, 1, 2)).tag)
    os.makedirs(broken)
    spark.range(10).write.parquet(os.path.join(broken, "part"))
    assert lake.read("gold", "t").count() == 3
    second = RunStamp.at(dt.datetime(2026, 1, 3))
    lake.write(spark.range(5).withColumn("x", F.lit("new schema")), "gold", "t", second)
    assert lake.read("gold", "t").columns == ["id", "x"]
    assert lake.versions("gold", "t") == [first.tag, second.tag]
    with pytest.raises(FileNotFoundError):
        lake.read("gold", "absent")


@pytest.fixture(scope="module")
def tiny(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_refresh_writes_22_tables_with_expected_counts(spark, tiny):
    lake = fresh_lake(spark)
    run = RunStamp.at(dt.datetime(2026, 5, 1, 12, 0, 0))
    report = {(r.layer, r.table_name): r.rows for r in layers.refresh(spark, tiny, lake, run).collect()}
    assert len(report) == 22
    for feed in layers.FEEDS:
        assert report[("bronze", feed)] == read_table(spark, tiny, feed).count()
    assert report[("silver", "match_fixtures")] == report[("bronze", "fixture_feed")]
    assert report[("silver", "dim_player")] == read_table(spark, tiny, "player_standard_feed").select(
        "player_id", "player", "pos", "squad", "club", "age", "born").distinct().count()
    for name in ["fact_player_statistics", "top_scorers", "team_performance", "tournament_summary", "match_details"]:
        assert report[("gold", name)] == getattr(jobs, f"run_{name}")(spark, tiny).count(), name
    bronze = lake.read("bronze", "fixture_feed")
    assert set(bronze.select("source_file").distinct().toPandas().source_file) == {"fixture_feed.parquet"}
    stamps = {lake.read("gold", t).select("gold_created_date").distinct().collect()[0][0] for t in layers.GOLD_TABLES}
    assert stamps == {dt.datetime(2026, 5, 1, 12, 0, 0)}


def test_repeat_run_gives_same_rows(spark, tiny):
    lake = fresh_lake(spark)
    layers.refresh(spark, tiny, lake, RunStamp.at(dt.datetime(2026, 5, 1)))
    first = {t: lake.read("gold", t).drop("gold_created_date") for t in layers.GOLD_TABLES}
    first = {t: df.collect() for t, df in first.items()}
    layers.refresh(spark, tiny, lake, RunStamp.at(dt.datetime(2026, 5, 2)))
    for t in layers.GOLD_TABLES:
        again = lake.read("gold", t).drop("gold_created_date").collect()
        assert sorted(map(repr, again)) == sorted(map(repr, first[t])), t
    assert len(lake.versions("gold", "match_details")) == 2


def test_fact_fan_out_on_repeated_ids(spark):
    from strata.plans.tournament import players as P
    cols = {name: [src for src, _ in m] for name, m in
            [("std", P.STANDARD), ("sh", P.SHOOTING), ("pt", P.PLAYING_TIME), ("misc", P.MISC)]}

    def feed(name, ids):
        return spark.createDataFrame([tuple(i if c == "player_id" else f"{c}{i}" for c in cols[name]) for i in ids],
                                     ", ".join(f"{c} string" for c in cols[name]))

    fact = P.player_fact_from_feeds(feed("std", ["a", "b", "c"]), feed("sh", ["a", "a", "z"]),
                                    feed("pt", ["a", "a", "b"]), feed("misc", ["a"]))
    counts = {r.player_id: r["count"] for r in fact.groupBy("player_id").count().collect()}
    assert counts == {"a": 4, "b": 1, "c": 1}  # 2 x 2 x 1; satellite-only id z is absent
    assert fact.columns == P.FACT_COLUMNS


def test_stopped_refresh_leaves_whole_tables_and_rerun_completes(spark, tiny, monkeypatch):
    lake = fresh_lake(spark)
    first = dt.datetime(2026, 6, 1)
    layers.refresh(spark, tiny, lake, RunStamp.at(first))

    def broken(*args, **kwargs):
        raise RuntimeError("stopped")  # a failure part-way through the gold layer

    monkeypatch.setattr(layers.P, "goalkeeper_ranking", broken)
    with pytest.raises(RuntimeError, match="stopped"):
        layers.refresh(spark, tiny, lake, RunStamp.at(dt.datetime(2026, 6, 2)))
    # Every table is still whole: one run stamp per table, and the failed one keeps its old version.
    for table in layers.GOLD_TABLES:
        stamps = lake.read("gold", table).select("gold_created_date").distinct().collect()
        assert len(stamps) == 1
    assert lake.read("gold", "goalkeeper_ranking").select("gold_created_date").first()[0] == first
    monkeypatch.undo()
    third = dt.datetime(2026, 6, 3)
    layers.refresh(spark, tiny, lake, RunStamp.at(third))
    for table in layers.GOLD_TABLES:
        assert lake.read("gold", table).select("gold_created_date").distinct().collect()[0][0] == third


def test_tables_are_readable_by_name(spark):
    lake = fresh_lake(spark)
    lake.write(spark.range(4).withColumnRenamed("id", "n"), "gold", "numbers", RunStamp.now())
    assert lake.register_views(["gold"]) == ["gold_numbers"]
    assert spark.sql("SELECT sum(n) AS s FROM gold_numbers").first().s == 6


def test_stamped_and_scanned_fixtures_keep_every_row(spark, tiny):
    rows = read_table(spark, tiny, "fixture_feed").count()
    stamped = jobs.run_audit_stamp(spark, tiny)
    assert stamped.count() == rows and stamped.select("created_date").distinct().count() == 1
    scanned = jobs.run_table_scan(spark, tiny)
    assert scanned.count() == rows
    assert scanned.columns[-2:] == ["load_date", "source_file"]


def test_a_run_reads_its_own_tables_and_later_versions_win(spark):
    lake = fresh_lake(spark)
    first, second = RunStamp.now(), RunStamp.now()
    lake.write(spark.range(3), "bronze", "t", first)
    lake.write(spark.range(8), "bronze", "t", second)
    assert lake.read("bronze", "t", first).count() == 3
    assert lake.read("bronze", "t").count() == 8
    with pytest.raises(FileNotFoundError, match="has not written"):
        lake.read("bronze", "t", RunStamp.now())


def test_interleaved_runs_serve_their_own_rows(spark, monkeypatch, tmp_path):
    """Another run stores the same table between a job's write and its read."""
    from strata.plans import loads

    def feeds(folder, count):
        spark.createDataFrame([(k, "2025-01-01", "MX", "a.csv", 1, "OK") for k in range(count)], loads.LOG_SCHEMA).write.parquet(
            f"{folder}/load_log.parquet")
        spark.range(count).selectExpr("string(id) AS home").write.parquet(f"{folder}/fixture_feed.parquet")
        return str(folder)

    ours, theirs = feeds(tmp_path / "a", 3), feeds(tmp_path / "b", 5)
    write, busy = Lake.write, []

    def interleaved(self, df, layer, name, run, **options):
        done = write(self, df, layer, name, run, **options)
        if not busy:
            busy.append(True)
            other(spark, theirs)
            busy.clear()
        return done

    monkeypatch.setattr(Lake, "write", interleaved)
    for other in (loads.run_table_overwrite, jobs.run_table_scan):
        assert other(spark, ours).count() == 3
