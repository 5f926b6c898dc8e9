"""The tournament lakehouse: raw feeds -> bronze -> silver -> gold.

* Bronze lands every feed row as text, with the run's load time and the name of the
  file read.
* Silver renames bronze columns to readable names (one projection per table) and
  builds the player dimension.
* Gold stores the player fact untyped and the served match table, re-reads them, and derives
  the leaderboards, the goalkeeper ranking, the standings and the summary.

Every table of a run carries the same run timestamp and is replaced as a whole (see
``strata.sources.lake``). Tables of one layer do not depend on each other, so their
jobs are submitted together and Spark runs them side by side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.relational import conform
from strata.plans.tournament import matches as M
from strata.plans.tournament import players as P
from strata.plans.tournament.feeds import DIM_PLAYER, FEEDS, SILVER_OF_FEED, read_feed_csv
from strata.sources.lake import Lake, RunStamp
from strata.sources.tables import read_table

LOAD_DATE, SOURCE_FILE, CREATED_DATE, GOLD_CREATED_DATE = "load_date", "source_file", "created_date", "gold_created_date"
SILVER_TABLES = [SILVER_OF_FEED[f][0] for f in FEEDS] + ["dim_player"]
GOLD_TABLES = [
    "fact_player_statistics", "top_scorers", "top_assists", "player_offensive_ranking",
    "player_defensive_discipline", "goalkeeper_ranking", "team_performance", "tournament_summary", "match_details",
]
COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])


def bronze_frame(raw: DataFrame, run: RunStamp) -> DataFrame:
    """A raw feed as bronze: every column as text, plus load time and bare source file name."""
    text = [F.col(f"`{c}`").cast("string").alias(c) for c in raw.columns]
    return raw.select(*text, run.column().alias(LOAD_DATE), F.col("_metadata.file_name").alias(SOURCE_FILE))


def silver_frame(bronze: DataFrame, feed: str, run: RunStamp) -> DataFrame:
    """A bronze feed under its silver names, keeping the lineage columns, plus the creation time."""
    _, mapping = SILVER_OF_FEED[feed]
    renamed = conform(bronze, list(mapping) + [(LOAD_DATE, LOAD_DATE), (SOURCE_FILE, SOURCE_FILE)])
    return renamed.withColumn(CREATED_DATE, run.column())


def dim_player(standard_bronze: DataFrame, run: RunStamp) -> DataFrame:
    """Distinct (id, name, position, team, club, age, birth year) rows; NULLs compare equal."""
    return conform(standard_bronze, DIM_PLAYER).distinct().withColumn(CREATED_DATE, run.column())


def _parallel(tasks: dict[str, callable]) -> dict[str, int]:
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def parquet_feeds(spark: SparkSession, root: str):
    """Reader of feeds stored as ``<root>/<feed>.parquet`` tables."""
    return lambda feed: read_table(spark, root, feed)


def csv_feeds(spark: SparkSession, root: str):
    """Reader of feeds exported as headered CSV sheets, one folder ``<root>/<feed>`` each; an empty text is NULL."""
    def read(feed: str) -> DataFrame:
        df = read_feed_csv(spark, f"{root.rstrip('/')}/{feed}", feed)
        return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in df.columns])
    return read


def run_bronze(spark: SparkSession, root: str, lake: Lake, run: RunStamp, reader=None) -> dict[str, int]:
    """Land the six feeds of ``root`` as bronze tables; returns rows written per table.

    ``reader`` maps a feed name to its raw rows; by default the feeds are Parquet tables.
    """
    reader = reader or parquet_feeds(spark, root)

    def land(feed: str):
        return lambda: lake.write(bronze_frame(reader(feed), run), "bronze", feed, run)
    return _parallel({feed: land(feed) for feed in FEEDS})


def run_silver(spark: SparkSession, lake: Lake, run: RunStamp) -> dict[str, int]:
    """Build the seven silver tables from the current bronze tables."""
    def conform_feed(feed: str):
        table = SILVER_OF_FEED[feed][0]
        return table, lambda: lake.write(silver_frame(lake.read("bronze", feed, run), feed, run), "silver", table, run)

    tasks = dict(conform_feed(feed) for feed in FEEDS)
    tasks["dim_player"] = lambda: lake.write(
        dim_player(lake.read("bronze", "player_standard_feed", run), run), "silver", "dim_player", run)
    counts = _parallel(tasks)
    return {name: counts[name] for name in SILVER_TABLES}


def gold_frames(fact: DataFrame, keepers: DataFrame, matches: DataFrame) -> dict[str, DataFrame]:
    """The seven gold tables derived from the stored player fact, silver goalkeeping and stored matches."""
    typed = P.typed_players(fact)
    return {
        "top_scorers": P.top_scorers(typed),
        "top_assists": P.top_assists(typed),
        "player_offensive_ranking": P.offensive_ranking(typed),
        "player_defensive_discipline": P.defensive_discipline(typed),
        "goalkeeper_ranking": P.goalkeeper_ranking(P.typed_goalkeepers(keepers)),
        "team_performance": M.standings(M.team_results(matches)),
        "tournament_summary": M.tournament_summary(matches),
    }


def run_gold(spark: SparkSession, lake: Lake, run: RunStamp) -> dict[str, int]:
    """Build the nine gold tables from the current silver tables.

    The player fact and the match table are stored first, side by side; the other seven
    tables are derived from those stored tables, so the feeds are joined and the fixture
    text is parsed once per run, and the lineage of the derived tables starts at storage.
    """
    def stamped(df: DataFrame) -> DataFrame:
        return df.withColumn(GOLD_CREATED_DATE, run.column())

    fact = P.player_fact(lake.read("silver", "player_standard", run), lake.read("silver", "player_shooting", run),
                         lake.read("silver", "player_playing_time", run), lake.read("silver", "player_miscellaneous", run))
    details = M.match_details(M.played_matches(lake.read("silver", "match_fixtures", run)))
    counts = _parallel({
        "fact_player_statistics": lambda: lake.write(stamped(fact), "gold", "fact_player_statistics", run),
        "match_details": lambda: lake.write(stamped(details), "gold", "match_details", run),
    })
    stored_fact = lake.read("gold", "fact_player_statistics", run).drop(GOLD_CREATED_DATE)
    stored_matches = lake.read("gold", "match_details", run).drop(GOLD_CREATED_DATE)
    frames = gold_frames(stored_fact, lake.read("silver", "player_goalkeeping", run), stored_matches)
    counts.update(_parallel({name: (lambda n=name, df=df: lake.write(stamped(df), "gold", n, run))
                             for name, df in frames.items()}))
    return {name: counts[name] for name in GOLD_TABLES}


def counts_frame(spark: SparkSession, counts: dict[str, int], layer: str | None = None) -> DataFrame:
    """Rows written per table as a small DataFrame (one row per table)."""
    if layer is None:
        return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], COUNT_SCHEMA)
    schema = T.StructType([T.StructField("layer", T.StringType())] + COUNT_SCHEMA.fields)
    return spark.createDataFrame([(layer, k, int(v)) for k, v in counts.items()], schema)


def refresh(spark: SparkSession, root: str, lake: Lake, run: RunStamp | None = None, reader=None) -> DataFrame:
    """Full refresh: bronze, silver and gold in order; returns (layer, table_name, rows) for 22 tables."""
    run = run or RunStamp.now()
    bronze = run_bronze(spark, root, lake, run, reader)
    silver = run_silver(spark, lake, run)
    gold = run_gold(spark, lake, run)
    return (counts_frame(spark, bronze, "bronze")
            .unionByName(counts_frame(spark, silver, "silver"))
            .unionByName(counts_frame(spark, gold, "gold")))


# -- expected results as DuckDB SQL, used by the tests to check the jobs above -------
def _counts_sql(pairs: list[tuple[str, str]], layer: str | None = None) -> str:
    lead = f"'{layer}' AS layer, " if layer else ""
    return "\nUNION ALL\n".join(
        f"SELECT {lead}'{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM ({source})"
        for name, source in pairs)


def _gold_sources() -> list[tuple[str, str]]:
    return [
        ("fact_player_statistics", P.FACT_PLAYER_STATISTICS_SQL), ("top_scorers", P.TOP_SCORERS_SQL),
        ("top_assists", P.TOP_ASSISTS_SQL), ("player_offensive_ranking", P.PLAYER_OFFENSIVE_RANKING_SQL),
        ("player_defensive_discipline", P.PLAYER_DEFENSIVE_DISCIPLINE_SQL),
        ("goalkeeper_ranking", P.GOALKEEPER_RANKING_SQL), ("team_performance", M.TEAM_PERFORMANCE_SQL),
        ("tournament_summary", M.TOURNAMENT_SUMMARY_SQL), ("match_details", M.MATCH_DETAILS_SQL),
    ]


_BRONZE = [(feed, f"SELECT * FROM {feed}") for feed in FEEDS]
_SILVER = [(SILVER_OF_FEED[feed][0], f"SELECT * FROM {feed}") for feed in FEEDS] + [
    ("dim_player", "SELECT DISTINCT player_id, player, pos, squad, club, age, born FROM player_standard_feed")]

BRONZE_INGEST_SQL = _counts_sql(_BRONZE)
SILVER_TRANSFORM_SQL = _counts_sql(_SILVER)
GOLD_LOAD_SQL = _counts_sql(_gold_sources())
TOURNAMENT_REFRESH_SQL = "\nUNION ALL\n".join(
    [_counts_sql(_BRONZE, "bronze"), _counts_sql(_SILVER, "silver"), _counts_sql(_gold_sources(), "gold")])

PLAYER_FEEDS = ["player_standard_feed", "player_shooting_feed", "player_playing_time_feed", "player_misc_feed",
                "goalkeeping_feed"]
DUPLICATE_PLAYER_IDS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{feed}' AS feed, r.player_id, r.rows, d.distinct_rows FROM
  (SELECT player_id, CAST(count(*) AS BIGINT) AS rows FROM {feed} GROUP BY player_id HAVING count(*) > 1) r
  JOIN (SELECT player_id, CAST(count(*) AS BIGINT) AS distinct_rows FROM (SELECT DISTINCT * FROM {feed})
        GROUP BY player_id) d ON r.player_id IS NOT DISTINCT FROM d.player_id""" for feed in PLAYER_FEEDS)
