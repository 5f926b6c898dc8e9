"""Tournament jobs over a folder of raw feed tables: each takes ``(spark, root)``.

Jobs that serve a table write it to the lake with the run timestamp and then return
the stored rows (without the timestamp), sorted as they are served. The lake root
comes from the session (see ``strata.session.lake_root``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import quality as Q
from strata.operators.keys import minimal_keys
from strata.operators.relational import ordering, require, stamp
from strata.plans.tournament import layers as L
from strata.plans.tournament import matches as M
from strata.plans.tournament import players as P
from strata.plans.tournament.feeds import FIXTURES, SILVER_OF_FEED
from strata.session import lake_root
from strata.sources.lake import Lake, RunStamp
from strata.sources.tables import read_table

GOLD_STAMP = "gold_created_date"


def store(spark: SparkSession, df: DataFrame, layer: str, name: str, stamp_column: str,
          order: Sequence[tuple[str, str]] | None = None, run: RunStamp | None = None) -> DataFrame:
    """Write ``df`` as ``layer.name`` with a run timestamp column, and return the stored rows."""
    run = run or RunStamp.now()
    lake = Lake(spark, lake_root(spark))
    lake.write(df.withColumn(stamp_column, run.column()), layer, name, run)
    served = lake.read(layer, name, run).drop(stamp_column)
    return served.orderBy(*ordering(order)) if order else served


# -- matches ---------------------------------------------------------------------
def run_team_label_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct home or away label split into team name and code."""
    return M.label_parts(M.distinct_labels(M.fixtures(spark, root)))


def run_parse_score(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct score text with the home and away goals read from it."""
    scores = M.fixtures(spark, root).select(F.col("final_score").alias("score"))
    return M.parse_scores(scores.filter(F.col("score").isNotNull()).distinct())


def run_played_matches(spark: SparkSession, root: str) -> DataFrame:
    """Parsed, typed played matches."""
    return M.played_matches(M.fixtures(spark, root)).select(*M.MATCH_COLUMNS)


def run_team_match_results(spark: SparkSession, root: str) -> DataFrame:
    """Two rows per played match, one per side."""
    return M.team_results(M.played_matches(M.fixtures(spark, root)))


def run_team_performance(spark: SparkSession, root: str) -> DataFrame:
    """The standings table over all rounds, stored in gold and served in ranking order."""
    table = M.standings(M.team_results(M.played_matches(M.fixtures(spark, root))))
    return store(spark, table, "gold", "team_performance", GOLD_STAMP, M.STANDINGS_ORDER)


def run_group_stage_standings(spark: SparkSession, root: str, round_name: str = "Group stage") -> DataFrame:
    """Standings over one round only, by default the group stage."""
    rows = M.fixtures(spark, root).filter(F.col("tournament_round") == F.lit(round_name))
    return M.standings(M.team_results(M.played_matches(rows)), averages=False)


def run_tournament_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row tournament totals, stored in gold."""
    table = M.tournament_summary(M.played_matches(M.fixtures(spark, root)))
    return store(spark, table, "gold", "tournament_summary", GOLD_STAMP)


def run_match_details(spark: SparkSession, root: str) -> DataFrame:
    """The served match table, stored in gold."""
    table = M.match_details(M.played_matches(M.fixtures(spark, root)))
    return store(spark, table, "gold", "match_details", GOLD_STAMP)


# -- layers ------------------------------------------------------------------------
def _lake(spark: SparkSession) -> Lake:
    return Lake(spark, lake_root(spark))


def run_bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land the six feeds as bronze tables; one row per feed with the rows written."""
    return L.counts_frame(spark, L.run_bronze(spark, root, _lake(spark), RunStamp.now()))


def run_silver_transform(spark: SparkSession, root: str) -> DataFrame:
    """Land the feeds in bronze, then build the seven silver tables from bronze."""
    lake, run = _lake(spark), RunStamp.now()
    L.run_bronze(spark, root, lake, run)
    return L.counts_frame(spark, L.run_silver(spark, lake, run))


def run_gold_load(spark: SparkSession, root: str) -> DataFrame:
    """Land bronze and silver, then build the nine gold tables from silver."""
    lake, run = _lake(spark), RunStamp.now()
    L.run_bronze(spark, root, lake, run)
    L.run_silver(spark, lake, run)
    return L.counts_frame(spark, L.run_gold(spark, lake, run))


def run_tournament_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of the 22 tournament tables, reported as rows per table."""
    return L.refresh(spark, root, _lake(spark))


def _silver_job(feed: str):
    table = SILVER_OF_FEED[feed][0]

    def job(spark: SparkSession, root: str) -> DataFrame:
        run = RunStamp.now()
        silver = L.silver_frame(L.bronze_frame(read_table(spark, root, feed), run), feed, run)
        lake = _lake(spark)
        lake.write(silver, "silver", table, run)
        return lake.read("silver", table, run)

    job.__name__ = f"run_{table}"
    job.__doc__ = f"The silver table {table}: {feed} renamed to readable columns, still text, stored in silver."
    return job


run_player_standard = _silver_job("player_standard_feed")
run_player_shooting = _silver_job("player_shooting_feed")
run_player_playing_time = _silver_job("player_playing_time_feed")
run_player_miscellaneous = _silver_job("player_misc_feed")
run_player_goalkeeping = _silver_job("goalkeeping_feed")
run_match_fixtures = _silver_job("fixture_feed")


def run_dim_player(spark: SparkSession, root: str) -> DataFrame:
    """The player dimension from the standard feed, stored in silver."""
    run = RunStamp.now()
    table = L.dim_player(read_table(spark, root, "player_standard_feed"), run)
    lake = _lake(spark)
    lake.write(table, "silver", "dim_player", run)
    return lake.read("silver", "dim_player", run)


def run_duplicate_player_ids(spark: SparkSession, root: str) -> DataFrame:
    """Player ids listed more than once in any of the five player feeds."""
    parts = [Q.repeated_keys(read_table(spark, root, feed), "player_id", feed) for feed in L.PLAYER_FEEDS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# -- players -------------------------------------------------------------------------
def _feeds_fact(spark: SparkSession, root: str) -> DataFrame:
    return P.player_fact_from_feeds(*(read_table(spark, root, f) for f in (
        "player_standard_feed", "player_shooting_feed", "player_playing_time_feed", "player_misc_feed")))


def run_fact_player_statistics(spark: SparkSession, root: str) -> DataFrame:
    """The wide player fact, all text, stored in gold."""
    return store(spark, _feeds_fact(spark, root), "gold", "fact_player_statistics", GOLD_STAMP)


def run_typed_players(spark: SparkSession, root: str) -> DataFrame:
    """The player fact with counts and rates typed."""
    return P.typed_players(_feeds_fact(spark, root))


def run_top_scorers(spark: SparkSession, root: str) -> DataFrame:
    """Goal-scoring leaderboard, stored in gold."""
    table = P.top_scorers(P.typed_players(_feeds_fact(spark, root)))
    return store(spark, table, "gold", "top_scorers", GOLD_STAMP, P.TOP_SCORERS_ORDER)


def run_top_assists(spark: SparkSession, root: str) -> DataFrame:
    """Assist leaderboard, stored in gold."""
    table = P.top_assists(P.typed_players(_feeds_fact(spark, root)))
    return store(spark, table, "gold", "top_assists", GOLD_STAMP, P.TOP_ASSISTS_ORDER)


def run_player_offensive_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Offensive ranking of all players, stored in gold."""
    table = P.offensive_ranking(P.typed_players(_feeds_fact(spark, root)))
    return store(spark, table, "gold", "player_offensive_ranking", GOLD_STAMP, P.OFFENSIVE_ORDER)


def run_player_defensive_discipline(spark: SparkSession, root: str) -> DataFrame:
    """Defensive-action and discipline-risk ranking, stored in gold."""
    table = P.defensive_discipline(P.typed_players(_feeds_fact(spark, root)))
    return store(spark, table, "gold", "player_defensive_discipline", GOLD_STAMP, P.DEFENSIVE_ORDER)


def run_typed_goalkeepers(spark: SparkSession, root: str) -> DataFrame:
    """Goalkeeping statistics with counts and rates typed."""
    return P.keepers_from_feed(read_table(spark, root, "goalkeeping_feed"))


def run_goalkeeper_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Goalkeeper ranking, stored in gold."""
    table = P.goalkeeper_ranking(P.keepers_from_feed(read_table(spark, root, "goalkeeping_feed")))
    return store(spark, table, "gold", "goalkeeper_ranking", GOLD_STAMP, P.KEEPER_ORDER)


# -- single-operator views of the tournament -------------------------------------------------------
# Rounds of the tournament in playing order, as a literal lookup (7 rows).
ROUND_ORDER = [
    ("Group stage", 1), ("Round of 32", 2), ("Round of 16", 3), ("Quarter-finals", 4),
    ("Semi-finals", 5), ("Third-place match", 6), ("Final", 7),
]


def round_lookup(spark: SparkSession) -> DataFrame:
    """The round order as a small dimension built from literal rows."""
    return spark.createDataFrame(ROUND_ORDER, "tournament_round string, round_order int")


def run_inline_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Played matches and goals per round, with each round's place in the tournament from a literal lookup.

    The lookup has a fixed, known size, so it is broadcast; unknown rounds keep a NULL order.
    """
    per_round = M.played_matches(M.fixtures(spark, root)).groupBy("tournament_round").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.col("home_goals").cast("long") + F.col("away_goals")).alias("goals"))
    joined = per_round.join(F.broadcast(round_lookup(spark)), "tournament_round", "left")
    return joined.select("round_order", "tournament_round", "matches", "goals").orderBy(
        F.col("round_order").asc_nulls_last(), "tournament_round")


def run_conditional_counts(spark: SparkSession, root: str) -> DataFrame:
    """Home wins, away wins and draws per round, each counted as its own column in one pass."""
    played = M.played_matches(M.fixtures(spark, root))
    return played.groupBy("tournament_round").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("match_result") == "Home Win").alias("home_wins"),
        F.count_if(F.col("match_result") == "Away Win").alias("away_wins"),
        F.count_if(F.col("match_result") == "Draw").alias("draws"))


def run_audit_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Fixture rows stamped with the run's processing time (one value for the whole run)."""
    return stamp(M.fixtures(spark, root), "created_date", RunStamp.now().ts)


def run_filter_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Fixture rows with both sides and a score present (unplayed and separator rows go)."""
    return require(M.fixtures(spark, root), ["home_team", "away_team", "final_score"])


def run_union_by_name(spark: SparkSession, root: str) -> DataFrame:
    """One roster of outfield players and goalkeepers, columns matched by name, repeats kept."""
    outfield = read_table(spark, root, "player_standard_feed").select(
        "player_id", F.col("player").alias("player_name"), F.col("squad").alias("national_team"),
        F.lit("outfield").alias("role"))
    keepers = read_table(spark, root, "goalkeeping_feed").select(
        F.lit("goalkeeper").alias("role"), F.col("squad").alias("national_team"),
        F.col("player").alias("player_name"), "player_id")
    return outfield.unionByName(keepers)


def run_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Land the fixture feed in bronze and scan the stored table back by its qualified name."""
    lake, run = _lake(spark), RunStamp.now()
    lake.write(L.bronze_frame(read_table(spark, root, "fixture_feed"), run), "bronze", "fixture_feed", run)
    return spark.table(lake.register_view("bronze", "fixture_feed", run))


def run_fixture_key_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every smallest set of columns that identifies a fixture."""
    keys = minimal_keys(read_table(spark, root, "fixture_feed"))
    return spark.createDataFrame([(own, len(own)) for own in keys], "key_columns array<string>, column_count int")


def run_layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the tournament lake, then count the rows of every table it holds, layer by layer."""
    lake = Lake(spark, f"{lake_root(spark)}/audited-{RunStamp.now().tag}")
    L.refresh(spark, root, lake)
    return lake.audit()


SOURCE_TABLES = L.FEEDS + ("sale_fact", "buyers", "products", "buyer_regions", "sale_records", "load_log")


def run_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every source table, in one job."""
    parts = [read_table(spark, root, t).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(t).alias("table_name"), "rows") for t in SOURCE_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


INLINE_LOOKUP_SQL = f"""
SELECT o.round_order, p.tournament_round, CAST(count(*) AS BIGINT) AS matches,
       CAST(sum(home_goals + away_goals) AS BIGINT) AS goals
FROM ({M.PLAYED_MATCHES_ALL_SQL}) p
LEFT JOIN (VALUES {", ".join(f"('{r}', {o})" for r, o in ROUND_ORDER)}) o(tournament_round, round_order)
  ON p.tournament_round = o.tournament_round
GROUP BY o.round_order, p.tournament_round
"""

CONDITIONAL_COUNTS_SQL = f"""
SELECT tournament_round, CAST(count(*) AS BIGINT) AS matches,
  CAST(count(*) FILTER (WHERE match_result = 'Home Win') AS BIGINT) AS home_wins,
  CAST(count(*) FILTER (WHERE match_result = 'Away Win') AS BIGINT) AS away_wins,
  CAST(count(*) FILTER (WHERE match_result = 'Draw') AS BIGINT) AS draws
FROM ({M.PLAYED_MATCHES_ALL_SQL}) GROUP BY tournament_round
"""

FILTER_NULLS_SQL = ("SELECT " + ", ".join(f"{src} AS {dst}" for src, dst in FIXTURES)
                    + " FROM fixture_feed WHERE home IS NOT NULL AND away IS NOT NULL AND score IS NOT NULL")

UNION_BY_NAME_SQL = """
SELECT player_id, player AS player_name, squad AS national_team, 'outfield' AS role FROM player_standard_feed
UNION ALL
SELECT player_id, player, squad, 'goalkeeper' FROM goalkeeping_feed
"""

ROW_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}" for t in SOURCE_TABLES)


# -- team, venue and referee summaries --------------------------------------------------------------
def run_squad_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per national team: players listed, goals, assists, minutes and cards, from the typed player fact.

    Sums skip unknown (NULL) values; a team label is the squad text exactly as the feed gives it.
    """
    players = P.typed_players(_feeds_fact(spark, root))
    return players.groupBy("national_team").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum(F.col("goals").cast("long")).alias("goals"),
        F.sum(F.col("assists").cast("long")).alias("assists"),
        F.sum(F.col("minutes_played").cast("long")).alias("minutes_played"),
        F.sum(F.col("yellow_cards").cast("long")).alias("yellow_cards"),
        F.sum(F.col("red_cards").cast("long")).alias("red_cards"),
    ).orderBy(F.col("goals").desc_nulls_last(), F.col("national_team").asc_nulls_last())


def run_venue_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Per venue: played matches, matches with a known attendance, total and mean attendance."""
    played = M.played_matches(M.fixtures(spark, root))
    return played.groupBy("venue").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count("attendance").alias("matches_with_attendance"),
        F.sum(F.col("attendance").cast("long")).alias("total_attendance"),
        F.avg("attendance").alias("average_attendance"),
    ).orderBy(F.col("total_attendance").desc_nulls_last(), F.col("venue").asc_nulls_last())


def run_referee_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per referee: played matches, goals, goals per match, and draws."""
    played = M.played_matches(M.fixtures(spark, root))
    summary = played.groupBy("referee").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.col("home_goals").cast("long") + F.col("away_goals")).alias("goals"),
        F.count_if(F.col("match_result") == "Draw").alias("draws"),
    )
    return summary.withColumn("goals_per_match", F.col("goals") / F.col("matches")).select(
        "referee", "matches", "goals", "goals_per_match", "draws").orderBy(
        F.col("matches").desc(), F.col("referee").asc_nulls_last())


SQUAD_SUMMARY_SQL = f"""
SELECT national_team, CAST(count(*) AS BIGINT) AS players, CAST(sum(goals) AS BIGINT) AS goals,
  CAST(sum(assists) AS BIGINT) AS assists, CAST(sum(minutes_played) AS BIGINT) AS minutes_played,
  CAST(sum(yellow_cards) AS BIGINT) AS yellow_cards, CAST(sum(red_cards) AS BIGINT) AS red_cards
FROM ({P.TYPED_PLAYERS_SQL}) GROUP BY national_team
"""

VENUE_ATTENDANCE_SQL = f"""
SELECT venue, CAST(count(*) AS BIGINT) AS matches, CAST(count(attendance) AS BIGINT) AS matches_with_attendance,
  CAST(sum(attendance) AS BIGINT) AS total_attendance, CAST(avg(attendance) AS DOUBLE) AS average_attendance
FROM ({M.PLAYED_MATCHES_ALL_SQL}) GROUP BY venue
"""

REFEREE_SUMMARY_SQL = f"""
SELECT referee, CAST(count(*) AS BIGINT) AS matches, CAST(sum(home_goals + away_goals) AS BIGINT) AS goals,
  CAST(sum(home_goals + away_goals) AS DOUBLE) / count(*) AS goals_per_match,
  CAST(count(*) FILTER (WHERE match_result = 'Draw') AS BIGINT) AS draws
FROM ({M.PLAYED_MATCHES_ALL_SQL}) GROUP BY referee
"""


def run_tournament_refresh_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh from the six feeds exported as CSV sheets (one folder ``<root>/<feed>`` each)."""
    return L.refresh(spark, root, _lake(spark), reader=L.csv_feeds(spark, root))
