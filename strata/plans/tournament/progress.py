"""The course of the tournament: knockout winners, running team records, and players that a feed lacks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.tournament import matches as M
from strata.sources.tables import read_table

KNOCKOUT_ROUNDS = ["Round of 32", "Round of 16", "Quarter-finals", "Semi-finals", "Third-place match", "Final"]
SHOOT_OUT = "^\\(([0-9]+)\\) *[0-9]+ *[–-] *[0-9]+ *\\(([0-9]+)\\)$"  # penalties in brackets around the goals
BASE_FEED = "player_standard_feed"
JOINED_FEEDS = ["player_shooting_feed", "player_playing_time_feed", "player_misc_feed"]


def knockout_results(matches: DataFrame) -> DataFrame:
    """Each knockout match with its winner: by goals, else by the penalties written around the score.

    Penalties count only where both tallies can be read; a match that neither decides has no winner.
    """
    tallies = [F.regexp_extract(F.trim("final_score"), SHOOT_OUT, side).try_cast("int") for side in (1, 2)]
    both = tallies[0].isNotNull() & tallies[1].isNotNull()
    rows = matches.filter(F.col("tournament_round").isin(KNOCKOUT_ROUNDS)).withColumns({
        "home_penalties": F.when(both, tallies[0]), "away_penalties": F.when(both, tallies[1])})
    by_goals = F.col("home_goals") != F.col("away_goals")
    by_penalties = F.col("home_penalties") != F.col("away_penalties")
    home_won = F.when(by_goals, F.col("home_goals") > F.col("away_goals")).when(
        by_penalties, F.col("home_penalties") > F.col("away_penalties"))

    def winner(part: str):
        return F.when(home_won, F.col(f"home_team_{part}")).when(~home_won, F.col(f"away_team_{part}"))

    return rows.select(
        "tournament_round", "match_date", "home_team_name", "home_team_code", "away_team_name", "away_team_code",
        "home_goals", "away_goals", "home_penalties", "away_penalties", winner("name").alias("winner_name"),
        winner("code").alias("winner_code"), F.when(by_goals, "goals").when(by_penalties, "penalties").alias("decided_by"))


def standings_by_day(results: DataFrame) -> DataFrame:
    """Each team's record after every day on which it played; matches without a readable date are left out.

    Matches are summed per team and day first, so the running sums see one row for each day of a team.
    """
    daily = results.filter(F.col("match_date").isNotNull()).groupBy("team_name", "team_code", "match_date").agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.sum(F.when(F.col("result") == "Win", 3).when(F.col("result") == "Draw", 1).otherwise(0)).alias("points"),
        F.sum(F.col("goals_for").cast("long")).alias("goals_for"),
        F.sum(F.col("goals_against").cast("long")).alias("goals_against"))
    so_far = Window.partitionBy("team_name", "team_code").orderBy("match_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    sums = [F.sum(c).over(so_far).alias(c) for c in ("matches_played", "points", "goals_for", "goals_against")]
    return daily.select("team_name", "team_code", "match_date", *sums).withColumn(
        "goal_difference", F.col("goals_for") - F.col("goals_against"))


def feed_gaps(base: DataFrame, others: dict[str, DataFrame]) -> DataFrame:
    """Player ids that only one of ``base`` and another feed lists, with the smallest name they have there.

    'missing' ids are in ``base`` alone, 'unknown' ids in the other feed alone. All feeds are compared in one
    aggregation by id, combined before the shuffle.
    """
    feeds = [base, *others.values()]
    listed = reduce(DataFrame.unionAll, [
        df.select("player_id", "player", F.lit(i).alias("feed")) for i, df in enumerate(feeds)])
    per_id = listed.filter(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        *[F.max(F.col("feed") == i).alias(f"in{i}") for i in range(len(feeds))],
        *[F.min(F.when(F.col("feed") == i, F.col("player"))).alias(f"name{i}") for i in range(len(feeds))])
    gaps = [
        F.struct(F.lit(name).alias("feed"),
                 F.when(F.col("in0") & ~F.col(f"in{i}"), "missing").when(
                     ~F.col("in0") & F.col(f"in{i}"), "unknown").alias("gap"),
                 F.when(F.col("in0"), F.col("name0")).otherwise(F.col(f"name{i}")).alias("player_name"))
        for i, name in enumerate(others, 1)]
    found = per_id.select("player_id", F.inline(F.array(*gaps)))
    return found.filter(F.col("gap").isNotNull()).select("feed", "player_id", "gap", "player_name")


def run_knockout_results(spark: SparkSession, root: str) -> DataFrame:
    """Who won each knockout match, shoot-outs included."""
    return knockout_results(M.played_matches(M.fixtures(spark, root)))


def run_standings_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Each team's running record after every day on which it played."""
    return standings_by_day(M.team_results(M.played_matches(M.fixtures(spark, root))))


def run_player_feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Players that the player fact loses or leaves without measures, because a feed lacks their id."""
    return feed_gaps(read_table(spark, root, BASE_FEED), {f: read_table(spark, root, f) for f in JOINED_FEEDS})


# -- expected results as DuckDB SQL, used by the tests to check the jobs above -------
KNOCKOUT_RESULTS_SQL = f"""
WITH p AS (
  SELECT *, TRY_CAST(regexp_extract(trim(final_score), '{SHOOT_OUT}', 1) AS INTEGER) AS hp,
         TRY_CAST(regexp_extract(trim(final_score), '{SHOOT_OUT}', 2) AS INTEGER) AS ap
  FROM ({M.PLAYED_MATCHES_ALL_SQL}) WHERE tournament_round IN ({", ".join(f"'{r}'" for r in KNOCKOUT_ROUNDS)})),
w AS (
  SELECT *, CASE WHEN ap IS NOT NULL THEN hp END AS home_penalties, CASE WHEN hp IS NOT NULL THEN ap END AS away_penalties,
         CASE WHEN home_goals <> away_goals THEN sign(home_goals - away_goals) ELSE sign(hp - ap) END AS side FROM p)
SELECT tournament_round, match_date, home_team_name, home_team_code, away_team_name, away_team_code, home_goals, away_goals,
  home_penalties, away_penalties,
  CASE side WHEN 1 THEN home_team_name WHEN -1 THEN away_team_name END AS winner_name,
  CASE side WHEN 1 THEN home_team_code WHEN -1 THEN away_team_code END AS winner_code,
  CASE WHEN home_goals <> away_goals THEN 'goals' WHEN side <> 0 THEN 'penalties' END AS decided_by
FROM w
"""

STANDINGS_BY_DAY_SQL = f"""
WITH r AS ({M.TEAM_MATCH_RESULTS_SQL}),
days AS (SELECT DISTINCT team_name, team_code, match_date FROM r WHERE match_date IS NOT NULL)
SELECT d.team_name, d.team_code, d.match_date, CAST(count(*) AS BIGINT) AS matches_played,
  CAST(sum(CASE r.result WHEN 'Win' THEN 3 WHEN 'Draw' THEN 1 ELSE 0 END) AS BIGINT) AS points,
  CAST(sum(r.goals_for) AS BIGINT) AS goals_for, CAST(sum(r.goals_against) AS BIGINT) AS goals_against,
  CAST(sum(r.goals_for) - sum(r.goals_against) AS BIGINT) AS goal_difference
FROM days d JOIN r ON r.team_name = d.team_name AND r.team_code = d.team_code AND r.match_date <= d.match_date
GROUP BY d.team_name, d.team_code, d.match_date
"""

PLAYER_FEED_GAPS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{feed}' AS feed, coalesce(s.player_id, o.player_id) AS player_id,
  CASE WHEN o.player_id IS NULL THEN 'missing' ELSE 'unknown' END AS gap,
  CASE WHEN o.player_id IS NULL THEN s.name ELSE o.name END AS player_name
FROM (SELECT player_id, min(player) AS name FROM {BASE_FEED} GROUP BY player_id) s
FULL JOIN (SELECT player_id, min(player) AS name FROM {feed} GROUP BY player_id) o ON s.player_id = o.player_id
WHERE s.player_id IS NULL OR o.player_id IS NULL""" for feed in JOINED_FEEDS)
