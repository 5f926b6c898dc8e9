"""Final group tables: the groups are found from who played whom, and ties are broken by the tied teams' own matches.

Matches are summed for each team and opponent first, so everything after works on one row for each pairing, however often
it was played.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.tournament import matches as M
from strata.sources.tables import settled

GROUP_STAGE = "Group stage"
RECORD = ["points", "goal_difference", "goals_for"]


def pairings(results: DataFrame) -> DataFrame:
    """(team, opponent) with their matches, and the team's points, goal difference and goals in them."""
    points = F.when(F.col("result") == "Win", 3).when(F.col("result") == "Draw", 1).otherwise(0)
    return results.groupBy(F.struct("team_name", "team_code").alias("team"), F.struct(
        F.col("opponent_team_name").alias("team_name"), F.col("opponent_team_code").alias("team_code")).alias("opponent")).agg(
        F.count(F.lit(1)).alias("matches_played"), F.sum(points).alias("points"),
        F.sum((F.col("goals_for") - F.col("goals_against")).cast("long")).alias("goal_difference"),
        F.sum(F.col("goals_for").cast("long")).alias("goals_for"))


def linked(pairs: DataFrame) -> DataFrame:
    """(team, first): every team with the smallest one that it is linked to through matches.

    Each turn gives a team the smallest name known to an opponent, and then what that team itself knows, so the way that a name
    has come doubles.
    """
    known = settled(pairs.groupBy("team").agg(F.min(F.least("team", "opponent")).alias("first")))
    while True:
        told = pairs.select("team", "opponent").join(known.select(F.col("team").alias("opponent"), F.col("first").alias("heard")), "opponent")
        lower = known.join(told.groupBy("team").agg(F.min("heard").alias("heard")), "team", "left").select(
            "team", F.col("first").alias("before"), F.least("first", "heard").alias("first"))
        onward = known.select(F.col("team").alias("first"), F.col("first").alias("further"))
        found = settled(lower.join(onward, "first").select("team", "before", F.least("first", "further").alias("first")))
        known = found.select("team", "first")
        if found.filter(F.col("before") != F.col("first")).isEmpty():
            return known


def group_tables(results: DataFrame) -> DataFrame:
    """Each team's group, position and record.

    Teams level on points are compared on the matches among themselves, and each part still level afresh on its own, until that
    splits no part any more; then goal difference and goals over all matches decide, and teams still level share a position.
    """
    pairs = settled(pairings(results))
    totals = pairs.groupBy("team").agg(*[F.sum(c).alias(c) for c in ("matches_played", *RECORD)])
    level = Window.partitionBy("first", "place")
    # ``place`` holds a team's rank at each comparison so far: teams with equal ones are still level.
    table = settled(totals.join(linked(pairs), "team").withColumn("place", F.array(F.dense_rank().over(
        Window.partitionBy("first").orderBy(F.desc("points"))))))
    parts = 0
    while parts < (now := table.select("first", "place").distinct().count()):
        parts = now
        of_opponent = table.select(F.col("team").alias("opponent"), F.col("place").alias("other_place"))
        own = pairs.select("team", "opponent", *[F.col(c).alias(f"own_{c}") for c in RECORD]).join(
            table.select("team", "place"), "team").join(of_opponent, "opponent").filter(F.col("place") == F.col("other_place"))
        own = own.groupBy("team").agg(*[F.sum(f"own_{c}").alias(f"own_{c}") for c in RECORD])
        order = [F.coalesce(f"own_{c}", F.lit(0)).desc() for c in RECORD]
        table = settled(table.join(own, "team", "left").withColumn(
            "place", F.concat("place", F.array(F.dense_rank().over(level.orderBy(*order))))).select(*table.columns))
    groups = table.select("first").distinct().withColumn("group_number", F.row_number().over(Window.orderBy("first")))  # one row a group
    position = F.rank().over(Window.partitionBy("first").orderBy("place", F.desc("goal_difference"), F.desc("goals_for")))
    return table.withColumn("position", position).join(groups, "first").select(
        "group_number", "position", "team.team_name", "team.team_code", "matches_played", *RECORD)


def run_group_tables(spark: SparkSession, root: str) -> DataFrame:
    """The final table of every group."""
    played = M.played_matches(M.fixtures(spark, root).filter(F.col("tournament_round") == GROUP_STAGE))
    return group_tables(M.team_results(played))
