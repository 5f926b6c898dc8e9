"""Corrected fixture feeds: the stored match tables are brought up to date without counting all matches again.

Matches of the old and the new feed are compared by signed counts: what both have cancels out, and what is left says how
often each match result has to be added or taken back. Only teams in such matches get new standings rows.

All tables of a load carry the version name of its run, and a load counts as done once all of them have it. A load that stops
between two tables is ignored, and the next one starts from the last complete one, so no match is added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.tournament import matches as M
from strata.sources.lake import Lake, RunStamp

TABLES = ["match_details", "team_performance", "tournament_summary"]
STAMP = "gold_created_date"
RESULT = ["home_team_name", "home_team_code", "away_team_name", "away_team_code", "home_goals", "away_goals"]
TOTALS = ["matches_played", "wins", "draws", "losses", "goals_for", "goals_against"]
TEAM = ["team_name", "team_code"]


def changed_results(before: DataFrame, after: DataFrame) -> DataFrame:
    """Match results of which ``after`` has more or fewer than ``before``, with the difference in ``change``."""
    both = before.select(*RESULT, F.lit(-1).alias("n")).unionAll(after.select(*RESULT, F.lit(1).alias("n")))
    return both.groupBy(*RESULT).agg(F.sum("n").alias("change")).filter("change <> 0")


def team_changes(results: DataFrame) -> DataFrame:
    """What changed match results add to each team's totals; teams for which it comes to nothing are left out."""
    def side(team: str, own: str, other: str) -> str:
        return f"named_struct('team_name', {team}_team_name, 'team_code', {team}_team_code, 'own', {own}, 'other', {other})"

    sides = results.selectExpr("change", f"inline(array({side('home', 'home_goals', 'away_goals')}, "
                                         f"{side('away', 'away_goals', 'home_goals')}))")
    own, other = F.col("own"), F.col("other")
    parts = [F.lit(1), (own > other).cast("int"), (own == other).cast("int"), (own < other).cast("int"), own, other]
    sums = sides.groupBy(*TEAM).agg(*[F.sum(F.col("change") * part).alias(name) for name, part in zip(TOTALS, parts)])
    return sums.filter(F.greatest(*[F.abs(c) for c in TOTALS]) > 0)


def corrected_standings(standings: DataFrame, changes: DataFrame, run: RunStamp) -> DataFrame:
    """Standings with the changes added; rows without one keep their run timestamp, and teams without matches go."""
    new = [F.col(c).alias(f"new_{c}") for c in TOTALS]
    # Labels are never NULL in played matches; the comparison is null-safe all the same.
    same = F.expr(" AND ".join(f"s.{c} <=> c.{c}" for c in TEAM))
    both = standings.alias("s").join(changes.select(*TEAM, *new).alias("c"), same, "full")
    total = {c: F.coalesce(F.col(f"s.{c}"), F.lit(0)) + F.coalesce(F.col(f"new_{c}"), F.lit(0)) for c in TOTALS}
    touched = F.col("new_matches_played").isNotNull()
    rows = both.select(*[F.coalesce(f"s.{c}", f"c.{c}").alias(c) for c in TEAM], *[v.alias(c) for c, v in total.items()],
                       F.when(touched, run.column()).otherwise(F.col(f"s.{STAMP}")).alias(STAMP))
    return rows.filter("matches_played > 0").withColumns({
        "average_goals_for": F.col("goals_for") / F.col("matches_played"),
        "average_goals_against": F.col("goals_against") / F.col("matches_played"),
        "goal_difference": F.col("goals_for") - F.col("goals_against"), "points": 3 * F.col("wins") + F.col("draws"),
    }).select(*standings.columns)


def deliver(lake: Lake, fixtures: DataFrame, run: RunStamp) -> RunStamp | None:
    """Bring the three match tables up to date with a delivery of ``fixtures`` (silver column names).

    Returns the load that they were brought up to date from; None if this is the first.
    """
    before = lake.last_complete_run("gold", TABLES)
    details = M.match_details(M.played_matches(fixtures))
    lake.write(details.withColumn(STAMP, run.column()), "gold", "match_details", run)
    stored = lake.read("gold", "match_details", run)
    if before is None:
        standings = M.standings(M.team_results(stored)).withColumn(STAMP, run.column())
    else:
        changes = team_changes(changed_results(lake.read("gold", "match_details", before), stored))
        standings = corrected_standings(lake.read("gold", "team_performance", before), changes, run)
    lake.write(standings, "gold", "team_performance", run)
    lake.write(M.tournament_summary(stored).withColumn(STAMP, run.column()), "gold", "tournament_summary", run)
    return before


def changed_teams(before: DataFrame, after: DataFrame) -> DataFrame:
    """Teams whose standings differ in any column but the run timestamp, with the figures of both sides."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*TEAM, F.struct(*[c for c in df.columns if c not in (*TEAM, STAMP)]).alias(name))

    both = side(before, "old").join(side(after, "new"), TEAM, "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    shown = {"matches": "matches_played", "points": "points", "goal_difference": "goal_difference"}
    return both.select(*TEAM, *[F.col(f"{side}.{column}").alias(f"{name}_{when}") for name, column in shown.items()
                                for side, when in (("old", "before"), ("new", "after"))])
