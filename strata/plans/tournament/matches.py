"""Matches: parsed fixtures, per-team results, standings, the tournament summary and served match table.

Everything here is a projection or an aggregation over the fixture rows: one scan,
no join. The two-rows-per-match reshape uses ``inline`` over a two-element array,
so it costs no second scan and no shuffle; the standings aggregate is combined
map-side, so a team with many rows never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import outcome
from strata.functions.text import (
    parse_int_sql,
    parse_ymd_sql,
    score_goals,
    score_goals_sql,
    team_code,
    team_code_sql,
    team_name,
    team_name_sql,
)
from strata.operators.relational import conform
from strata.plans.tournament.feeds import FIXTURES
from strata.sources.tables import read_table

MATCH_RESULTS = ("Home Win", "Away Win", "Draw")
TEAM_RESULTS = ("Win", "Loss", "Draw")


def fixtures(spark: SparkSession, root: str) -> DataFrame:
    """The fixture feed under its silver column names (a projection of the raw table)."""
    return conform(read_table(spark, root, "fixture_feed"), FIXTURES)


def label_parts(labels: DataFrame, column: str = "label") -> DataFrame:
    """Each label with its team name and code."""
    return labels.select(
        F.col(column).alias("label"),
        team_name(column).alias("team_name"),
        team_code(column).alias("team_code"),
    )


def distinct_labels(fixture_rows: DataFrame) -> DataFrame:
    """Distinct non-NULL home or away labels, exact text."""
    sides = fixture_rows.select(F.explode(F.array("home_team", "away_team")).alias("label"))
    return sides.filter(F.col("label").isNotNull()).distinct()


def parse_scores(scores: DataFrame, column: str = "score") -> DataFrame:
    """Each score text with its home and away goals (NULL when it does not parse)."""
    home, away = score_goals(column)
    return scores.select(F.col(column).alias("score"), home.alias("home_goals"), away.alias("away_goals"))


def played_matches(fixture_rows: DataFrame, strict: bool = False) -> DataFrame:
    """Played matches: rows with both sides and a score that parses, typed and labelled.

    Rows lacking a side or a score, and scores that do not parse ('w/o', '3:1'),
    are left out; with ``strict=True`` such a score fails the job instead. Shoot-outs
    count as draws, since only the bracketed tallies differ. The parsing is one
    projection of built-in expressions.
    """
    home_goals, away_goals = score_goals_sql("final_score")
    typed = fixture_rows.filter(
        F.col("home_team").isNotNull() & F.col("away_team").isNotNull() & F.col("final_score").isNotNull()
    ).selectExpr(
        "tournament_round",
        "tournament_week",
        "match_day",
        f"{parse_ymd_sql('match_date')} AS match_date",
        "match_time",
        f"{team_name_sql('home_team')} AS home_team_name",
        f"{team_code_sql('home_team')} AS home_team_code",
        f"{team_name_sql('away_team')} AS away_team_name",
        f"{team_code_sql('away_team')} AS away_team_code",
        "final_score",
        f"{home_goals} AS home_goals",
        f"{away_goals} AS away_goals",
        f"{parse_int_sql('attendance')} AS attendance",
        "venue",
        "referee",
        "match_notes",
    )
    if strict:
        typed = typed.withColumn("home_goals", F.expr(
            "CASE WHEN home_goals IS NULL THEN raise_error(concat('unreadable score: ', final_score)) "
            "ELSE home_goals END"))
    played = typed.filter("home_goals IS NOT NULL AND away_goals IS NOT NULL")
    return played.withColumn("match_result", outcome("home_goals", "away_goals", MATCH_RESULTS))


MATCH_COLUMNS = [
    "tournament_round", "match_date", "home_team_name", "home_team_code", "away_team_name",
    "away_team_code", "home_goals", "away_goals", "match_result", "attendance", "final_score",
]

DETAIL_COLUMNS = [
    "tournament_round", "tournament_week", "match_day", "match_date", "match_time", "home_team_name",
    "home_team_code", "away_team_name", "away_team_code", "final_score", "home_goals", "away_goals",
    "match_result", "attendance", "venue", "referee", "match_notes",
]


def match_details(matches: DataFrame) -> DataFrame:
    """The served match table: seventeen columns, raw and parsed side by side."""
    return matches.select(*DETAIL_COLUMNS)


def team_results(matches: DataFrame) -> DataFrame:
    """Two rows per played match, one from each side's view, from a single scan."""
    def side(team: str, opponent: str) -> str:
        return (f"named_struct('team_name', {team}_team_name, 'team_code', {team}_team_code, "
                f"'opponent_team_name', {opponent}_team_name, 'opponent_team_code', {opponent}_team_code, "
                f"'goals_for', {team}_goals, 'goals_against', {opponent}_goals)")

    both = matches.selectExpr(
        "tournament_round", "match_date", "attendance", "venue", "referee", "final_score",
        f"inline(array({side('home', 'away')}, {side('away', 'home')}))",
    )
    return both.selectExpr(
        "tournament_round", "match_date", "team_name", "team_code", "opponent_team_name",
        "opponent_team_code", "goals_for", "goals_against", "attendance", "venue", "referee", "final_score",
        "CASE WHEN goals_for > goals_against THEN 'Win' WHEN goals_for < goals_against THEN 'Loss' "
        "ELSE 'Draw' END AS result",
    )


def standings(results: DataFrame, win_points: int = 3, draw_points: int = 1, averages: bool = True) -> DataFrame:
    """Per team name and code: played, won, drawn, lost, goals, difference and points."""
    aggs = [
        F.count(F.lit(1)).alias("matches_played"),
        F.count_if(F.col("result") == "Win").alias("wins"),
        F.count_if(F.col("result") == "Draw").alias("draws"),
        F.count_if(F.col("result") == "Loss").alias("losses"),
        F.sum(F.col("goals_for").cast("long")).alias("goals_for"),
        F.sum(F.col("goals_against").cast("long")).alias("goals_against"),
    ]
    if averages:
        aggs += [
            F.avg("goals_for").alias("average_goals_for"),
            F.avg("goals_against").alias("average_goals_against"),
        ]
    table = results.groupBy("team_name", "team_code").agg(*aggs)
    return table.withColumns({
        "goal_difference": F.col("goals_for") - F.col("goals_against"),
        "points": F.col("wins") * F.lit(win_points) + F.col("draws") * F.lit(draw_points),
    })


STANDINGS_ORDER = [
    ("points", "desc"), ("goal_difference", "desc"), ("goals_for", "desc"),
    ("team_name", "asc"), ("team_code", "asc"),
]


def tournament_summary(matches: DataFrame) -> DataFrame:
    """One row of totals over played matches; averages are NULL when there is nothing to average."""
    totals = matches.agg(
        F.count(F.lit(1)).alias("total_matches"),
        F.sum(F.col("home_goals").cast("long")).alias("total_home_goals"),
        F.sum(F.col("away_goals").cast("long")).alias("total_away_goals"),
        F.sum(F.col("attendance").cast("long")).alias("total_attendance"),
        F.avg("attendance").alias("average_attendance"),
    )
    total_goals = F.col("total_home_goals") + F.col("total_away_goals")
    return totals.select(
        "total_matches",
        "total_home_goals",
        "total_away_goals",
        total_goals.alias("total_goals"),
        "total_attendance",
        "average_attendance",
        F.try_divide(total_goals.cast("double"), F.col("total_matches").cast("double")).alias("average_goals_per_match"),
    )


# -- expected results as DuckDB SQL, used by the tests to check the jobs above -------
def _sql_trimmed_code(x: str) -> str:
    first, last = r"(?s)^([a-z]{2,3})\s+(.*)$", r"(?s)^(.*?)\s+([a-z]{2,3})$"
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN regexp_matches({x}, '{first}') THEN regexp_extract({x}, '{first}', 1) "
            f"WHEN regexp_matches({x}, '{last}') THEN regexp_extract({x}, '{last}', 2) ELSE '' END")


def _sql_trimmed_name(x: str) -> str:
    first, last = r"(?s)^([a-z]{2,3})\s+(.*)$", r"(?s)^(.*?)\s+([a-z]{2,3})$"
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN regexp_matches({x}, '{first}') THEN trim(regexp_extract({x}, '{first}', 2)) "
            f"WHEN regexp_matches({x}, '{last}') THEN trim(regexp_extract({x}, '{last}', 1)) ELSE {x} END")


def _sql_goal(parts: str, i: int) -> str:
    ok = (f"len({parts}) = 2 AND regexp_matches(trim({parts}[1]), '^[+-]?[0-9]+$') "
          f"AND regexp_matches(trim({parts}[2]), '^[+-]?[0-9]+$') "
          f"AND TRY_CAST(trim({parts}[1]) AS INTEGER) IS NOT NULL AND TRY_CAST(trim({parts}[2]) AS INTEGER) IS NOT NULL")
    return f"CASE WHEN {ok} THEN TRY_CAST(trim({parts}[{i}]) AS INTEGER) END"


def _sql_parts(score: str) -> str:
    return f"string_split_regex(trim(regexp_replace({score}, '\\([^)]*\\)', '', 'g')), '[–-]')"


TEAM_LABEL_PARSE_SQL = f"""
WITH labels AS (
  SELECT DISTINCT label FROM (SELECT home AS label FROM fixture_feed UNION ALL SELECT away FROM fixture_feed)
  WHERE label IS NOT NULL)
SELECT label, {_sql_trimmed_name('trim(label)')} AS team_name, {_sql_trimmed_code('trim(label)')} AS team_code
FROM labels
"""

PARSE_SCORE_SQL = f"""
WITH s AS (SELECT DISTINCT score, {_sql_parts('score')} AS parts FROM fixture_feed WHERE score IS NOT NULL)
SELECT score, {_sql_goal('parts', 1)} AS home_goals, {_sql_goal('parts', 2)} AS away_goals FROM s
"""

# Played matches with every column the served tables need.
PLAYED_MATCHES_ALL_SQL = f"""
WITH p AS (
  SELECT *, trim(home) AS h, trim(away) AS a, {_sql_parts('score')} AS parts
  FROM fixture_feed WHERE home IS NOT NULL AND away IS NOT NULL AND score IS NOT NULL),
g AS (
  SELECT *, {_sql_goal('parts', 1)} AS home_goals, {_sql_goal('parts', 2)} AS away_goals FROM p)
SELECT
  round AS tournament_round, wk AS tournament_week, day AS match_day,
  CASE WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$')
       THEN TRY_CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS match_date,
  time AS match_time,
  {_sql_trimmed_name('h')} AS home_team_name, {_sql_trimmed_code('h')} AS home_team_code,
  {_sql_trimmed_name('a')} AS away_team_name, {_sql_trimmed_code('a')} AS away_team_code,
  score AS final_score, home_goals, away_goals,
  CASE WHEN home_goals > away_goals THEN 'Home Win' WHEN home_goals < away_goals THEN 'Away Win' ELSE 'Draw' END AS match_result,
  CASE WHEN regexp_matches(trim(attendance), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(attendance) AS INTEGER) END AS attendance,
  venue, referee, notes AS match_notes
FROM g WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
"""

PLAYED_MATCHES_SQL = f"""
SELECT {', '.join(MATCH_COLUMNS)} FROM ({PLAYED_MATCHES_ALL_SQL})
"""

MATCH_DETAILS_SQL = f"""
SELECT {', '.join(DETAIL_COLUMNS)} FROM ({PLAYED_MATCHES_ALL_SQL})
"""

TEAM_MATCH_RESULTS_SQL = f"""
WITH m AS ({PLAYED_MATCHES_ALL_SQL}),
t AS (
  SELECT tournament_round, match_date, home_team_name AS team_name, home_team_code AS team_code,
         away_team_name AS opponent_team_name, away_team_code AS opponent_team_code,
         home_goals AS goals_for, away_goals AS goals_against, attendance, venue, referee, final_score FROM m
  UNION ALL
  SELECT tournament_round, match_date, away_team_name, away_team_code, home_team_name, home_team_code,
         away_goals, home_goals, attendance, venue, referee, final_score FROM m)
SELECT *, CASE WHEN goals_for > goals_against THEN 'Win' WHEN goals_for < goals_against THEN 'Loss' ELSE 'Draw' END AS result
FROM t
"""


def _standings_sql(where: str, averages: bool) -> str:
    avg = ("CAST(avg(goals_for) AS DOUBLE) AS average_goals_for, "
           "CAST(avg(goals_against) AS DOUBLE) AS average_goals_against, ") if averages else ""
    source = TEAM_MATCH_RESULTS_SQL.replace("FROM fixture_feed WHERE", f"FROM fixture_feed WHERE {where} AND")
    return f"""
SELECT team_name, team_code, CAST(count(*) AS BIGINT) AS matches_played,
  CAST(count(*) FILTER (WHERE result = 'Win') AS BIGINT) AS wins,
  CAST(count(*) FILTER (WHERE result = 'Draw') AS BIGINT) AS draws,
  CAST(count(*) FILTER (WHERE result = 'Loss') AS BIGINT) AS losses,
  CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against,
  {avg}CAST(sum(goals_for) - sum(goals_against) AS BIGINT) AS goal_difference,
  CAST(3 * count(*) FILTER (WHERE result = 'Win') + count(*) FILTER (WHERE result = 'Draw') AS BIGINT) AS points
FROM ({source}) GROUP BY team_name, team_code
"""


TEAM_PERFORMANCE_SQL = _standings_sql("TRUE", averages=True)
GROUP_STAGE_STANDINGS_SQL = _standings_sql("round = 'Group stage'", averages=False)

TOURNAMENT_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_matches,
  CAST(sum(home_goals) AS BIGINT) AS total_home_goals, CAST(sum(away_goals) AS BIGINT) AS total_away_goals,
  CAST(sum(home_goals) + sum(away_goals) AS BIGINT) AS total_goals,
  CAST(sum(attendance) AS BIGINT) AS total_attendance, CAST(avg(attendance) AS DOUBLE) AS average_attendance,
  CAST((sum(home_goals) + sum(away_goals)) AS DOUBLE) / NULLIF(count(*), 0) AS average_goals_per_match
FROM ({PLAYED_MATCHES_ALL_SQL})
"""
