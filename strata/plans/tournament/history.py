"""The player dimension with its history, kept up to date by one delivery of the player list at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.history import apply_delivery, first_versions
from strata.operators.relational import conform
from strata.session import lake_root
from strata.sources.lake import Lake, RunStamp
from strata.sources.tables import read_table

TABLE = "player_history"
DELIVERIES = ["player_standard_feed", "player_shooting_feed", "player_playing_time_feed", "player_misc_feed"]
PLAYER = [("player_id", "player_id"), ("player", "player_name"), ("pos", "player_position"), ("squad", "national_team"),
          ("age", "player_age"), ("born", "birth_year")]
DETAILS = [name for _, name in PLAYER[1:]]


def deliver(lake: Lake, players: DataFrame, number: int, run: RunStamp, since: RunStamp | None = None) -> None:
    """Bring the stored history up to date with delivery ``number``.

    ``since`` is the run that wrote the history to continue; without it, the newest one is continued, or a new one begun.
    """
    listed = conform(players, PLAYER)
    if since or lake.exists("silver", TABLE):
        table = apply_delivery(lake.read("silver", TABLE, since), listed, "player_id", DETAILS, number)
    else:
        table = first_versions(listed, "player_id", DETAILS, number)
    lake.write(table, "silver", TABLE, run)


def run_player_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every player's details, over four deliveries of the player list in a new lake."""
    lake, run = Lake(spark, f"{lake_root(spark)}/history-{RunStamp.now().tag}"), None
    for number, feed in enumerate(DELIVERIES, 1):
        since, run = run, RunStamp.now()
        deliver(lake, read_table(spark, root, feed), number, run, since)
    return lake.read("silver", TABLE, run).select("player_id", *DETAILS, "valid_from", "valid_to")


# -- expected results as DuckDB SQL, used by the tests to check the job above -------
PLAYER_HISTORY_SQL = f"""
WITH d AS ({" UNION ALL ".join(f"SELECT {n} AS n, player_id, player, pos, squad, age, born FROM {f}" for n, f in enumerate(DELIVERIES, 1))}),
one AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY n, player_id ORDER BY player NULLS LAST, pos NULLS LAST,
        squad NULLS LAST, age NULLS LAST, born NULLS LAST) = 1),
turns AS (SELECT *, CASE WHEN lag(n) OVER w = n - 1 AND lag(player) OVER w IS NOT DISTINCT FROM player
    AND lag(pos) OVER w IS NOT DISTINCT FROM pos AND lag(squad) OVER w IS NOT DISTINCT FROM squad
    AND lag(age) OVER w IS NOT DISTINCT FROM age AND lag(born) OVER w IS NOT DISTINCT FROM born THEN 0 ELSE 1 END AS opens
  FROM one WINDOW w AS (PARTITION BY player_id ORDER BY n)),
versions AS (SELECT *, sum(opens) OVER (PARTITION BY player_id ORDER BY n) AS version FROM turns)
SELECT player_id, any_value(player) AS player_name, any_value(pos) AS player_position, any_value(squad) AS national_team,
  any_value(age) AS player_age, any_value(born) AS birth_year, CAST(min(n) AS INTEGER) AS valid_from,
  CAST(CASE WHEN max(n) < {len(DELIVERIES)} THEN max(n) + 1 END AS INTEGER) AS valid_to
FROM versions GROUP BY player_id, version
"""
