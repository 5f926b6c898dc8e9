"""Live standings: fixture rows arrive, and the standings table is kept current.

Played matches and the two rows per match are stateless; the per-team aggregate
keeps its running totals in the state store, which is checkpointed, so a restarted
query continues from its last committed batch and never counts a match twice. Each
micro-batch publishes the full standings as a new all-or-nothing version of a lake
table (see ``strata.sources.lake``); a retried batch only publishes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.operators.relational import conform, ordering
from strata.plans.tournament import matches as M
from strata.plans.tournament.feeds import FIXTURES
from strata.sources.lake import Lake, RunStamp
from strata.streaming.sources import start

STANDINGS_COLUMNS = [
    "team_name", "team_code", "matches_played", "wins", "draws", "losses", "goals_for", "goals_against",
    "average_goals_for", "average_goals_against", "goal_difference", "points",
]


def live_standings(fixture_rows: DataFrame) -> DataFrame:
    """The standings of a stream of fixture rows (raw feed column names)."""
    return M.standings(M.team_results(M.played_matches(conform(fixture_rows, FIXTURES)))).select(*STANDINGS_COLUMNS)


def publish_standings(fixture_rows: DataFrame, lake: Lake, table: str, checkpoint: str, every: str | None = None):
    """Publish the current standings after every micro-batch: until the landed rows are done,
    or, with ``every``, continuously (the running query is returned)."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        run = RunStamp.now()  # versions of batches and of full refreshes sort by the same clock
        lake.write(batch.withColumn("gold_created_date", run.column()), "gold", table, run)

    writer = (live_standings(fixture_rows).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return start(writer, every)


def current_standings(lake: Lake, table: str) -> DataFrame:
    """The newest published standings, in ranking order."""
    return lake.read("gold", table).drop("gold_created_date").orderBy(*ordering(M.STANDINGS_ORDER))
