"""Laws that hold on any input: two team rows per match, wins equal losses, goal differences cancel,
the sales split covers its source, and the player fact fans out exactly by satellite repeats."""

import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from strata.plans.sales import star as S
from strata.plans.tournament import matches as M
from strata.plans.tournament import players as P
from strata.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return scale_dir(data_dir, request.param)


def test_match_laws(spark, root):
    played = M.played_matches(M.fixtures(spark, root))
    results = M.team_results(played)
    n = played.count()
    assert results.count() == 2 * n
    tally = results.agg(F.count_if(F.col("result") == "Win").alias("w"), F.count_if(F.col("result") == "Loss").alias("l"),
                        F.sum(F.col("goals_for") - F.col("goals_against")).alias("d")).first()
    assert tally.w == tally.l and tally.d == 0
    table = M.standings(results).agg(F.sum("matches_played").alias("m"), F.sum("wins").alias("w"),
                                     F.sum("losses").alias("l"), F.sum("goal_difference").alias("d")).first()
    assert (table.m, table.w - table.l, table.d) == (2 * n, 0, 0)


def test_split_covers_the_source(spark, root):
    fact = read_table(spark, root, "sale_fact")
    checked = S.checked_sales(fact, read_table(spark, root, "buyers"), read_table(spark, root, "products"))
    accepted, rejected = S.accepted_sales(checked).count(), S.quarantined_sales(checked).count()
    assert accepted + rejected == fact.count()
    assert S.split_overlap(checked).first().overlap_ids == 0


def test_player_fact_fans_out_by_satellite_repeats(spark, root):
    feeds = [read_table(spark, root, f) for f in
             ("player_standard_feed", "player_shooting_feed", "player_playing_time_feed", "player_misc_feed")]
    fact = P.player_fact_from_feeds(*feeds)
    expected = feeds[0].select("player_id")
    for sat in feeds[1:]:
        per_id = sat.groupBy("player_id").agg(F.count(F.lit(1)).alias("k"))
        expected = expected.join(per_id, "player_id", "left").select(
            "player_id", *[c for c in expected.columns if c.startswith("m")],
            F.greatest(F.coalesce("k", F.lit(0)), F.lit(1)).alias(f"m{len(expected.columns)}"))
    factor = F.lit(1)
    for c in [c for c in expected.columns if c.startswith("m")]:
        factor = factor * F.col(c)
    assert fact.count() == expected.agg(F.sum(factor)).first()[0]
    unique = [f.dropDuplicates(["player_id"]) for f in feeds]
    assert P.player_fact_from_feeds(*unique).count() == unique[0].count()
