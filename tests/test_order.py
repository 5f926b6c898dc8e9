"""The order in which rankings are served, with ties at every key and unknown values last."""

import itertools
import random

import pytest

from conftest import scale_dir
from strata.operators.relational import ordering
from strata.plans.sales import jobs as sales
from strata.plans.sales import star
from strata.plans.tournament import jobs as tournament
from strata.plans.tournament import matches, players

# Job, the order it serves in, and that order written out: a minus stands for largest first.
RANKINGS = [
    (tournament.run_team_performance, matches.STANDINGS_ORDER, "-points -goal_difference -goals_for team_name team_code"),
    (tournament.run_top_scorers, players.TOP_SCORERS_ORDER, "-goals -assists -goals_per_90 player_id"),
    (tournament.run_top_assists, players.TOP_ASSISTS_ORDER, "-assists -assists_per_90 player_id"),
    (tournament.run_player_offensive_ranking, players.OFFENSIVE_ORDER, "-offensive_score player_id"),
    (tournament.run_player_defensive_discipline, players.DEFENSIVE_ORDER,
     "-defensive_actions discipline_risk_score player_id"),
    (tournament.run_goalkeeper_ranking, players.KEEPER_ORDER, "-goalkeeper_score -save_percentage player_id"),
    (sales.run_regional_report, star.REGIONAL_ORDER, "-amount region"),
    (sales.run_sales_by_customer, star.CUSTOMER_ORDER, "-amount customer_name"),
    (sales.run_sales_by_product, star.PRODUCT_ORDER, "-amount product_name"),
]
NAMES = [job.__name__ for job, _, _ in RANKINGS]


def place(row, wanted: str) -> list:
    """What the row sorts by, unknown values after all others."""
    values = [(row[key.lstrip("-")], key[0] == "-") for key in wanted.split()]
    return [(value is None, 0 if value is None else -value if down else value) for value, down in values]


@pytest.mark.parametrize("job,order,wanted", RANKINGS, ids=NAMES)
def test_every_key_decides_ties_of_the_keys_before_it(spark, job, order, wanted):
    keys = [key.lstrip("-") for key in wanted.split()]
    known = (1, 2) if order is matches.STANDINGS_ORDER else (1, 2, None)  # standings have no unknown values
    rows = list(itertools.product(known, repeat=len(keys)))
    random.Random(3).shuffle(rows)
    served = spark.createDataFrame(rows, ", ".join(f"{key} int" for key in keys)).orderBy(*ordering(order)).collect()
    assert served == sorted(served, key=lambda row: place(row, wanted))


@pytest.mark.parametrize("job,order,wanted", RANKINGS, ids=NAMES)
def test_jobs_serve_in_order(spark, data_dir, job, order, wanted):
    places = [place(row, wanted) for row in job(spark, scale_dir(data_dir, "sf0.001")).collect()]
    assert places and places == sorted(places)
