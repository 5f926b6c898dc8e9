"""Silver tables: readable names, every feed row kept, lineage columns filled, one run timestamp."""

import pytest

import oracle
from conftest import scale_dir
from strata.plans.tournament import jobs
from strata.plans.tournament.feeds import DIM_PLAYER, SILVER_OF_FEED

LINEAGE = ["load_date", "source_file", "created_date"]


@pytest.fixture(scope="module")
def odd(data_dir):
    root = scale_dir(data_dir, "odd")
    return root, oracle.duck(root)


@pytest.mark.parametrize("feed", sorted(SILVER_OF_FEED))
def test_silver_table(spark, odd, feed):
    root, con = odd
    table, mapping = SILVER_OF_FEED[feed]
    df = getattr(jobs, f"run_{table}")(spark, root)
    assert df.columns == [dst for _, dst in mapping] + LINEAGE
    select = ", ".join(f"{src} AS {dst}" for src, dst in mapping)
    oracle.check(df.drop(*LINEAGE), con, f"SELECT {select} FROM {feed}")
    lineage = df.select(*LINEAGE).distinct().collect()
    assert len(lineage) == 1 and lineage[0].source_file == f"{feed}.parquet"
    assert lineage[0].load_date == lineage[0].created_date
    assert dict(df.dtypes)["load_date"] == "timestamp"


def test_dim_player_keeps_conflicting_versions(spark, odd):
    root, con = odd
    df = jobs.run_dim_player(spark, root)
    select = ", ".join(f"{src} AS {dst}" for src, dst in DIM_PLAYER)
    oracle.check(df.drop("created_date"), con, f"SELECT DISTINCT {select} FROM player_standard_feed")
    assert df.select("created_date").distinct().count() == 1
