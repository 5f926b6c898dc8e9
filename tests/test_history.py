"""Stored tables that are brought up to date by deliveries. All players and matches are made up for the tests."""

import datetime as dt
import tempfile

import pytest

from strata.plans.tournament import corrections as C
from strata.plans.tournament import history as H
from strata.plans.tournament import matches as M
from strata.sources.lake import Lake, RunStamp


@pytest.fixture
def lake(spark):
    return Lake(spark, tempfile.mkdtemp(prefix="strata-lake-"))


def players(spark, rows):
    return spark.createDataFrame(rows, "player_id string, player string, pos string, squad string, age string, born string")


def test_player_versions(spark, lake):
    ann, ann_moved, bo = ("a", "Ann", "DF", "xx X", "20", None), ("a", "Ann", "FW", "xx X", "20", None), ("b", "Bo", None, "yy Y", "30", "1996")
    lists = [[ann, bo, ann], [ann_moved, ann_moved], [ann_moved, ("b", "Bo", "GK", "yy Y", "30", "1996"), bo], [ann, (None, *ann[1:])]]
    for number, rows in enumerate(lists, 1):
        H.deliver(lake, players(spark, rows), number, RunStamp.now())
    expected = [("a", "DF", 1, 2), ("a", "DF", 4, None), ("a", "FW", 2, 4), ("b", "GK", 3, 4), ("b", None, 1, 2)]

    def versions():
        return sorted(((r.player_id, r.player_position, r.valid_from, r.valid_to) for r in lake.read("silver", H.TABLE).collect()), key=repr)

    assert versions() == sorted(expected, key=repr)
    H.deliver(lake, players(spark, lists[-1]), 4, RunStamp.now())
    assert versions() == sorted(expected, key=repr)


def fixtures(spark, rows):
    from strata.operators.relational import conform
    from strata.plans.tournament.feeds import FIXTURES
    names = [source for source, _ in FIXTURES]
    return conform(spark.createDataFrame([tuple(dict(zip(("home", "score", "away"), row)).get(c) for c in names) for row in rows],
                                         ", ".join(f"{c} string" for c in names)), FIXTURES)


def rows(df):
    return sorted(map(repr, df.drop(C.STAMP).collect()))


def test_corrections_equal_a_full_load(spark, lake, monkeypatch):
    first = [("Aa aa", "1–0", "bb Bb"), ("Aa aa", "1–0", "bb Bb"), ("Cc cc", "2–2", "dd Dd"), ("Ee ee", "0–1", "ff Ff"), ("Gg gg", None, "hh Hh")]
    second = [("Aa aa", "1–0", "bb Bb"), ("Cc cc", "2–2", "dd Dd"), ("Gg gg", "3–0", "hh Hh"), ("Ee ee", "0–1", "aa Aa")]
    one, broken, two = (RunStamp.at(dt.datetime(2026, 1, day)) for day in (1, 2, 3))
    assert C.deliver(lake, fixtures(spark, first), one) is None

    write = Lake.write

    def stopped(self, df, layer, name, run, **options):
        if name == "tournament_summary":
            raise RuntimeError("stopped")
        return write(self, df, layer, name, run, **options)

    monkeypatch.setattr(Lake, "write", stopped)  # the second load ends before its last table
    with pytest.raises(RuntimeError, match="stopped"):
        C.deliver(lake, fixtures(spark, second), broken)
    monkeypatch.setattr(Lake, "write", write)
    assert C.deliver(lake, fixtures(spark, second), two).tag == one.tag

    matches = M.played_matches(fixtures(spark, second))
    for name, df in [("match_details", M.match_details(matches)), ("team_performance", M.standings(M.team_results(matches))),
                     ("tournament_summary", M.tournament_summary(matches))]:
        stored = lake.read("gold", name, two)
        assert stored.drop(C.STAMP).columns == df.columns and rows(stored) == rows(df), name

    old, new = (lake.read("gold", "team_performance", run) for run in (one, two))
    changed = {r.team_name: (r.matches_before, r.matches_after, r.points_before, r.points_after) for r in C.changed_teams(old, new).collect()}
    assert changed == {"Bb": (2, 1, 0, 0), "Ff": (1, None, 3, None), "Gg": (None, 1, None, 3), "Hh": (None, 1, None, 0)}
    # Team Aa won another match instead of a repeated one: its figures, and its row, are as they were.
    assert {r.team_name for r in new.collect() if r[C.STAMP] == one.ts} == {"Aa", "Cc", "Dd", "Ee"}
    again = RunStamp.now()
    C.deliver(lake, fixtures(spark, second), again)
    assert C.changed_teams(new, lake.read("gold", "team_performance", again)).count() == 0
