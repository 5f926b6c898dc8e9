"""Group tables and key columns, against plain Python. All matches and rows are made up for the tests."""

import random
from itertools import chain, combinations

from strata.operators.keys import minimal_keys
from strata.plans.tournament import groups as G
from strata.plans.tournament import matches as M


def record(team, matches):
    """Points, goal difference and goals of a team."""
    own = [(a, b) if home == team else (b, a) for home, a, b, away in matches if team in (home, away)]
    return (sum(3 * (a > b) + (a == b) for a, b in own), sum(a - b for a, b in own), sum(a for a, _ in own))


def ranked(teams, matches, everything):
    """Teams in order, as lists of those that share a position."""
    among = [m for m in matches if m[0] in teams and m[3] in teams]
    parts = {}
    for team in teams:
        parts.setdefault(record(team, among), []).append(team)
    if len(parts) == 1:
        parts = {}
        for team in teams:
            parts.setdefault(record(team, everything)[1:], []).append(team)
        return [parts[k] for k in sorted(parts, reverse=True)]
    return list(chain.from_iterable(ranked(parts[k], among, everything) for k in sorted(parts, reverse=True)))


def expected(matches):
    groups = []
    for team in sorted({t for m in matches for t in (m[0], m[3])}):
        if not any(team in g for g in groups):
            found, ahead = {team}, [team]
            while ahead:
                one = ahead.pop()
                for home, _, _, away in matches:
                    for other in {home, away} - found if one in (home, away) else ():
                        found.add(other)
                        ahead.append(other)
            groups.append(found)
    table = {}
    for number, group in enumerate(groups, 1):
        place, points = 1, {}
        for team in group:
            points.setdefault(record(team, matches)[0], []).append(team)
        for level in sorted(points, reverse=True):
            for shared in ranked(points[level], matches, matches):
                table.update({team: (number, place, *record(team, matches)) for team in shared})
                place += len(shared)
    return table


def test_group_tables(spark):
    source = random.Random(8)
    matches = []
    for group in ("abcd", "efgh", "ijkl", "mn", "opqrs"):
        matches += [(a, source.randrange(3), source.randrange(3), b) for a, b in combinations(group, 2)]
    matches += [(a, 1, 0, b) for a, b in zip("tuv", "uvt")] + [("w", 0, 0, "x"), ("w", 0, 0, "x")]
    matches += [(f"y{k:02}", 1, 1, f"y{k + 1:02}") for k in range(20)]  # a long chain is one group
    rows = [("Group stage", f"{a} xx", f"{x}–{y}", f"xx {b}") for a, x, y, b in matches]
    played = M.played_matches(spark.createDataFrame(rows, "tournament_round string, home_team string, final_score string, away_team string").selectExpr(
        "*", *[f"string(null) AS {c}" for c in ("tournament_week", "match_day", "match_date", "match_time", "attendance", "venue", "referee", "match_notes")]))
    found = {r.team_name: (r.group_number, r.position, r.points, r.goal_difference, r.goals_for)
             for r in G.group_tables(M.team_results(played)).collect()}
    assert found == expected(matches)


def test_minimal_keys(spark):
    source = random.Random(5)
    rows = [tuple(source.choice(["x", "y", "z", None]) for _ in range(5)) for _ in range(120)]
    table = spark.createDataFrame(rows + rows[:9], "a string, b string, c string, d string, e string")

    def is_key(own):
        return len({tuple(r[i] for i in own) for r in rows}) == len(set(rows))

    keys = [set(own) for size in range(6) for own in combinations(range(5), size) if is_key(own)]
    smallest = sorted(["abcde"[i] for i in sorted(k)] for k in keys if not any(other < k for other in keys))
    assert sorted(minimal_keys(table)) == smallest
    wide = spark.range(500).selectExpr("string(id) AS id", "string(id % 20) AS a", "string(id div 20) AS b", "string(id % 7) AS c")
    assert sorted(minimal_keys(wide)) == [["a", "b"], ["id"]]
    assert minimal_keys(table.limit(0)) == minimal_keys(table.limit(1)) == [[]]


def test_keys_are_the_same_when_many_tasks_compare_few_rows(spark, monkeypatch):
    from strata.operators import keys

    table = spark.range(3000).selectExpr("string(id % 60) AS a", "string(id div 60) AS b", "string(id % 7) AS c", "nullif(id % 50, 3) AS d",
                                         "id div 50 AS e", "if(id = 7, 2999, id) AS f")
    rows = [tuple(r) for r in table.collect()]
    sets = [set(own) for size in range(7) for own in combinations(range(6), size) if len({tuple(r[i] for i in own) for r in rows}) == len(rows)]
    smallest = sorted(["abcdef"[i] for i in sorted(k)] for k in sets if not any(other < k for other in sets))
    monkeypatch.setattr(keys, "FIRST_ROWS", 5)
    monkeypatch.setattr(keys, "ROWS_TOGETHER", 100)
    assert sorted(minimal_keys(table)) == smallest


def test_candidates_with_a_column_in_common_need_rows_dealt_once():
    from strata.operators.keys import together

    sets = {frozenset(s) for s in ([0, 1], [0, 2, 3], [0, 4], [4, 5], [2, 5])}
    groups = together(sets, {0: 0.001, 1: 0.5, 2: 0.1, 3: 0.5, 4: 0.3, 5: 0.002})
    assert sorted(map(len, groups)) == [2, 3] and set().union(*groups) == sets
    assert all(frozenset.intersection(*group) for group in groups)
