"""Parsing of raw feed text on small invented rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from strata.functions import (
    null_column_names, outcome, parse_date_formats, parse_decimal_text, parse_int_text, parse_ymd, score_goals,
    team_code, team_name, weighted_sum,
)


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_team_labels(spark):
    # Made-up team labels for the test.
    labels = ["Valdoria vd", "vd Valdoria", "  Costa Ventura cos ", "rd IR Dostania", "IR Dostania rd",
              "Saint–Vallis sai", "Ile d'Ambre ile", "Côte Marenne ct", "Nueva Ostrava", "vd", "abcd Name",
              "ab cd", None]
    rows = one_col(spark, labels).select("v", team_name("v").alias("n"), team_code("v").alias("c")).collect()
    got = {r.v: (r.n, r.c) for r in rows}
    assert got["Valdoria vd"] == ("Valdoria", "vd")
    assert got["vd Valdoria"] == ("Valdoria", "vd")
    assert got["  Costa Ventura cos "] == ("Costa Ventura", "cos")
    assert got["rd IR Dostania"] == ("IR Dostania", "rd")
    assert got["IR Dostania rd"] == ("IR Dostania", "rd")
    assert got["Saint–Vallis sai"] == ("Saint–Vallis", "sai")
    assert got["Ile d'Ambre ile"] == ("Ile d'Ambre", "ile")
    assert got["Côte Marenne ct"] == ("Côte Marenne", "ct")
    assert got["Nueva Ostrava"] == ("Nueva Ostrava", "")
    assert got["vd"] == ("vd", "")
    assert got["abcd Name"] == ("abcd Name", "")
    assert got["ab cd"] == ("cd", "ab")  # the prefix wins
    assert got[None] == (None, None)


def test_scores(spark):
    scores = {"1–1": (1, 1), "(4) 1–1 (3)": (1, 1), " 2-0": (2, 0), "w/o": (None, None), "3:1": (None, None),
              "1–": (None, None), "1--2": (None, None), "?–?": (None, None), " (3) 2–2 (4)": (2, 2),
              "10 – 0": (10, 0), "99999999999–1": (None, None)}
    home, away = score_goals("v")
    rows = one_col(spark, list(scores)).select("v", home.alias("h"), away.alias("a")).collect()
    for r in rows:
        expected = scores[r.v]
        assert (r.h, r.a) == expected, r.v  # a side beyond the int range voids both


def test_integer_and_decimal_text(spark):
    df = one_col(spark, ["12", " 7 ", "+3", "-4", "1,080", "2.6", "", None, "abc", "3000000000"])
    rows = df.select("v", parse_int_text("v").alias("i"), parse_decimal_text("v").alias("d")).collect()
    got = {r.v: (r.i, r.d) for r in rows}
    assert got["12"] == (12, 12.0)
    assert got[" 7 "] == (7, 7.0)
    assert got["+3"] == (3, 3.0)
    assert got["-4"] == (-4, -4.0)
    assert got["1,080"] == (None, None)
    assert got["2.6"] == (None, 2.6)
    assert got[""] == (None, None)
    assert got[None] == (None, None)
    assert got["abc"] == (None, None)
    assert got["3000000000"] == (None, 3e9)


def test_dates(spark):
    df = one_col(spark, ["2024-6-5", "2024-06-05", "2024-02-30", "2024/06/05", "31/01/2025", "", None,
                         "2024-006-05", "2024-1-5"])
    rows = df.select("v", parse_ymd("v").alias("ymd"), parse_date_formats("v").alias("any")).collect()
    got = {r.v: (r.ymd, r.any) for r in rows}
    assert got["2024-6-5"] == (dt.date(2024, 6, 5), None)
    assert got["2024-06-05"] == (dt.date(2024, 6, 5), dt.date(2024, 6, 5))
    assert got["2024-02-30"] == (None, None)
    assert got["2024/06/05"] == (None, dt.date(2024, 6, 5))
    assert got["31/01/2025"] == (None, None)
    assert got[""] == (None, None)
    assert got[None] == (None, None)
    assert got["2024-006-05"] == (None, None)
    assert got["2024-1-5"] == (dt.date(2024, 1, 5), None)


def test_outcome_weighted_sum_and_fault_names(spark):
    df = spark.createDataFrame([(3, 1, None), (1, 1, 2), (0, 2, 5)], "a int, b int, c int")
    rows = df.select(outcome("a", "b").alias("o"), weighted_sum({"a": 4, "c": 1}).alias("w"),
                     null_column_names(["a", "c"]).alias("n")).collect()
    assert [r.o for r in rows] == ["Win", "Draw", "Loss"]
    assert [r.w for r in rows] == [12, 6, 5]
    assert [r.n for r in rows] == ["c", "", ""]
    assert df.select(null_column_names(["a", "b"], {"b": F.col("b") > 1}).alias("n")).collect()[2].n == "b"


def test_strict_typing_fails_on_text_that_does_not_fit(spark):
    import pytest

    from strata.operators.relational import cast_columns

    df = spark.createDataFrame([(" 12 ", "2.5"), (None, None)], "a string, b string")
    assert [tuple(r) for r in cast_columns(df, {"a": "int", "b": "double"}, strict=True).collect()] == [
        (12, 2.5), (None, None)]
    bad = spark.createDataFrame([("1,080",)], "a string")
    assert cast_columns(bad, {"a": "int"}).first().a is None
    with pytest.raises(Exception, match="column a is not int: 1,080"):
        cast_columns(bad, {"a": "int"}, strict=True).collect()
