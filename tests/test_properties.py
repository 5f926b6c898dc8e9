"""Parsers checked against plain-Python versions of the same rules on generated text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.functions import parse_decimal_text, parse_int_text, score_goals, team_code, team_name

WS = "[ \t\n\x0b\f\r]"  # white space as Spark's regular expressions read \s
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def label_parts(label):
    if label is None:
        return None, None
    t = label.strip(" ")
    m = re.fullmatch(f"([a-z]{{2,3}}){WS}+(.*)", t, re.S)
    if m:
        return m.group(2).strip(" "), m.group(1)
    m = re.fullmatch(f"(.*?){WS}+([a-z]{{2,3}})", t, re.S)
    if m:
        return m.group(1).strip(" "), m.group(2)
    return t, ""


def as_int(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if INT_MIN <= v <= INT_MAX else None


def as_double(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", t) else None


def goals(score):
    if score is None:
        return None, None
    parts = re.split("[–-]", re.sub(r"\([^)]*\)", "", score).strip(" "))
    if len(parts) == 2:
        h, a = as_int(parts[0]), as_int(parts[1])
        if h is not None and a is not None and re.fullmatch(r"[+-]?[0-9]+", parts[0].strip(" ")) \
                and re.fullmatch(r"[+-]?[0-9]+", parts[1].strip(" ")):
            return h, a
    return None, None


label_text = st.text(alphabet="abcdeXYZ é'–\t", max_size=14) | st.sampled_from(
    ["Valdoria vd", "vd Valdoria", " rd IR Dostania ", "Ile d'Ambre ile", "ab", "ab cd ef"])
score_text = st.text(alphabet="0123456789 –-()+w/:?", max_size=14) | st.sampled_from(
    ["(4) 1–1 (3)", " 2-0", "w/o", "3:1", "99999999999–1", "1--2"])
number_text = st.text(alphabet="0123456789 .,+-e", max_size=12) | st.sampled_from(
    ["2147483647", "2147483648", "-2147483648", " 12 ", "1,080", "2.6", ".5", "5."])

FAST = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@FAST
@given(st.lists(st.none() | label_text, min_size=1, max_size=120))
def test_team_labels_match_plain_rule(spark, labels):
    df = spark.createDataFrame([(v,) for v in labels], "v string")
    got = [(r.n, r.c) for r in df.select(team_name("v").alias("n"), team_code("v").alias("c")).collect()]
    assert got == [label_parts(v) for v in labels]


@FAST
@given(st.lists(st.none() | score_text, min_size=1, max_size=120))
def test_scores_match_plain_rule(spark, scores):
    df = spark.createDataFrame([(v,) for v in scores], "v string")
    home, away = score_goals("v")
    got = [(r.h, r.a) for r in df.select(home.alias("h"), away.alias("a")).collect()]
    assert got == [goals(v) for v in scores]


@FAST
@given(st.lists(st.none() | number_text, min_size=1, max_size=120))
def test_numbers_match_plain_rule(spark, texts):
    df = spark.createDataFrame([(v,) for v in texts], "v string")
    got = [(r.i, r.d) for r in df.select(parse_int_text("v").alias("i"), parse_decimal_text("v").alias("d")).collect()]
    assert got == [(as_int(v), as_double(v)) for v in texts]


def ymd(text):
    import datetime as dt

    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return None
    y, m, d = (int(x) for x in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def either_format(text):
    import datetime as dt

    if text is None:
        return None
    for pattern, sep in ((r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "-"), (r"[0-9]{4}/[0-9]{2}/[0-9]{2}", "/")):
        if re.fullmatch(pattern, text):
            y, m, d = (int(x) for x in text.split(sep))
            try:
                return dt.date(y, m, d)
            except ValueError:
                return None
    return None


date_text = st.builds(
    lambda y, m, d, sep, pad: f"{y:04d}{sep}{m:02d}{sep}{d:02d}" if pad else f"{y:04d}{sep}{m}{sep}{d}",
    st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["-", "/", "."]), st.booleans(),
) | st.text(alphabet="0123456789-/ ", max_size=11)


@FAST
@given(st.lists(st.none() | date_text, min_size=1, max_size=120))
def test_dates_match_plain_rule(spark, texts):
    from strata.functions import parse_date_formats, parse_ymd

    df = spark.createDataFrame([(v,) for v in texts], "v string")
    got = [(r.a, r.b) for r in df.select(parse_ymd("v").alias("a"), parse_date_formats("v").alias("b")).collect()]
    assert got == [(ymd(v), either_format(v)) for v in texts]
