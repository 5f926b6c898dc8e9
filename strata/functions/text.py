"""Parsing of raw feed text: integers, decimals, dates, scores and team labels.

Raw feeds keep every field as text. These expressions turn that text into typed
values and give NULL, never an error, when the text does not fit. Each function takes
a column name and returns a Column built from one Spark SQL expression; the ``*_sql``
forms return the expression text, for use inside larger ``selectExpr`` projections.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base-10 integer with an optional sign, after outer spaces are removed.
INT_TEXT = r"^[+-]?[0-9]+$"
# Decimal number with an optional sign and fraction, after outer spaces are removed.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# Year-month-day with one- or two-digit month and day.
YMD_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# Accepted load-log date formats: zero-padded, dash or slash separated.
DASH_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
SLASH_DATE = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"
# A team label is a name plus a 2-3 letter lower-case code, code first (away side)
# or code last (home side).
CODE_FIRST = r"(?s)^([a-z]{2,3})\s+(.*)$"
CODE_LAST = r"(?s)^(.*?)\s+([a-z]{2,3})$"
# Shoot-out tallies are written in brackets around the score: "(4) 1–1 (3)".
BRACKETED = r"\([^)]*\)"
# Home and away goals are separated by an en dash (U+2013) or a hyphen.
SCORE_SEPARATOR = "[–-]"


def ident(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def lit(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_int_sql(name: str) -> str:
    t = f"trim({ident(name)})"
    return f"CASE WHEN {t} RLIKE {lit(INT_TEXT)} THEN try_cast({t} AS INT) END"


def parse_decimal_sql(name: str) -> str:
    t = f"trim({ident(name)})"
    return f"CASE WHEN {t} RLIKE {lit(DECIMAL_TEXT)} THEN try_cast({t} AS DOUBLE) END"


def parse_ymd_sql(name: str) -> str:
    c = ident(name)
    return f"CASE WHEN {c} RLIKE {lit(YMD_TEXT)} THEN try_to_date({c}, 'yyyy-M-d') END"


def parse_date_formats_sql(name: str) -> str:
    c = ident(name)
    return (f"coalesce(CASE WHEN {c} RLIKE {lit(DASH_DATE)} THEN try_to_date({c}, 'yyyy-MM-dd') END, "
            f"CASE WHEN {c} RLIKE {lit(SLASH_DATE)} THEN try_to_date({c}, 'yyyy/MM/dd') END)")


def score_goals_sql(name: str) -> tuple[str, str]:
    parts = f"split(trim(regexp_replace({ident(name)}, {lit(BRACKETED)}, '')), {lit(SCORE_SEPARATOR)})"
    home, away = f"trim(get({parts}, 0))", f"trim(get({parts}, 1))"
    home_int, away_int = f"try_cast({home} AS INT)", f"try_cast({away} AS INT)"
    ok = (f"size({parts}) = 2 AND {home} RLIKE {lit(INT_TEXT)} AND {away} RLIKE {lit(INT_TEXT)} "
          f"AND {home_int} IS NOT NULL AND {away_int} IS NOT NULL")
    return f"CASE WHEN {ok} THEN {home_int} END", f"CASE WHEN {ok} THEN {away_int} END"


def team_code_sql(name: str) -> str:
    t = f"trim({ident(name)})"
    return (f"CASE WHEN {t} IS NULL THEN NULL "
            f"WHEN {t} RLIKE {lit(CODE_FIRST)} THEN regexp_extract({t}, {lit(CODE_FIRST)}, 1) "
            f"WHEN {t} RLIKE {lit(CODE_LAST)} THEN regexp_extract({t}, {lit(CODE_LAST)}, 2) ELSE '' END")


def team_name_sql(name: str) -> str:
    t = f"trim({ident(name)})"
    return (f"CASE WHEN {t} RLIKE {lit(CODE_FIRST)} THEN trim(regexp_extract({t}, {lit(CODE_FIRST)}, 2)) "
            f"WHEN {t} RLIKE {lit(CODE_LAST)} THEN trim(regexp_extract({t}, {lit(CODE_LAST)}, 1)) ELSE {t} END")


def parse_int_text(name: str) -> Column:
    """Integer text (optional sign, outer spaces ignored) as int; anything else NULL.

    '1,080' and '2.6' are not integers; values outside the int range give NULL.
    """
    return F.expr(parse_int_sql(name))


def parse_decimal_text(name: str) -> Column:
    """Decimal text (optional sign, outer spaces ignored) as double; anything else NULL."""
    return F.expr(parse_decimal_sql(name))


def parse_ymd(name: str) -> Column:
    """Year-month-day text with one- or two-digit month and day as a date; NULL otherwise.

    Impossible dates such as 2024-02-30 give NULL.
    """
    return F.expr(parse_ymd_sql(name))


def parse_date_formats(name: str) -> Column:
    """A real calendar date written as zero-padded yyyy-MM-dd, else yyyy/MM/dd; NULL otherwise."""
    return F.expr(parse_date_formats_sql(name))


def score_goals(name: str) -> tuple[Column, Column]:
    """Home and away goals of a score text, as two int columns.

    Bracketed shoot-out tallies are deleted, the rest is trimmed and split at an en
    dash or hyphen. Exactly two integer parts, both within the int range, give the goals;
    otherwise both are NULL, so 'w/o', '3:1' and '?–?' give NULL.
    """
    home, away = score_goals_sql(name)
    return F.expr(home), F.expr(away)


def team_code(name: str) -> Column:
    """The 2-3 lower-case letter team code of a label; '' when there is none, NULL for NULL.

    The label is trimmed; a code in front (followed by white space) wins over one at
    the end (preceded by white space). Matching is case-sensitive, so an upper-case
    short word such as 'IR' belongs to the name.
    """
    return F.expr(team_code_sql(name))


def team_name(name: str) -> Column:
    """The label without its team code, trimmed; the whole trimmed label when there is no code."""
    return F.expr(team_name_sql(name))
