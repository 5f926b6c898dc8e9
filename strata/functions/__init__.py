"""Column expressions built only from Spark's own functions, so they stay inside whole-stage codegen."""

from strata.functions.columns import null_column_names, outcome, weighted_sum
from strata.functions.text import (
    parse_date_formats,
    parse_decimal_text,
    parse_int_text,
    parse_ymd,
    score_goals,
    team_code,
    team_name,
)

__all__ = [
    "null_column_names",
    "outcome",
    "parse_date_formats",
    "parse_decimal_text",
    "parse_int_text",
    "parse_ymd",
    "score_goals",
    "team_code",
    "team_name",
    "weighted_sum",
]
