"""Players: the wide player fact, its typed form, four leaderboards and the goalkeeper ranking.

The fact is the standard feed left-joined to the shooting, playing-time and
miscellaneous feeds on the player id. The three joins share one key, so after the
first shuffle the fact stays partitioned by player id and the next two joins only
shuffle their (smaller) satellite side; Spark broadcasts a satellite instead when its
measured size allows. Leaderboards are projections and a sort of the typed fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.relational import cast_columns, conform, widen
from strata.plans.tournament.feeds import GOALKEEPING, MISC, PLAYING_TIME, SHOOTING, STANDARD

SHOOTING_MEASURES = [
    "total_shots", "shots_on_target", "shots_on_target_percentage", "shots_per_90",
    "shots_on_target_per_90", "goals_per_shot", "goals_per_shot_on_target",
]
PLAYING_TIME_MEASURES = [
    "average_minutes_per_match", "team_minutes_percentage", "average_minutes_per_start", "complete_matches",
    "substitute_appearances", "average_minutes_as_substitute", "unused_substitute_matches", "points_per_match",
    "goals_for_while_on_field", "goals_against_while_on_field", "goal_difference", "goal_difference_per_90",
    "on_off_goal_difference",
]
MISC_MEASURES = [
    "second_yellow_red_cards", "fouls_committed", "fouls_received", "offsides", "crosses", "interceptions",
    "tackles_won", "penalties_won", "penalties_conceded", "own_goals",
]
STANDARD_COLUMNS = ["player_id"] + [dst for _, dst in STANDARD if dst != "player_id"]
FACT_COLUMNS = STANDARD_COLUMNS + SHOOTING_MEASURES + PLAYING_TIME_MEASURES + MISC_MEASURES

# Player fact columns typed as integers and as doubles; all others stay text.
PLAYER_INT = [
    "goals", "assists", "goals_assists", "goals_without_penalty", "penalty_goals", "penalty_attempts",
    "yellow_cards", "red_cards", "total_shots", "shots_on_target", "minutes_played", "matches_played",
    "matches_started", "second_yellow_red_cards", "fouls_committed", "fouls_received", "offsides", "crosses",
    "interceptions", "tackles_won", "penalties_won", "penalties_conceded", "own_goals",
]
PLAYER_DOUBLE = [
    "goals_per_90", "assists_per_90", "goals_assists_per_90", "shots_on_target_percentage", "shots_per_90",
    "shots_on_target_per_90", "goals_per_shot", "goals_per_shot_on_target", "equivalent_90_min_matches",
]
PLAYER_TYPES = {**{c: "int" for c in PLAYER_INT}, **{c: "double" for c in PLAYER_DOUBLE}}

# Goalkeeping columns typed as integers and as doubles.
KEEPER_INT = [
    "matches_played", "matches_started", "minutes_played", "goals_against", "shots_on_target_against", "saves",
    "wins", "draws", "losses", "clean_sheets", "penalty_attempts_against", "penalty_goals_against",
    "penalty_saves", "penalty_misses_against",
]
KEEPER_DOUBLE = [
    "equivalent_90_min_matches", "goals_against_per_90", "save_percentage", "clean_sheet_percentage",
    "penalty_save_percentage",
]
KEEPER_TYPES = {**{c: "int" for c in KEEPER_INT}, **{c: "double" for c in KEEPER_DOUBLE}}
TYPED_KEEPER_COLUMNS = (
    ["player_id", "player_name", "player_position", "national_team", "player_age", "player_club", "birth_year"]
    + KEEPER_INT + KEEPER_DOUBLE + ["match_reference"]
)

PLAYER = ["player_id", "player_name", "player_position", "national_team", "player_club"]
TOP_SCORERS = PLAYER + [
    "goals", "assists", "goals_assists", "penalty_goals", "total_shots", "shots_on_target",
    "shots_on_target_percentage", "goals_per_90", "goals_per_shot", "minutes_played",
]
TOP_ASSISTS = PLAYER + ["assists", "goals", "goals_assists", "assists_per_90", "minutes_played"]
OFFENSIVE = PLAYER + [
    "goals", "assists", "goals_assists", "total_shots", "shots_on_target", "shots_on_target_percentage",
    "goals_per_90", "assists_per_90", "goals_assists_per_90", "minutes_played",
]
DEFENSIVE = PLAYER + [
    "yellow_cards", "red_cards", "second_yellow_red_cards", "fouls_committed", "fouls_received",
    "interceptions", "tackles_won", "own_goals", "minutes_played",
]
KEEPER_RANKING = [
    "player_id", "player_name", "national_team", "player_club", "matches_played", "minutes_played",
    "goals_against", "goals_against_per_90", "shots_on_target_against", "saves", "save_percentage",
    "clean_sheets", "clean_sheet_percentage", "penalty_saves", "penalty_save_percentage",
]

TOP_SCORERS_ORDER = [("goals", "desc_nulls_last"), ("assists", "desc_nulls_last"),
                     ("goals_per_90", "desc_nulls_last"), ("player_id", "asc_nulls_last")]
TOP_ASSISTS_ORDER = [("assists", "desc_nulls_last"), ("assists_per_90", "desc_nulls_last"),
                     ("player_id", "asc_nulls_last")]
OFFENSIVE_ORDER = [("offensive_score", "desc_nulls_last"), ("player_id", "asc_nulls_last")]
DEFENSIVE_ORDER = [("defensive_actions", "desc_nulls_last"), ("discipline_risk_score", "asc_nulls_last"),
                   ("player_id", "asc_nulls_last")]
KEEPER_ORDER = [("goalkeeper_score", "desc_nulls_last"), ("save_percentage", "desc_nulls_last"),
                ("player_id", "asc_nulls_last")]


def player_fact(standard: DataFrame, shooting: DataFrame, playing_time: DataFrame, misc: DataFrame) -> DataFrame:
    """The wide player fact, all text: silver standard rows plus 30 satellite measures.

    Inputs are silver tables (readable names). A standard row whose id occurs k times
    in a satellite yields k rows; ids found only in a satellite are dropped.
    """
    base = standard.select(*STANDARD_COLUMNS)
    fact = widen(base, "player_id", [
        (shooting, SHOOTING_MEASURES),
        (playing_time, PLAYING_TIME_MEASURES),
        (misc, MISC_MEASURES),
    ])
    return fact.select(*FACT_COLUMNS)


def player_fact_from_feeds(standard_feed: DataFrame, shooting_feed: DataFrame,
                           playing_time_feed: DataFrame, misc_feed: DataFrame) -> DataFrame:
    """The player fact straight from the four raw feeds (renamed in the same projection)."""
    return player_fact(conform(standard_feed, STANDARD), conform(shooting_feed, SHOOTING),
                       conform(playing_time_feed, PLAYING_TIME), conform(misc_feed, MISC))


def typed_players(fact: DataFrame) -> DataFrame:
    """The player fact with 23 counts as int and 9 rates as double; text that does not fit is NULL."""
    return cast_columns(fact, PLAYER_TYPES)


def _int_total(expr) -> Column:
    # Sums are formed in 64 bits and narrowed to int; a total beyond the int range is NULL.
    return expr.try_cast("int")


def top_scorers(players: DataFrame) -> DataFrame:
    """Every player with known goals, zero included (served sorted by TOP_SCORERS_ORDER)."""
    return players.filter(F.col("goals").isNotNull()).select(*TOP_SCORERS)


def top_assists(players: DataFrame) -> DataFrame:
    """Every player with known assists (served sorted by TOP_ASSISTS_ORDER)."""
    return players.filter(F.col("assists").isNotNull()).select(*TOP_ASSISTS)


def _zero(name: str) -> Column:
    return F.coalesce(F.col(name).cast("long"), F.lit(0))


def offensive_ranking(players: DataFrame, goal: int = 4, assist: int = 3, on_target: int = 1) -> DataFrame:
    """All players with offensive_score = 4 x goals + 3 x assists + shots on target; NULL counts 0."""
    score = _zero("goals") * goal + _zero("assists") * assist + _zero("shots_on_target") * on_target
    return players.select(*OFFENSIVE, _int_total(score).alias("offensive_score"))


def defensive_discipline(players: DataFrame, yellow: int = 1, second_yellow: int = 2, red: int = 3,
                         foul: int = 1) -> DataFrame:
    """All players with defensive actions (interceptions + tackles won) and a discipline risk score."""
    actions = _zero("interceptions") + _zero("tackles_won")
    risk = (_zero("yellow_cards") * yellow + _zero("second_yellow_red_cards") * second_yellow
            + _zero("red_cards") * red + _zero("fouls_committed") * foul)
    return players.select(*DEFENSIVE, _int_total(actions).alias("defensive_actions"),
                          _int_total(risk).alias("discipline_risk_score"))


def typed_goalkeepers(keepers: DataFrame) -> DataFrame:
    """Silver goalkeeping rows with 14 counts as int and 5 rates as double."""
    return cast_columns(keepers, KEEPER_TYPES).select(*TYPED_KEEPER_COLUMNS)


def goalkeeper_ranking(keepers: DataFrame, save: int = 2, clean_sheet: int = 5, percentage_divisor: int = 10) -> DataFrame:
    """Every goalkeeper row with score = 2 x saves + 5 x clean sheets + save percentage / 10."""
    score = (F.coalesce(F.col("saves"), F.lit(0)).cast("double") * save
             + F.coalesce(F.col("clean_sheets"), F.lit(0)).cast("double") * clean_sheet
             + F.coalesce(F.col("save_percentage"), F.lit(0.0)) / percentage_divisor)
    return keepers.select(*KEEPER_RANKING, score.cast("double").alias("goalkeeper_score"))


def keepers_from_feed(goalkeeping_feed: DataFrame) -> DataFrame:
    """Typed goalkeepers straight from the raw feed."""
    return typed_goalkeepers(conform(goalkeeping_feed, GOALKEEPING))


# -- expected results as DuckDB SQL, used by the tests to check the jobs above -------
def _sql_int(x: str) -> str:
    return f"CASE WHEN regexp_matches(trim({x}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({x}) AS INTEGER) END"


def _sql_double(x: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({x}), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') "
            f"THEN TRY_CAST(trim({x}) AS DOUBLE) END")


def _sql_fact(types: dict[str, str]) -> str:
    def pick(alias: str, mapping, wanted):
        src = {dst: s for s, dst in mapping}
        out = []
        for c in wanted:
            raw = f"{alias}.{src[c]}"
            kind = types.get(c)
            out.append(f"{_sql_int(raw) if kind == 'int' else _sql_double(raw) if kind == 'double' else raw} AS {c}")
        return out

    cols = (pick("s", STANDARD, STANDARD_COLUMNS) + pick("sh", SHOOTING, SHOOTING_MEASURES)
            + pick("pt", PLAYING_TIME, PLAYING_TIME_MEASURES) + pick("m", MISC, MISC_MEASURES))
    return (f"SELECT {', '.join(cols)} FROM player_standard_feed s "
            "LEFT JOIN player_shooting_feed sh ON s.player_id = sh.player_id "
            "LEFT JOIN player_playing_time_feed pt ON s.player_id = pt.player_id "
            "LEFT JOIN player_misc_feed m ON s.player_id = m.player_id")


FACT_PLAYER_STATISTICS_SQL = _sql_fact({})
TYPED_PLAYERS_SQL = _sql_fact(PLAYER_TYPES)
TOP_SCORERS_SQL = f"SELECT {', '.join(TOP_SCORERS)} FROM ({TYPED_PLAYERS_SQL}) WHERE goals IS NOT NULL"
TOP_ASSISTS_SQL = f"SELECT {', '.join(TOP_ASSISTS)} FROM ({TYPED_PLAYERS_SQL}) WHERE assists IS NOT NULL"
PLAYER_OFFENSIVE_RANKING_SQL = (
    f"SELECT {', '.join(OFFENSIVE)}, CAST(4 * coalesce(goals, 0) + 3 * coalesce(assists, 0) "
    f"+ coalesce(shots_on_target, 0) AS INTEGER) AS offensive_score FROM ({TYPED_PLAYERS_SQL})"
)
PLAYER_DEFENSIVE_DISCIPLINE_SQL = (
    f"SELECT {', '.join(DEFENSIVE)}, CAST(coalesce(interceptions, 0) + coalesce(tackles_won, 0) AS INTEGER) "
    "AS defensive_actions, CAST(coalesce(yellow_cards, 0) + 2 * coalesce(second_yellow_red_cards, 0) "
    "+ 3 * coalesce(red_cards, 0) + coalesce(fouls_committed, 0) AS INTEGER) AS discipline_risk_score "
    f"FROM ({TYPED_PLAYERS_SQL})"
)


def _sql_keepers() -> str:
    src = {dst: s for s, dst in GOALKEEPING}
    cols = []
    for c in TYPED_KEEPER_COLUMNS:
        kind = KEEPER_TYPES.get(c)
        raw = src[c]
        cols.append(f"{_sql_int(raw) if kind == 'int' else _sql_double(raw) if kind == 'double' else raw} AS {c}")
    return f"SELECT {', '.join(cols)} FROM goalkeeping_feed"


TYPED_GOALKEEPERS_SQL = _sql_keepers()
GOALKEEPER_RANKING_SQL = (
    f"SELECT {', '.join(KEEPER_RANKING)}, CAST(2 * coalesce(saves, 0) + 5 * coalesce(clean_sheets, 0) "
    f"+ coalesce(save_percentage, 0) / 10 AS DOUBLE) AS goalkeeper_score FROM ({TYPED_GOALKEEPERS_SQL})"
)
