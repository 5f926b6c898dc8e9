"""The six tournament feeds: their raw headers and their silver column names.

Feed tables keep the export's fields as text under short snake_case names. Each
entry below pairs that name with the header of the exported sheet (used when a feed
arrives as CSV) and with the readable silver name. The maps are data, passed to
``strata.operators.relational.conform``.
"""

from __future__ import annotations

from strata.sources.csv import read_csv, rename_by_position

FEEDS = (
    "fixture_feed",
    "player_standard_feed",
    "player_shooting_feed",
    "player_playing_time_feed",
    "player_misc_feed",
    "goalkeeping_feed",
)

# Raw header of each feed column, in the export's column order. Sheets repeat some
# headers: the standard sheet has 'Gls', 'Ast', 'G+A' and 'G-PK' twice (totals, then
# per-90 rates) and the goalkeeping sheet 'Save%' twice (shots, then penalties).
_COMMON_HEAD = [("player", "Player"), ("pos", "Pos"), ("squad", "Squad"), ("age", "Age"), ("born", "Born")]
RAW_HEADERS = {
    "fixture_feed": [
        ("round", "Round"), ("wk", "Wk"), ("day", "Day"), ("date", "Date"), ("time", "Time"),
        ("home", "Home"), ("score", "Score"), ("away", "Away"), ("attendance", "Attendance"),
        ("venue", "Venue"), ("referee", "Referee"), ("match_report", "MatchReport"), ("notes", "Notes"),
    ],
    "player_standard_feed": [
        ("rk", "Rk"), ("player", "Player"), ("pos", "Pos"), ("squad", "Squad"), ("age", "Age"), ("club", "Club"),
        ("born", "Born"), ("mp", "MP"), ("starts", "Starts"), ("min", "Min"), ("n90s", "90s"), ("gls", "Gls"),
        ("ast", "Ast"), ("g_a", "G+A"), ("g_pk", "G-PK"), ("pk", "PK"), ("pkatt", "PKatt"), ("crdy", "CrdY"),
        ("crdr", "CrdR"), ("gls_90", "Gls"), ("ast_90", "Ast"), ("g_a_90", "G+A"), ("g_pk_90", "G-PK"),
        ("g_a_pk_90", "G+A-PK"), ("matches", "Matches"), ("player_id", "-9999"),
    ],
    "player_shooting_feed": _COMMON_HEAD + [
        ("n90s", "90s"), ("gls", "Gls"), ("sh", "Sh"), ("sot", "SoT"), ("sot_pct", "SoT%"), ("sh_90", "Sh/90"),
        ("sot_90", "SoT/90"), ("g_sh", "G/Sh"), ("g_sot", "G/SoT"), ("pk", "PK"), ("pkatt", "PKatt"),
        ("matches", "Matches"), ("player_id", "-9999"),
    ],
    "player_playing_time_feed": _COMMON_HEAD + [
        ("mp", "MP"), ("min", "Min"), ("mn_mp", "Mn/MP"), ("min_pct", "Min%"), ("n90s", "90s"),
        ("starts", "Starts"), ("mn_start", "Mn/Start"), ("compl", "Compl"), ("subs", "Subs"), ("mn_sub", "Mn/Sub"),
        ("unsub", "unSub"), ("ppm", "PPM"), ("ong", "onG"), ("onga", "onGA"), ("plus_minus", "+/-"),
        ("plus_minus_90", "+/-90"), ("on_off", "On-Off"), ("matches", "Matches"), ("player_id", "-9999"),
    ],
    "player_misc_feed": _COMMON_HEAD + [
        ("n90s", "90s"), ("crdy", "CrdY"), ("crdr", "CrdR"), ("crd2y", "2CrdY"), ("fls", "Fls"), ("fld", "Fld"),
        ("off", "Off"), ("crs", "Crs"), ("intercepts", "Int"), ("tklw", "TklW"), ("pkwon", "PKwon"),
        ("pkcon", "PKcon"), ("og", "OG"), ("matches", "Matches"), ("player_id", "-9999"),
    ],
    "goalkeeping_feed": [
        ("rk", "Rk"), ("player", "Player"), ("pos", "Pos"), ("squad", "Squad"), ("age", "Age"),
        ("club", "Club"), ("born", "Born"), ("mp", "MP"), ("starts", "Starts"), ("min", "Min"),
        ("n90s", "90s"), ("ga", "GA"), ("ga90", "GA90"), ("sota", "SoTA"), ("saves", "Saves"),
        ("save_pct", "Save%"), ("w", "W"), ("d", "D"), ("l", "L"), ("cs", "CS"), ("cs_pct", "CS%"),
        ("pkatt", "PKatt"), ("pka", "PKA"), ("pksv", "PKsv"), ("pkm", "PKm"), ("pk_save_pct", "Save%"),
        ("matches", "Matches"), ("player_id", "-9999"),
    ],
}


def feed_columns(feed: str) -> list[str]:
    """The feed's column names, in export order."""
    return [name for name, _ in RAW_HEADERS[feed]]


def raw_header(feed: str) -> list[str]:
    """The feed's exported header line, repeated names included."""
    return [header for _, header in RAW_HEADERS[feed]]


# Silver column maps: feed column -> readable silver column, in silver order.
STANDARD = [
    ("rk", "ranking"), ("player", "player_name"), ("pos", "player_position"), ("squad", "national_team"),
    ("age", "player_age"), ("born", "birth_year"), ("club", "player_club"), ("mp", "matches_played"),
    ("starts", "matches_started"), ("min", "minutes_played"), ("n90s", "equivalent_90_min_matches"),
    ("gls", "goals"), ("ast", "assists"), ("g_a", "goals_assists"), ("g_pk", "goals_without_penalty"),
    ("pk", "penalty_goals"), ("pkatt", "penalty_attempts"), ("crdy", "yellow_cards"), ("crdr", "red_cards"),
    ("gls_90", "goals_per_90"), ("ast_90", "assists_per_90"), ("g_a_90", "goals_assists_per_90"),
    ("g_pk_90", "goals_without_penalty_per_90"), ("g_a_pk_90", "goals_assists_without_penalty_per_90"),
    ("matches", "match_link"), ("player_id", "player_id"),
]

SHOOTING = [
    ("player", "player_name"), ("pos", "player_position"), ("squad", "national_team"), ("age", "player_age"),
    ("born", "birth_year"), ("player_id", "player_id"), ("n90s", "equivalent_90_min_matches"), ("gls", "goals"),
    ("pk", "penalty_goals"), ("pkatt", "penalty_attempts"), ("sh", "total_shots"), ("sot", "shots_on_target"),
    ("sot_pct", "shots_on_target_percentage"), ("sh_90", "shots_per_90"), ("sot_90", "shots_on_target_per_90"),
    ("g_sh", "goals_per_shot"), ("g_sot", "goals_per_shot_on_target"), ("matches", "match_reference"),
]

PLAYING_TIME = [
    ("player", "player_name"), ("pos", "player_position"), ("squad", "national_team"), ("age", "player_age"),
    ("born", "birth_year"), ("player_id", "player_id"), ("mp", "matches_played"), ("min", "minutes_played"),
    ("n90s", "equivalent_90_min_matches"), ("starts", "matches_started"), ("mn_mp", "average_minutes_per_match"),
    ("min_pct", "team_minutes_percentage"), ("mn_start", "average_minutes_per_start"),
    ("compl", "complete_matches"), ("subs", "substitute_appearances"), ("mn_sub", "average_minutes_as_substitute"),
    ("unsub", "unused_substitute_matches"), ("ppm", "points_per_match"), ("ong", "goals_for_while_on_field"),
    ("onga", "goals_against_while_on_field"), ("plus_minus", "goal_difference"),
    ("plus_minus_90", "goal_difference_per_90"), ("on_off", "on_off_goal_difference"),
    ("matches", "match_reference"),
]

MISC = [
    ("player", "player_name"), ("pos", "player_position"), ("squad", "national_team"), ("age", "player_age"),
    ("born", "birth_year"), ("player_id", "player_id"), ("n90s", "equivalent_90_min_matches"),
    ("crdy", "yellow_cards"), ("crdr", "red_cards"), ("crd2y", "second_yellow_red_cards"),
    ("fls", "fouls_committed"), ("fld", "fouls_received"), ("off", "offsides"), ("crs", "crosses"),
    ("intercepts", "interceptions"), ("tklw", "tackles_won"), ("pkwon", "penalties_won"),
    ("pkcon", "penalties_conceded"), ("og", "own_goals"), ("matches", "match_reference"),
]

GOALKEEPING = [
    ("player", "player_name"), ("pos", "player_position"), ("squad", "national_team"), ("age", "player_age"),
    ("club", "player_club"), ("born", "birth_year"), ("player_id", "player_id"), ("mp", "matches_played"),
    ("starts", "matches_started"), ("min", "minutes_played"), ("n90s", "equivalent_90_min_matches"),
    ("ga", "goals_against"), ("ga90", "goals_against_per_90"), ("sota", "shots_on_target_against"),
    ("saves", "saves"), ("save_pct", "save_percentage"), ("w", "wins"), ("d", "draws"), ("l", "losses"),
    ("cs", "clean_sheets"), ("cs_pct", "clean_sheet_percentage"), ("pkatt", "penalty_attempts_against"),
    ("pka", "penalty_goals_against"), ("pksv", "penalty_saves"), ("pkm", "penalty_misses_against"),
    ("pk_save_pct", "penalty_save_percentage"), ("matches", "match_reference"),
]

FIXTURES = [
    ("round", "tournament_round"), ("wk", "tournament_week"), ("day", "match_day"), ("date", "match_date"),
    ("time", "match_time"), ("home", "home_team"), ("away", "away_team"), ("score", "final_score"),
    ("attendance", "attendance"), ("venue", "venue"), ("referee", "referee"),
    ("match_report", "match_report_link"), ("notes", "match_notes"),
]

# Silver table built from each feed.
SILVER_OF_FEED = {
    "player_standard_feed": ("player_standard", STANDARD),
    "player_shooting_feed": ("player_shooting", SHOOTING),
    "player_playing_time_feed": ("player_playing_time", PLAYING_TIME),
    "player_misc_feed": ("player_miscellaneous", MISC),
    "goalkeeping_feed": ("player_goalkeeping", GOALKEEPING),
    "fixture_feed": ("match_fixtures", FIXTURES),
}

# Player dimension: feed column -> dimension column.
DIM_PLAYER = [
    ("player_id", "player_id"), ("player", "player_name"), ("pos", "player_position"),
    ("squad", "national_team"), ("club", "player_club"), ("age", "player_age"), ("born", "birth_year"),
]


def read_feed_csv(spark, path: str, feed: str):
    """Read a raw feed exported as headered CSV: every column text, under the feed's column names.

    Spark tells repeated header names apart by appending the column's position
    ('Save%15', 'Save%25'); the header is checked against the export's, position by
    position, and the columns are then renamed in order. Free-text fields may hold
    quoted line breaks, so records may span lines.
    """
    df = read_csv(spark, path, multiline=True)
    expected = raw_header(feed)
    if len(df.columns) != len(expected):
        raise ValueError(f"{feed}: expected {len(expected)} columns, found {len(df.columns)}")
    for i, (found, wanted) in enumerate(zip(df.columns, expected)):
        if found not in (wanted, f"{wanted}{i}"):
            raise ValueError(f"{feed}: column {i} is {found!r}, expected {wanted!r}")
    return rename_by_position(df, feed_columns(feed))
