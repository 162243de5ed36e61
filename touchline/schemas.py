"""Declared schemas of the crawler feeds and of the typed tables, plus football constants.

The feed tables are what a crawler leaves behind after fetching the provider's JSON files: one row per
array element (or per match / team entry), tagged with the file path and the fetch time. Every reader
in this package applies these schemas explicitly, so nothing is inferred at read time.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------------------------------------
# Feed tables (input)
# ---------------------------------------------------------------------------------------------

_ID_NAME = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])

COMPETITION_CATALOG = T.StructType([
    T.StructField("competition_id", T.LongType()),
    T.StructField("season_id", T.LongType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("competition_name", T.StringType()),
    T.StructField("competition_gender", T.StringType()),
    T.StructField("competition_youth", T.BooleanType()),
    T.StructField("competition_international", T.BooleanType()),
    T.StructField("season_name", T.StringType()),
    T.StructField("match_updated", T.TimestampType()),
    T.StructField("match_available", T.TimestampType()),
])

MATCH_FEED = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("match_date", T.StringType()),
    T.StructField("kick_off", T.StringType()),
    T.StructField("home_score", T.IntegerType()),
    T.StructField("away_score", T.IntegerType()),
    T.StructField("match_status", T.StringType()),
    T.StructField("last_updated", T.TimestampType()),
    T.StructField("competition", T.StructType([
        T.StructField("competition_id", T.LongType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("competition_name", T.StringType()),
    ])),
    T.StructField("season", T.StructType([
        T.StructField("season_id", T.LongType()),
        T.StructField("season_name", T.StringType()),
    ])),
    T.StructField("competition_stage", _ID_NAME),
    T.StructField("home_team", T.StructType([
        T.StructField("home_team_id", T.LongType()),
        T.StructField("home_team_name", T.StringType()),
        T.StructField("home_team_gender", T.StringType()),
    ])),
    T.StructField("away_team", T.StructType([
        T.StructField("away_team_id", T.LongType()),
        T.StructField("away_team_name", T.StringType()),
        T.StructField("away_team_gender", T.StringType()),
    ])),
    T.StructField("match_week", T.IntegerType()),
    T.StructField("stadium", _ID_NAME),
    T.StructField("referee", _ID_NAME),
])

LINEUP_PLAYER = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("player_nickname", T.StringType()),
    T.StructField("jersey_number", T.IntegerType()),
    T.StructField("country", _ID_NAME),
])

LINEUP_FEED = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("team_id", T.LongType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("lineup", T.ArrayType(LINEUP_PLAYER)),
])

EVENT_FEED = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("element", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

FEED_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("competition_id", T.LongType()),
    T.StructField("season_id", T.LongType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
])

FEED_SCHEMAS = {
    "competition_catalog": COMPETITION_CATALOG,
    "match_feed": MATCH_FEED,
    "lineup_feed": LINEUP_FEED,
    "event_feed": EVENT_FEED,
    "feed_files": FEED_FILES,
}

# ---------------------------------------------------------------------------------------------
# One event object of an events file. Only the keys the loader reads are declared; the JSON parser
# skips the rest (for example the long `tactics` block), and the whole object survives in `raw`.
# ---------------------------------------------------------------------------------------------

_NAME = T.StructType([T.StructField("name", T.StringType())])
_XY = T.ArrayType(T.DoubleType())

EVENT_BODY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("index", T.IntegerType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("minute", T.IntegerType()),
    T.StructField("second", T.IntegerType()),
    T.StructField("type", _NAME),
    T.StructField("possession", T.IntegerType()),
    T.StructField("possession_team", T.StructType([T.StructField("id", T.LongType())])),
    T.StructField("play_pattern", _NAME),
    T.StructField("team", T.StructType([T.StructField("id", T.LongType())])),
    T.StructField("player", T.StructType([T.StructField("id", T.LongType())])),
    T.StructField("position", _NAME),
    T.StructField("location", _XY),
    T.StructField("under_pressure", T.BooleanType()),
    T.StructField("related_events", T.ArrayType(T.StringType())),
    T.StructField("pass", T.StructType([
        T.StructField("end_location", _XY),
        T.StructField("recipient", T.StructType([T.StructField("id", T.LongType())])),
        T.StructField("outcome", _NAME),
        T.StructField("type", _NAME),
    ])),
    T.StructField("carry", T.StructType([T.StructField("end_location", _XY)])),
    T.StructField("shot", T.StructType([
        T.StructField("provider_xg", T.DoubleType()),
        T.StructField("end_location", _XY),
        T.StructField("first_time", T.BooleanType()),
        T.StructField("outcome", _NAME),
        T.StructField("body_part", _NAME),
        T.StructField("type", _NAME),
    ])),
    T.StructField("duel", T.StructType([T.StructField("type", _NAME)])),
    T.StructField("foul_committed", T.StructType([T.StructField("card", _NAME)])),
    T.StructField("bad_behaviour", T.StructType([T.StructField("card", _NAME)])),
    T.StructField("substitution", T.StructType([
        T.StructField("replacement", T.StructType([T.StructField("id", T.LongType())])),
    ])),
])

# ---------------------------------------------------------------------------------------------
# Typed tables (output), in column order.
# ---------------------------------------------------------------------------------------------

MATCHES_COLUMNS = [
    "match_id", "competition_id", "season_id", "match_date", "stage", "home_team_id", "home_team",
    "away_team_id", "away_team", "home_score", "away_score",
]

LINEUPS_COLUMNS = ["match_id", "team_id", "player_id", "player_name", "jersey"]

MATCH_EVENTS_COLUMNS = [
    "id", "match_id", "idx", "period", "ts", "minute", "second", "type", "possession",
    "possession_team_id", "play_pattern", "team_id", "player_id", "position", "x", "y", "end_x", "end_y",
    "under_pressure", "related_events", "pass_recipient_id", "pass_outcome", "pass_type", "shot_outcome",
    "shot_xg", "shot_body_part", "shot_type", "first_time", "card", "duel_type", "replacement_id", "raw",
]

COORD_TYPE = "decimal(5,2)"
XG_TYPE = "decimal(6,5)"
TS_TYPE = "interval hour to second"
PPDA_TYPE = "decimal(12,2)"

# ---------------------------------------------------------------------------------------------
# Football conventions.
# ---------------------------------------------------------------------------------------------

# The pitch is 120 x 80 and the acting team always attacks towards x = 120.
PITCH_LENGTH = 120
PITCH_WIDTH = 80
# The goal is centred at (120, 40) with posts at y = 36 and y = 44.
GOAL_X = 120.0
GOAL_Y = 40.0
HALF_GOAL_WIDTH = 4.0

# Period 5 is the penalty shootout; periods 1-4 are regular and extra time.
SHOOTOUT_PERIOD = 5

# Event-type names used by the checks and metrics.
SHOT = "Shot"
PASS = "Pass"
SUBSTITUTION = "Substitution"
OWN_GOAL_FOR = "Own Goal For"
GOAL = "Goal"
DISMISSAL_CARDS = ["Red Card", "Second Yellow"]
# Event types a dismissed player may still have after the card.
AFTER_CARD_EXEMPT = ["Substitution", "Player Off", "Bad Behaviour"]
# Event type a player outside the substitution window may still have.
SUB_WINDOW_EXEMPT = "Bad Behaviour"

# PPDA: set-piece pass types left out of the numerator, and the defensive actions of the denominator.
SET_PIECE_PASS_TYPES = ["Corner", "Free Kick", "Throw-in", "Goal Kick", "Kick Off"]
DEFENSIVE_ACTION_TYPES = ["Interception", "Foul Committed", "Dribbled Past"]
TACKLE_DUEL = ("Duel", "Tackle")
PPDA_MAX_PASS_X = 72
PPDA_MIN_ACTION_X = 48

# The seven xG model features, in model order.
XG_FEATURES = ["distance", "angle", "header", "free_kick", "first_time", "under_pressure", "counter"]

# The eight data-quality checks, numbered as reported.
CHECK_NAMES = [
    "goal_mismatch", "events_after_red_card", "events_outside_sub_window", "bad_pass_recipient",
    "location_out_of_bounds", "broken_related_events", "time_goes_backwards", "incomplete_shots",
]
