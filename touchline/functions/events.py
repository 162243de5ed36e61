"""Column expressions that turn one stored event body into the typed ``match_events`` columns.

All of these are native Spark expressions (``from_json``, ``try_cast``, ``transform``), so the
normalization runs inside whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.schemas import COORD_TYPE, EVENT_BODY, TS_TYPE, XG_TYPE

# A canonical event id: 8-4-4-4-12 hexadecimal digits, either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
# The period clock as the provider writes it: HH:MM:SS.fff.
CLOCK_PATTERN = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"


def is_json_object(body: Column) -> Column:
    """True when ``body`` is one well-formed JSON object; false for truncated text, arrays or scalars.

    The parser stops after the first complete value, so text after it is found by reading the body as
    the first of an array's two elements.
    """
    alone = F.size(F.from_json(F.concat(F.lit("["), body, F.lit(",0]")), "array<string>")) == 2
    ends = F.rtrim(body, F.lit(" \t\r\n")).endswith("}")
    return F.json_object_keys(body).isNotNull() & F.coalesce(alone & ends, F.lit(False))


def parse_body(body: Column) -> Column:
    """Parse an event body with the declared event schema. An explicit JSON ``null`` reads as absent."""
    return F.from_json(body, EVENT_BODY)


def coordinate(loc: Column, i: int) -> Column:
    """Element ``i`` of a location array rounded half up to 2 decimals; NULL when absent, short or too large."""
    return F.get(loc, i).try_cast(COORD_TYPE)


def end_location(e: Column) -> Column:
    """The pass end location, else the carry's, else the shot's. No other block is read."""
    return F.coalesce(e["pass"]["end_location"], e["carry"]["end_location"], e["shot"]["end_location"])


def card_name(e: Column) -> Column:
    """The foul's card, else the bad-behaviour card."""
    return F.coalesce(e["foul_committed"]["card"]["name"], e["bad_behaviour"]["card"]["name"])


def period_clock(text: Column) -> Column:
    """``HH:MM:SS.fff`` as a day-time interval (time since the period began)."""
    return text.try_cast(TS_TYPE)


def lower_ids(ids: Column) -> Column:
    """Related event ids in lower case; an absent list becomes empty."""
    return F.transform(F.coalesce(ids, F.array().cast("array<string>")), lambda r: F.lower(r))


def typed_event_columns(e: Column) -> dict[str, Column]:
    """Typed ``match_events`` columns (all but ``match_id`` and ``raw``) derived from a parsed body."""
    end = end_location(e)
    return {
        "id": F.lower(e["id"]),
        "idx": e["index"],
        "period": e["period"].try_cast("smallint"),
        "ts": period_clock(e["timestamp"]),
        "minute": e["minute"].try_cast("smallint"),
        "second": e["second"].try_cast("smallint"),
        "type": e["type"]["name"],
        "possession": e["possession"],
        "possession_team_id": e["possession_team"]["id"],
        "play_pattern": e["play_pattern"]["name"],
        "team_id": e["team"]["id"],
        "player_id": e["player"]["id"],
        "position": e["position"]["name"],
        "x": coordinate(e["location"], 0),
        "y": coordinate(e["location"], 1),
        "end_x": coordinate(end, 0),
        "end_y": coordinate(end, 1),
        "under_pressure": F.coalesce(e["under_pressure"], F.lit(False)),
        "related_events": lower_ids(e["related_events"]),
        "pass_recipient_id": e["pass"]["recipient"]["id"],
        "pass_outcome": e["pass"]["outcome"]["name"],
        "pass_type": e["pass"]["type"]["name"],
        "shot_outcome": e["shot"]["outcome"]["name"],
        "shot_xg": e["shot"]["provider_xg"].try_cast(XG_TYPE),
        "shot_body_part": e["shot"]["body_part"]["name"],
        "shot_type": e["shot"]["type"]["name"],
        "first_time": e["shot"]["first_time"],
        "card": card_name(e),
        "duel_type": e["duel"]["type"]["name"],
        "replacement_id": e["substitution"]["replacement"]["id"],
    }


def raw_field(raw: Column, path: str, type_: str = "string") -> Column:
    """A typed value read from the stored source event by JSON path, e.g. ``raw_field(c, "$.pass.type.name")``.

    For fields the load does not promote to columns; NULL when absent or not convertible.
    """
    return F.get_json_object(raw, path).try_cast(type_)
