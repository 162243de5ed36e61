"""Table constraints as audits: repeated keys, missing or ill-fitting values, orphans, typed vs raw.

Parquet tables enforce no keys or NOT NULL constraints, so each constraint is a query that returns
the rows breaking it; the load gate and the operators below share the same current-row definitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.events import parse_body, typed_event_columns
from touchline.operators.ingest import Load, to_match_date
from touchline.schemas import MATCH_EVENTS_COLUMNS
from touchline.sources.feeds import Feeds

# Coordinates and provider xG are stored as decimal(5,2) and decimal(6,5): these are the magnitudes
# their rounded values must stay below to fit.
COORD_LIMIT = 1000
XG_LIMIT = 10

# Orphaned feed rows stated in SQL over the feed tables (DuckDB dialect), for testing.
ORPHAN_ROWS_SQL = """
SELECT 'events' AS table_name, match_id, count(*) AS rows
FROM event_feed
WHERE match_id NOT IN (SELECT match_id FROM match_feed WHERE match_id IS NOT NULL)
GROUP BY match_id
UNION ALL
SELECT 'lineups' AS table_name, match_id, count(*) AS rows
FROM lineup_feed
WHERE match_id NOT IN (SELECT match_id FROM match_feed WHERE match_id IS NOT NULL)
GROUP BY match_id
"""


def duplicate_keys(load: Load) -> DataFrame:
    """Key values that occur more than once among the rows a load would write, before rejection.

    Kinds: ``event id`` (lower-cased, across all matches), ``match idx`` and ``match player``.
    Malformed bodies and rows with a missing key part are ignored. key_value joins the parts with ':'.
    """
    key = lambda name, *parts: F.struct(F.lit(name).alias("key_name"), F.concat_ws(":", *[p.cast("string") for p in parts]).alias("key_value"))
    e = F.col("e")
    # Both keys of an event come from one pass over the parsed bodies.
    both = F.array(F.when(e["id"].isNotNull(), key("event id", F.lower(e["id"]))), F.when(e["index"].isNotNull(), key("match idx", F.col("match_id"), e["index"])))
    events = load.current_events.where("ok").select(F.inline(F.array_compact(both)))
    players = load.players.where(F.col("player_id").isNotNull()).select(
        F.lit("match player").alias("key_name"),
        F.concat_ws(":", F.col("match_id").cast("string"), F.col("player_id").cast("string")).alias("key_value"))
    keys = events.unionByName(players)
    return (keys.groupBy("key_name", "key_value").agg(F.count(F.lit(1)).alias("occurrences"))
            .where("occurrences > 1"))


def _violations(table: str, element: Column, checks: list[tuple[str, Column]]) -> list[Column]:
    arr = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return [F.lit(table).alias("table_name"), F.col("match_id"), element.cast("int").alias("element"),
            F.explode(arr).alias("column_name")]


def _too_large(value: Column, scale: int, limit: int) -> Column:
    return F.abs(F.round(value, scale)) >= F.lit(limit)


def invalid_values(feeds: Feeds, load: Load) -> DataFrame:
    """Required values that are missing and values that do not fit their typed column, before rejection.

    One row per violated row and column: table_name, match_id, element (events only), column_name.
    Matches use each loadable match's latest listing; line-ups the current elements; events the
    current rows that parse as one JSON object.
    """
    latest = (feeds.match_feed.join(load.loadable.select("match_id"), "match_id", "left_semi")
              .groupBy("match_id").agg(F.max_by(F.struct("*"), "fetched_at").alias("m"))
              .select("m.*"))
    m_checks = [
        ("match_date", F.col("match_date").isNull() | to_match_date(F.col("match_date")).isNull()),
        ("home_score", F.col("home_score").isNull()),
        ("away_score", F.col("away_score").isNull()),
        ("competition_id", F.col("competition.competition_id").isNull()),
        ("season_id", F.col("season.season_id").isNull()),
        ("home_team_id", F.col("home_team.home_team_id").isNull()),
        ("home_team", F.col("home_team.home_team_name").isNull()),
        ("away_team_id", F.col("away_team.away_team_id").isNull()),
        ("away_team", F.col("away_team.away_team_name").isNull()),
    ]
    matches = latest.select(*_violations("matches", F.lit(None), m_checks))

    entries = load.lineup_entries.select("match_id", "team_id", F.explode("lineup").alias("p"))
    l_checks = [
        ("team_id", F.col("team_id").isNull()),
        ("player_id", F.col("p.player_id").isNull()),
        ("player_name", F.col("p.player_name").isNull()),
    ]
    lineups = entries.select(*_violations("lineups", F.lit(None), l_checks))

    e = F.col("e")
    ends = [e["pass"]["end_location"], e["carry"]["end_location"], e["shot"]["end_location"]]

    e_checks = [
        ("id", e["id"].isNull()),
        ("idx", e["index"].isNull()),
        ("period", e["period"].isNull()),
        ("ts", e["timestamp"].isNull()),
        ("minute", e["minute"].isNull()),
        ("second", e["second"].isNull()),
        ("type", e["type"]["name"].isNull()),
        ("x", _too_large(F.get(e["location"], 0), 2, COORD_LIMIT)),
        ("y", _too_large(F.get(e["location"], 1), 2, COORD_LIMIT)),
        ("end_x", _coalesce_any(ends, 0)),
        ("end_y", _coalesce_any(ends, 1)),
        ("shot_xg", _too_large(e["shot"]["provider_xg"], 5, XG_LIMIT)),
    ]
    events = load.current_events.where("ok").select(*_violations("match_events", F.col("element"), e_checks))
    return matches.unionByName(lineups).unionByName(events)


def _coalesce_any(locs: list[Column], i: int) -> Column:
    out = F.lit(False)
    for loc in locs:
        out = out | F.coalesce(_too_large(F.get(loc, i), 2, COORD_LIMIT), F.lit(False))
    return out


def orphan_rows(feeds: Feeds) -> DataFrame:
    """Event and line-up feed rows whose match is in no match list: table_name, match_id, rows."""
    listed = feeds.match_feed.select("match_id").distinct()
    ev = (feeds.event_feed.groupBy("match_id").agg(F.count(F.lit(1)).alias("rows"))
          .join(listed, "match_id", "left_anti").select(F.lit("events").alias("table_name"), "match_id", "rows"))
    lu = (feeds.lineup_feed.groupBy("match_id").agg(F.count(F.lit(1)).alias("rows"))
          .join(listed, "match_id", "left_anti").select(F.lit("lineups").alias("table_name"), "match_id", "rows"))
    return ev.unionByName(lu)


def audit_against_raw(match_events: DataFrame) -> DataFrame:
    """Typed event values that disagree with the stored source event (``raw``).

    Every typed column but match_id and raw is derived again from raw with the loader's rules and
    compared null-safely. One row per differing row and column: id, column_name, stored_value and
    raw_value rendered as text. A correctly loaded table gives no rows.
    """
    again = typed_event_columns(parse_body(F.col("raw")))
    cols = [c for c in MATCH_EVENTS_COLUMNS if c not in ("match_id", "raw")]
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(again[c]),
               F.struct(F.lit(c).alias("column_name"), _as_text(F.col(c)).alias("stored_value"),
                        _as_text(again[c]).alias("raw_value")))
        for c in cols
    ]))
    return match_events.select(F.col("id"), F.explode(diffs).alias("d")).select(
        "id", "d.column_name", "d.stored_value", "d.raw_value")


def _as_text(c: Column) -> Column:
    return c.cast("string")
