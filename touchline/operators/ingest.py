"""Turn the crawler feeds into the typed ``matches``, ``lineups`` and ``match_events`` tables.

Definitions shared by every job:

* A match is **loadable** when a match list names it and the file listing has an events-file fetch
  for it (a fetched empty array counts; event rows are not consulted).
* Its **current events** are the distinct event-feed rows of its latest events fetch (by the file
  listing, so an empty latest file means no current events); its **current line-up** is its latest
  line-up fetch.
* A loadable match is **rejected** when it has no line-up fetch, any current event row is
  quarantined, or a player is listed twice in its current line-up. Every other loadable match is
  **loaded**.

Everything is expressed as joins and aggregations keyed on ``match_id``: per-match key sets
(latest fetch, loaded ids) are one row per match and are small next to the event rows, so the
adaptive planner broadcasts them when their measured size allows and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.events import (
    CLOCK_PATTERN,
    UUID_PATTERN,
    is_json_object,
    parse_body,
    typed_event_columns,
)
from touchline.schemas import LINEUPS_COLUMNS, MATCH_EVENTS_COLUMNS, MATCHES_COLUMNS
from touchline.sources.feeds import Feeds

DUPLICATE_ID, DUPLICATE_INDEX = "duplicate id", "duplicate index"
QUARANTINE_REASONS = ["malformed", "missing field", "bad id", "bad timestamp", DUPLICATE_ID, DUPLICATE_INDEX]
REJECT_NO_LINEUP = "no line-up"
REJECT_BAD_EVENTS = "bad event rows"
REJECT_REPEATED_PLAYER = "repeated player"

# Loadable matches stated in SQL over the feed tables (DuckDB dialect), for testing.
LOADABLE_MATCHES_SQL = """
SELECT match_id, count(*) AS events_fetches
FROM feed_files
WHERE kind = 'events' AND match_id IN (SELECT match_id FROM match_feed)
GROUP BY match_id
"""


# ---------------------------------------------------------------------------------------------
# File listing
# ---------------------------------------------------------------------------------------------

def listed_match_ids(match_feed: DataFrame) -> DataFrame:
    """Distinct match ids named by any match-list fetch."""
    return match_feed.select("match_id").where(F.col("match_id").isNotNull()).distinct()


def file_fetches(feed_files: DataFrame, kind: str) -> DataFrame:
    """Fetches of per-match files of one kind (``events`` or ``lineups``): match_id, fetched_at."""
    return feed_files.where((F.col("kind") == kind) & F.col("match_id").isNotNull()).select("match_id", "fetched_at")


def loadable_matches(match_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Listed matches with at least one events-file fetch: match_id, events_fetches."""
    fetches = file_fetches(feed_files, "events").groupBy("match_id").agg(F.count(F.lit(1)).alias("events_fetches"))
    return fetches.join(listed_match_ids(match_feed), "match_id", "left_semi")


def latest_fetch(fetches: DataFrame) -> DataFrame:
    """The latest fetch time per match: match_id, fetched_at."""
    return fetches.groupBy("match_id").agg(F.max("fetched_at").alias("fetched_at"))


# ---------------------------------------------------------------------------------------------
# Current rows
# ---------------------------------------------------------------------------------------------

def current_event_rows(event_feed: DataFrame, latest_events: DataFrame) -> DataFrame:
    """Distinct event-feed rows of each match's latest events fetch.

    Rows equal in (match_id, fetched_at, element) are copies of one element, so a plain distinct
    over those columns and the body is exact; it runs as a hash aggregate with no sort of the bodies.
    """
    return fetched_event_rows(event_feed, latest_events).distinct()


def fetched_event_rows(event_feed: DataFrame, latest_events: DataFrame) -> DataFrame:
    """Event-feed rows of each match's latest events fetch, with the copies that the feed may hold."""
    return (event_feed.join(latest_events, ["match_id", "fetched_at"], "left_semi")
            .select("match_id", "fetched_at", "element", "body"))


def without_copies(rows: DataFrame, *keys: str) -> DataFrame:
    """The distinct rows, ordered by ``keys`` where they are in one place.

    Unlike a hash aggregate, which holds all rows with their bodies and then needs a sort as well, this sorts them once.
    """
    copies = Window.partitionBy(*keys).orderBy(*[c for c in rows.columns if c not in keys])
    return (rows.withColumn("is_first", F.row_number().over(copies) == F.rank().over(copies))
            .where("is_first").drop("is_first"))


def with_parsed_body(rows: DataFrame) -> DataFrame:
    """Add ``ok`` (body is one JSON object) and ``e`` (the body parsed with the event schema)."""
    return rows.withColumn("ok", is_json_object(F.col("body"))).withColumn("e", parse_body(F.col("body")))


def current_lineup_entries(lineup_feed: DataFrame, match_ids: DataFrame) -> DataFrame:
    """Team entries of each given match's latest line-up fetch, one row per team entry."""
    feed = lineup_feed.join(match_ids.select("match_id"), "match_id", "left_semi")
    latest = latest_fetch(feed.select("match_id", "fetched_at"))
    return (feed.join(latest, ["match_id", "fetched_at"], "left_semi")
            .dropDuplicates(["match_id", "fetched_at", "team_id"]))


def lineup_players(entries: DataFrame) -> DataFrame:
    """One row per listed player of the given line-up entries (an empty list gives none)."""
    return entries.select(
        "match_id", "fetched_at", "team_id", F.explode("lineup").alias("p"),
    ).select(
        "match_id", "fetched_at", "team_id",
        F.col("p.player_id").alias("player_id"),
        F.col("p.player_name").alias("player_name"),
        F.col("p.jersey_number").alias("jersey"),
    )


# ---------------------------------------------------------------------------------------------
# Quarantine and the load gate
# ---------------------------------------------------------------------------------------------

def _missing_required(e: Column) -> Column:
    required = [e["id"], e["index"], e["period"], e["timestamp"], e["minute"], e["second"], e["type"]["name"]]
    out = required[0].isNull()
    for c in required[1:]:
        out = out | c.isNull()
    return out


def _own_faults(e: Column) -> list[Column]:
    """The reasons that a parsed event gives by itself, each NULL unless it holds."""
    return [
        F.when(_missing_required(e), F.lit("missing field")),
        F.when(~e["id"].rlike(UUID_PATTERN), F.lit("bad id")),
        F.when(~e["timestamp"].rlike(CLOCK_PATTERN), F.lit("bad timestamp")),
    ]


def id_key(lid: Column) -> Column:
    """A lower-cased event id in few bytes that no other id has: 16 for a canonical one, more for any other text."""
    return (F.when(lid.rlike(UUID_PATTERN), F.unhex(F.replace(lid, F.lit("-"))))
            .otherwise(F.concat(F.lit("not canonical id: "), lid).cast("binary")))


def event_keys(rows: DataFrame) -> DataFrame:
    """What tells whether a current row is bad, without its body: match_id, element, faulty, lid, index.

    ``faulty`` rows are bad by themselves; the others are if another row has their id or, in their match, their index.
    """
    e = F.col("e")
    return with_parsed_body(rows).select(
        "match_id", "element", (~F.col("ok") | F.coalesce(*_own_faults(e)).isNotNull()).alias("faulty"),
        F.when(F.col("ok"), F.lower(e["id"])).alias("lid"), F.when(F.col("ok"), e["index"]).alias("index"))


def repeated_ids(keys: DataFrame, known_ids: DataFrame | None = None) -> DataFrame:
    """id_key of every id that several rows have.

    ``known_ids`` (match_id, lid) lists the lower-cased ids of current rows of matches outside ``keys`` (kept from an
    earlier run), so the test still spans every match.
    """
    ids = keys.select("match_id", "element", "lid")
    if known_ids is not None:
        ids = ids.unionByName(known_ids.select("match_id", F.lit(-1).alias("element"), "lid"))
    # Copies of a row have its match and element, so they alone do not make an id repeated.
    return (ids.where("lid is not null").groupBy(id_key(F.col("lid")).alias("id_key"))
            .agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("match_id", "element") for f in (F.min, F.max)])
            .where("min_match_id <> max_match_id or min_element <> max_element").select("id_key"))


def bad_rows(keys: DataFrame, repeated: DataFrame) -> DataFrame:
    """match_id and element of every bad row, once or more: with the reason if other rows give it, with NULL if its body does."""
    ids = keys.where("lid is not null").select("match_id", "element", id_key(F.col("lid")).alias("id_key"))
    indexes = keys.where("index is not null").select("match_id", "element", "index")
    repeated_indexes = (indexes.groupBy("match_id", "index").agg(F.min("element").alias("first"), F.max("element").alias("last"))
                        .where("first <> last"))
    found = [(ids.join(repeated, "id_key", "left_semi"), F.lit(DUPLICATE_ID)), (indexes.join(repeated_indexes, ["match_id", "index"], "left_semi"), F.lit(DUPLICATE_INDEX)),
             (keys.where("faulty"), F.lit(None).cast("string"))]
    return reduce(DataFrame.unionByName, [df.select("match_id", "element", reason.alias("reason")) for df, reason in found])


def rows_to_quarantine(rows: DataFrame, bad: DataFrame) -> DataFrame:
    """What :func:`bad_events` takes: the feed's rows of matches with bad rows, and the reasons that other rows give.

    The two only meet where a match's rows are in one place, so that no join has to move the bodies.
    """
    reasons = bad.where("reason is not null").select(
        "match_id", F.lit(None).cast("timestamp").alias("fetched_at"), "element", F.lit(None).cast("string").alias("body"), "reason")
    return (rows.join(bad.select("match_id").distinct(), "match_id", "left_semi").where("element is not null")
            .withColumn("reason", F.lit(None).cast("string")).unionByName(reasons))


def bad_events(rows: DataFrame, *others: str) -> DataFrame:
    """Current event rows that cannot be loaded, each with its ``reasons``; ``others`` are columns that tell matches apart and stay.

    Reasons: malformed (no other reason then), missing field, bad id, bad timestamp,
    duplicate id (lower-cased id on another current row of any match) and duplicate index (index on
    another current row of the same match). Every row of a repeated group is listed.
    A body stays one row here, in the order in which copies were removed, so that writing it needs no other sort.
    """
    keys = [*others, "match_id", "element"]
    element = Window.partitionBy(*keys)
    marked = without_copies(rows, *keys)
    for name, reason in (("dup_id", DUPLICATE_ID), ("dup_index", DUPLICATE_INDEX)):
        marked = marked.withColumn(name, F.max(F.col("reason") == reason).over(element))
    reasons = F.when(~F.col("ok"), F.array(F.lit("malformed"))).otherwise(F.array_compact(F.array(
        *_own_faults(F.col("e")),
        F.when(F.col("dup_id"), F.lit(DUPLICATE_ID)),
        F.when(F.col("dup_index"), F.lit(DUPLICATE_INDEX)),
    )))
    # As a function over the parsed body, the test of its own faults parses it once, and only if no other row makes it bad.
    is_faulty = F.exists(F.array(parse_body(F.col("body"))), lambda e: F.coalesce(*_own_faults(e)).isNotNull())
    is_bad = (F.coalesce("dup_id", F.lit(False)) | F.coalesce("dup_index", F.lit(False))
              | ~is_json_object(F.col("body")) | is_faulty)
    return with_parsed_body(marked.where("reason is null").where(is_bad).drop("reason")).select(
        "match_id", "element", "fetched_at", reasons.alias("reasons"), "body", *others)


def quarantine_bad_events(bad: DataFrame) -> DataFrame:
    """The quarantine, one row per row of :func:`bad_events` and reason."""
    return bad.select("match_id", "element", "fetched_at", F.explode("reasons").alias("reason"), "body")


def rejected_matches(loadable: DataFrame, lineup_feed: DataFrame, bad: DataFrame,
                     players: DataFrame) -> DataFrame:
    """Every loadable match refused by the load gate, once per reason: match_id, reason, bad_rows. ``bad`` is as from :func:`bad_rows`."""
    ids = loadable.select("match_id")
    no_lineup = (ids.join(lineup_feed.select("match_id"), "match_id", "left_anti")
                 .select("match_id", F.lit(REJECT_NO_LINEUP).alias("reason"), F.lit(0).cast("bigint").alias("bad_rows")))
    bad_events = (bad.groupBy("match_id").agg(F.count_distinct("element").alias("bad_rows"))
                  .select("match_id", F.lit(REJECT_BAD_EVENTS).alias("reason"), "bad_rows"))
    repeated = (players.where(F.col("player_id").isNotNull())
                .groupBy("match_id", "player_id").count().where("count > 1")
                .groupBy("match_id").agg(F.count(F.lit(1)).alias("bad_rows"))
                .select("match_id", F.lit(REJECT_REPEATED_PLAYER).alias("reason"), "bad_rows"))
    return no_lineup.unionByName(bad_events).unionByName(repeated)


# ---------------------------------------------------------------------------------------------
# Typed tables
# ---------------------------------------------------------------------------------------------

def upsert_matches(match_feed: DataFrame, match_ids: DataFrame) -> DataFrame:
    """The matches table after applying every match-list row of the given matches in fetch order.

    The earliest row inserts the match and fixes ids, date and team names; each later row updates
    only the scores and the stage, so those come from the latest row (a NULL stage included).
    Rows equal in (match_id, fetched_at) are identical, so ties need no breaking.
    """
    rows = match_feed.join(match_ids.select("match_id"), "match_id", "left_semi")
    fixed = F.struct(
        F.col("competition.competition_id").alias("competition_id"),
        F.col("season.season_id").alias("season_id"),
        F.col("match_date").alias("match_date"),
        F.col("home_team.home_team_id").alias("home_team_id"),
        F.col("home_team.home_team_name").alias("home_team"),
        F.col("away_team.away_team_id").alias("away_team_id"),
        F.col("away_team.away_team_name").alias("away_team"),
    )
    updated = F.struct(
        F.col("competition_stage.name").alias("stage"),
        F.col("home_score").alias("home_score"),
        F.col("away_score").alias("away_score"),
    )
    agg = rows.groupBy("match_id").agg(
        F.min_by(fixed, "fetched_at").alias("f"), F.max_by(updated, "fetched_at").alias("u"))
    return agg.select(
        "match_id", "f.competition_id", "f.season_id", to_match_date(F.col("f.match_date")).alias("match_date"),
        "u.stage", "f.home_team_id", "f.home_team", "f.away_team_id", "f.away_team", "u.home_score", "u.away_score",
    ).select(*MATCHES_COLUMNS)


def to_match_date(text: Column) -> Column:
    """A ``YYYY-MM-DD`` text as a date; NULL when it is not a valid date in that form."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def normalize_events(parsed: DataFrame, *others: str) -> DataFrame:
    """Typed ``match_events`` rows from parsed current rows; ``raw`` keeps the body unchanged, ``others`` stay as they are."""
    cols = typed_event_columns(F.col("e"))
    cols["match_id"] = F.col("match_id")
    cols["raw"] = F.col("body")
    return parsed.select(*[cols[c].alias(c) for c in MATCH_EVENTS_COLUMNS], *others)


@dataclass(frozen=True)
class Load:
    """Every intermediate and final DataFrame of one load, all lazy."""

    loadable: DataFrame          # match_id, events_fetches
    current_events: DataFrame    # match_id, fetched_at, element, body, ok, e
    lineup_entries: DataFrame    # current line-up team entries of loadable matches
    players: DataFrame           # current line-up players of loadable matches
    quarantine: DataFrame        # match_id, element, fetched_at, reason, body
    to_quarantine: DataFrame     # what quarantine is made of, see rows_to_quarantine
    rejected: DataFrame          # match_id, reason, bad_rows
    loaded_ids: DataFrame        # match_id
    id_keys: DataFrame           # match_id, id_key: of the ids of well-formed current rows
    rejected_ids: DataFrame      # match_id, element, lid: lower-cased ids of rejected matches' current rows, with the feed's copies
    loaded_rows: DataFrame       # match_id, fetched_at, element, body of loaded matches, with the feed's copies
    matches: DataFrame
    lineups: DataFrame
    match_events: DataFrame


def build_load(feeds: Feeds, pin: Callable[[DataFrame], DataFrame] | None = None,
               scope: DataFrame | None = None, known_ids: DataFrame | None = None) -> Load:
    """Plan a load of the feeds (nothing runs until an output is used).

    Event bodies are large, so no step but the output moves or keeps them: bad rows are found by short keys, however
    many there are. ``pin`` materializes the keys and the small tables that later steps depend
    on; one that keeps them as files lets the planner see their size and broadcast them to the event rows. Without
    it, the plan stays fully lazy.
    ``scope`` (match_id) restricts the plan to those matches, so only their bodies are parsed;
    ``known_ids`` then supplies the current ids of the other matches for the duplicate-id test.
    """
    pin = pin or (lambda df: df)
    loadable = loadable_matches(feeds.match_feed, feeds.feed_files)
    if scope is not None:
        loadable = loadable.join(scope.select("match_id"), "match_id", "left_semi")
    latest_events = pin(latest_fetch(
        file_fetches(feeds.feed_files, "events").join(loadable.select("match_id"), "match_id", "left_semi")))
    rows = fetched_event_rows(feeds.event_feed, latest_events)
    current = with_parsed_body(current_event_rows(feeds.event_feed, latest_events))
    entries = current_lineup_entries(feeds.lineup_feed, latest_events)
    players = lineup_players(entries)
    keys = pin(event_keys(rows))
    placed = keys.where("element is not null")
    bad = pin(bad_rows(placed, pin(repeated_ids(placed, known_ids))))
    to_quarantine = rows_to_quarantine(rows, bad)
    rejected = rejected_matches(latest_events, feeds.lineup_feed, bad, players)
    # One row per match: small, and every table below depends on it.
    loaded_ids = pin(latest_events.select("match_id").join(rejected.select("match_id"), "match_id", "left_anti"))
    rejected_ids = keys.join(loaded_ids, "match_id", "left_anti").select("match_id", "element", "lid")
    matches = upsert_matches(feeds.match_feed, loaded_ids)
    lineups = (players.join(loaded_ids, "match_id", "left_semi").select(*LINEUPS_COLUMNS))
    match_events = normalize_events(current.join(loaded_ids, "match_id", "left_semi"))
    return Load(loadable, current, entries, players, quarantine_bad_events(bad_events(to_quarantine)), to_quarantine, rejected, loaded_ids,
                keys.where("lid is not null").select("match_id", id_key(F.col("lid")).alias("id_key")), rejected_ids, rows.join(loaded_ids, "match_id", "left_semi"), matches, lineups, match_events)


def loaded_report(matches: DataFrame, match_events: DataFrame) -> DataFrame:
    """One row per loaded match: match_id, home_team, away_team and its number of events."""
    counts = match_events.groupBy("match_id").agg(F.count(F.lit(1)).alias("events"))
    return (matches.select("match_id", "home_team", "away_team").join(counts, "match_id", "left")
            .select("match_id", "home_team", "away_team",
                    F.coalesce("events", F.lit(0).cast("bigint")).alias("events")))


def load_report(feeds: Feeds, matches: DataFrame, lineups: DataFrame, match_events: DataFrame,
                rejected: DataFrame) -> DataFrame:
    """Totals of the written tables, always one row: matches, events, lineup_rows, rejected and unloadable matches."""
    loadable = loadable_matches(feeds.match_feed, feeds.feed_files)
    unloadable = listed_match_ids(feeds.match_feed).join(loadable, "match_id", "left_anti")
    parts = {
        "matches": matches.agg(F.count(F.lit(1)).alias("n")),
        "events": match_events.agg(F.count(F.lit(1)).alias("n")),
        "lineup_rows": lineups.agg(F.count(F.lit(1)).alias("n")),
        "rejected_matches": rejected.agg(F.count_distinct("match_id").alias("n")),
        "unloadable_matches": unloadable.agg(F.count(F.lit(1)).alias("n")),
    }
    return one_row_of_counts(parts)


def one_row_of_counts(parts: dict[str, DataFrame]) -> DataFrame:
    """Fold single-row counts (column ``n``) into one row with a column per name, zeros when empty."""
    tagged = None
    for name, df in parts.items():
        t = df.select(F.lit(name).alias("name"), F.col("n").cast("bigint").alias("n"))
        tagged = t if tagged is None else tagged.unionByName(t)
    return tagged.agg(*[
        F.coalesce(F.sum(F.when(F.col("name") == name, F.col("n"))), F.lit(0)).cast("bigint").alias(name)
        for name in parts
    ])


def first_seasons(match_feed: DataFrame) -> DataFrame:
    """The competition-season under which each match was first listed: match_id, competition_id, season_id."""
    return (match_feed.where(F.col("match_id").isNotNull())
            .groupBy("match_id")
            .agg(F.min_by(F.struct(F.col("competition.competition_id").alias("competition_id"),
                                   F.col("season.season_id").alias("season_id")), "fetched_at").alias("s"))
            .select("match_id", "s.competition_id", "s.season_id"))


def season_load_report(feeds: Feeds, matches: DataFrame, match_events: DataFrame) -> DataFrame:
    """From the written tables, per competition-season of each match's earliest listing: listed, loaded, rejected, unloadable, events."""
    first = first_seasons(feeds.match_feed)
    loaded = matches.select("match_id").withColumn("is_loaded", F.lit(True))
    loadable = loadable_matches(feeds.match_feed, feeds.feed_files).select("match_id").withColumn("is_loadable", F.lit(True))
    events = match_events.groupBy("match_id").agg(F.count(F.lit(1)).alias("n_events"))
    per_match = (first.join(loaded, "match_id", "left").join(loadable, "match_id", "left")
                 .join(events, "match_id", "left"))
    return per_match.groupBy("competition_id", "season_id").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.col("is_loaded").isNotNull()).alias("loaded"),
        F.count_if(F.col("is_loadable").isNotNull() & F.col("is_loaded").isNull()).alias("rejected"),
        F.count_if(F.col("is_loadable").isNull()).alias("unloadable"),
        F.coalesce(F.sum("n_events"), F.lit(0)).cast("bigint").alias("events"),
    )
