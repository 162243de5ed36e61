"""Load-side jobs, each a function of (spark, feeds_root) returning a DataFrame.

Jobs that read loaded tables get them from the load job's warehouse for that feeds folder (under
the cluster's shared checkpoint folder). Running the load there is incremental: only matches in feed
files that are new since the last run are rebuilt, so a sequence of jobs over the same feeds parses
every event body once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import constraints, ingest
from touchline.plans.ingest_job import follow_folder, follow_single_files, ingest_report, lasting_dir, run_ingest
from touchline.plans.warehouse import Warehouse
from touchline.sources import catalog as cat
from touchline.sources.feeds import Feeds
from touchline.sources.json_files import XG_KEY, read_mirror


def feeds_and_load(spark: SparkSession, root: str) -> tuple[Feeds, ingest.Load]:
    """The feeds and their load plan. Nothing is kept: an audit of the current rows goes over them once."""
    feeds = Feeds.read(spark, root)
    return feeds, ingest.build_load(feeds)


def warehouse_for(spark: SparkSession, root: str) -> Warehouse:
    """The load job's warehouse for ``root``, brought up to date with the feeds' files."""
    return follow_folder(spark, root, lasting_dir(spark, "touchline-warehouse", root))


def loaded_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """matches, lineups and match_events as written by the load job."""
    wh = warehouse_for(spark, root)
    return wh.read("matches"), wh.read("lineups"), wh.read("match_events")


# --- catalog and file listing ----------------------------------------------------------------

def resolve_competition(spark: SparkSession, root: str, competition_name: str = cat.DEFAULT_COMPETITION,
                        season_name: str = cat.DEFAULT_SEASON) -> DataFrame:
    """competition_id and season_id of the named season (at most one row)."""
    return cat.resolve_competition(Feeds.read(spark, root).catalog, competition_name, season_name)


def list_competitions(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog season as one ``competition | season`` label."""
    return cat.list_competitions(Feeds.read(spark, root).catalog)


def plan_downloads(spark: SparkSession, root: str, competition_name: str = cat.DEFAULT_COMPETITION,
                   season_name: str = cat.DEFAULT_SEASON) -> DataFrame:
    """Per-match files of the named season not fetched yet."""
    f = Feeds.read(spark, root)
    return cat.plan_downloads(f.catalog, f.match_feed, f.feed_files, competition_name, season_name)


def missing_files(spark: SparkSession, root: str) -> DataFrame:
    """Events and line-up files of every listed match that were never fetched."""
    f = Feeds.read(spark, root)
    return cat.missing_files(f.match_feed, f.feed_files)


def loadable_matches(spark: SparkSession, root: str) -> DataFrame:
    """Listed matches with an events-file fetch, and how many such fetches."""
    f = Feeds.read(spark, root)
    return ingest.loadable_matches(f.match_feed, f.feed_files)


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Event and line-up feed rows of matches that no match list names."""
    return constraints.orphan_rows(Feeds.read(spark, root))


# --- gate and audits before rejection --------------------------------------------------------

def quarantine_bad_events(spark: SparkSession, root: str) -> DataFrame:
    """Current event rows that cannot be loaded, with the reason (as written beside the tables)."""
    return ingest.quarantine_bad_events(warehouse_for(spark, root).read("quarantine"))


def rejected_matches(spark: SparkSession, root: str) -> DataFrame:
    """Loadable matches refused by the gate, once per reason."""
    return warehouse_for(spark, root).read("rejected_matches")


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated event ids, match indexes and match players among the rows a load would write."""
    _, load = feeds_and_load(spark, root)
    return constraints.duplicate_keys(load)


def invalid_values(spark: SparkSession, root: str) -> DataFrame:
    """Missing required values and values that do not fit their typed columns."""
    feeds, load = feeds_and_load(spark, root)
    return constraints.invalid_values(feeds, load)


# --- the load and its tables -----------------------------------------------------------------

def ingest_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Run the load job and report every loaded match with its event count."""
    return ingest_report(warehouse_for(spark, root))


def ingest_json_files(spark: SparkSession, root: str, xg_key: str = XG_KEY) -> DataFrame:
    """Load a folder of the provider's JSON files and report every loaded match: its events and the sum of their xG.

    Later calls rebuild the matches whose files are new, changed or gone since, whatever the files' times. ``xg_key`` is the files' name for a shot's xG.
    """
    wh_root = lasting_dir(spark, "touchline-json", root)
    wh = follow_single_files(spark, read_mirror(spark, root, xg_key), wh_root)
    xg = wh.read("match_events").where("shot_xg is not null").groupBy("match_id").agg(F.sum("shot_xg").cast("double").alias("provider_xg"))
    return ingest_report(wh).join(xg, "match_id", "left").na.fill(0.0, ["provider_xg"])


def load_matches(spark: SparkSession, root: str) -> DataFrame:
    """The matches table written by the load job."""
    return warehouse_for(spark, root).read("matches")


def load_lineups(spark: SparkSession, root: str) -> DataFrame:
    """The lineups table written by the load job."""
    return warehouse_for(spark, root).read("lineups")


def load_match_events(spark: SparkSession, root: str) -> DataFrame:
    """The match_events table written by the load job."""
    return warehouse_for(spark, root).read("match_events")


def audit_against_raw(spark: SparkSession, root: str) -> DataFrame:
    """Typed event values of the written table that disagree with their stored source event."""
    return constraints.audit_against_raw(warehouse_for(spark, root).read("match_events"))


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Totals of the load: loaded, rejected and unloadable matches, event and line-up rows."""
    tables = warehouse_for(spark, root)
    return ingest.load_report(Feeds.read(spark, root), tables.read("matches"), tables.read("lineups"),
                              tables.read("match_events"), tables.read("rejected_matches"))


def season_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per competition-season: listed, loaded, rejected, unloadable matches and loaded events."""
    matches, _, events = loaded_tables(spark, root)
    return ingest.season_load_report(Feeds.read(spark, root), matches, events)


def incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load up to a mid-crawl cut-off, then load the rest incrementally; report the final tables.

    The cut-off is the median fetch time of the events files, so about half of the matches are
    touched by the second run. Later calls take in only files that are new since the last one. The
    report equals that of a single full load.
    """
    wh_root = lasting_dir(spark, "touchline-incremental", root)
    if Warehouse(spark, wh_root).last_commit() is None:
        feeds = Feeds.read(spark, root)
        events_fetches = feeds.feed_files.where(F.col("kind") == "events")
        mid = events_fetches.agg(F.percentile_approx(F.col("fetched_at").cast("double"), 0.5)).first()[0]
        if mid is not None:
            cut = spark.range(1).select(F.lit(mid).cast("timestamp").alias("t")).first()["t"]
            run_ingest(spark, feeds, wh_root, cutoff=cut)
    return ingest_report(follow_folder(spark, root, wh_root))
