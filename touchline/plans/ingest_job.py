"""The load job: feeds in, typed tables out, replacing each (re)loaded match's rows.

A run reads the feeds up to a cut-off time, plans the load (see :mod:`touchline.operators.ingest`)
and writes the tables as a new committed snapshot. After the first run only *touched* matches are
rebuilt: matches with a fetch newer than the previous cut-off, plus any tied to them by a shared
event id (which can change their gate outcome). Every other match keeps its previous rows, so the
result equals a full load over all rows while untouched matches are never re-parsed, and only the
partitions holding rebuilt matches are rewritten. A rerun with the same cut-off changes nothing.

Feeds stored as folders are followed by file instead: each commit records the files it has taken in, and
the next run rebuilds the matches named in files that are new, whatever their fetch times.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.ingest import (
    Load, bad_events, build_load, id_key, loaded_report, normalize_events, with_parsed_body, without_copies,
)
from touchline.plans.warehouse import PART, PARTITIONS, Warehouse, cutoff_of, latest_fetch_time, season_key
from touchline.schemas import FEED_SCHEMAS
from touchline.sources.feeds import Feeds

GROWING_FEEDS = ["match_feed", "lineup_feed", "event_feed", "feed_files"]
# Bumped whenever the stored table layout changes, so an older warehouse is never read back.
WAREHOUSE_FORMAT = 6

# A derived table kept per match: name -> function(load) giving rows keyed by match_id.
Derived = Callable[[Load], DataFrame]
# Materializes a DataFrame.
Pin = Callable[[DataFrame], DataFrame]

# Large tables are clustered by match when written, so readers prune row groups by match_id;
# the per-match reports are small and written as they come. Events come in the order of their match and element already:
# an order by index would sort their bodies again.
TABLE_KEYS = {
    "rejected_ids": ["match_id"],
    "lineups": ["match_id", "player_id"],
    "match_events": ["match_id"],
}


def shared_base(spark: SparkSession) -> str:
    """The shared folder that jobs write under: ``spark.checkpoint.dir``, else the session's checkpoint
    folder, else one in the SQL warehouse, which then also becomes the checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the shared folder."""
    return f"{shared_base(spark)}/{name}-{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, name: str, feeds_root: str) -> str:
    """The folder under the shared folder that every run of one job over one feeds folder uses.

    A feed that is a single file can only be replaced, not added to, so its size and time count as well.
    """
    single = [f"{path}:{stamp}" for path, stamp in feed_listing(spark, feeds_root).items() if path.count("/") == 0]
    root = feeds_root if "://" in feeds_root else os.path.abspath(feeds_root)
    key = hashlib.sha1("|".join([root.rstrip("/"), f"format={WAREHOUSE_FORMAT}", *single]).encode()).hexdigest()[:16]
    return f"{shared_base(spark)}/{name}-{key}"


def feed_listing(spark: SparkSession, feeds_root: str) -> dict[str, str]:
    """Size and modification time of every file of the four growing feeds, by its path below the feeds folder."""
    found = {}
    for name in GROWING_FEEDS:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{feeds_root}/{name}.parquet")
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            continue
        top = fs.getFileStatus(path).getPath().toString()
        files = fs.listFiles(path, True)
        while files.hasNext():
            status = files.next()
            below = status.getPath().toString()[len(top):]
            if not any(part.startswith(("_", ".")) for part in below.split("/")):
                found[f"{name}.parquet{below}"] = f"{status.getLen()}:{status.getModificationTime()}"
    return found


def pin_rows(spark: SparkSession):
    """Materialize a DataFrame in the shared checkpoint folder, cutting its lineage."""
    shared_base(spark)
    return lambda df: df.checkpoint(eager=True)


def touched_matches(feeds: Feeds, since: dt.datetime) -> DataFrame:
    """Matches with an events, line-up or match-list fetch after ``since``."""
    after = F.col("fetched_at") > F.lit(since)
    ids = [
        feeds.feed_files.where(after & F.col("kind").isin("events", "lineups") & F.col("match_id").isNotNull())
        .select("match_id"),
        feeds.lineup_feed.where(after).select("match_id"),
        feeds.match_feed.where(after).select("match_id"),
    ]
    return ids[0].unionByName(ids[1]).unionByName(ids[2]).distinct()


@contextmanager
def kept_rows(spark: SparkSession):
    """A function that keeps a DataFrame as files in the shared folder until the block ends.

    Unlike a checkpoint's, the size of files is known to the planner, so small tables are broadcast to large ones.
    """
    folder = shared_dir(spark, "touchline-load")

    def keep(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def load_tables(load: Load) -> dict[str, DataFrame]:
    """Every table the load keeps, each keyed by match_id; of those in ``FINISH`` the rows that it takes."""
    return {
        "matches": load.matches,
        "lineups": load.lineups,
        "match_events": load.loaded_rows,
        "quarantine": load.to_quarantine,
        "rejected_matches": load.rejected,
        "rejected_ids": load.rejected_ids,
    }


def typed_events(rows: DataFrame) -> DataFrame:
    """Rows of ``match_events`` from the feed's rows of whole partitions: copies go and bodies are parsed where they are written."""
    return normalize_events(with_parsed_body(without_copies(rows, PART, "match_id", "element")), PART)


# Tables made where they are written, when all rows of a match are in one place, so that bodies move once.
FINISH = {
    "match_events": typed_events,
    "quarantine": lambda rows: bad_events(rows, PART),
    "rejected_ids": lambda rows: rows.distinct().drop("element"),
}


def known_event_ids(wh: Warehouse) -> DataFrame | None:
    """match_id, lid: lower-cased ids of the current rows that the last commit covers, of loaded and rejected matches."""
    loaded, rejected = wh.read("match_events"), wh.read("rejected_ids")
    return None if rejected is None else loaded.select("match_id", F.col("id").alias("lid")).unionByName(rejected.where("lid is not null"))


def scoped_update(spark: SparkSession, wh: Warehouse, feeds: Feeds, touched: DataFrame, pin: Pin) -> tuple[DataFrame, Load]:
    """The matches to rebuild and their load.

    Only the touched matches' event bodies are parsed. The duplicate-id test still spans all matches
    through the committed tables; an untouched match that shares an id with a
    touched match (before or after its update) can change its gate outcome, so it joins the scope,
    and this repeats until no further match is drawn in. Every other match keeps its rows.
    """
    old_ids = known_event_ids(wh)
    old_keys = old_ids.select("match_id", id_key(F.col("lid")).alias("id_key"))
    scope = pin(touched.select("match_id").distinct())
    while True:
        load = build_load(feeds.narrowed(scope), pin=pin, scope=scope, known_ids=old_ids.join(scope, "match_id", "left_anti"))
        scope_keys = load.id_keys.unionByName(old_keys.join(scope, "match_id", "left_semi")).select("id_key")
        extra = old_keys.join(scope, "match_id", "left_anti").join(scope_keys, "id_key", "left_semi").select("match_id").distinct()
        if extra.isEmpty():
            return scope, load
        scope = pin(scope.unionByName(extra).distinct())


def apply_feeds(spark: SparkSession, wh: Warehouse, feeds: Feeds, touched: DataFrame | None,
                cutoff: dt.datetime | None = None, derived: dict[str, Derived] | None = None,
                files: dict[str, str] | None = None) -> int:
    """Commit the load of ``feeds``: complete on the first run, else rebuilding only ``touched`` matches.

    Derived tables are made of the tables as written.
    """
    with kept_rows(spark) as pin:
        scope = None
        if wh.last_commit() is None or touched is None or known_event_ids(wh) is None:
            load = build_load(feeds, pin=pin)
        else:
            scope, load = scoped_update(spark, wh, feeds, touched, pin)

        def derive(written: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
            loaded = replace(load, **{name: written(name) for name in ("matches", "lineups", "match_events")})
            return {name: table(loaded) for name, table in (derived or {}).items()}

        return wh.commit(load_tables(load), season_key(feeds.match_feed), cutoff, TABLE_KEYS, scope=scope, files=files,
                         finish=FINISH, derive=derive)


def run_ingest(spark: SparkSession, feeds: Feeds, warehouse_root: str, cutoff: dt.datetime | None = None) -> int:
    """Load the feeds up to ``cutoff`` (default: the newest fetch) into the warehouse; returns the snapshot."""
    wh = Warehouse(spark, warehouse_root)
    prev = wh.last_commit()
    prev_cut = cutoff_of(prev)
    cutoff = cutoff or latest_fetch_time(feeds)
    if prev is not None and prev_cut is not None and cutoff is not None and cutoff <= prev_cut:
        return prev["snapshot"]
    view = feeds.until(cutoff) if cutoff is not None else feeds
    touched = touched_matches(view, prev_cut) if prev_cut is not None else None
    return apply_feeds(spark, wh, view, touched, cutoff)


def matches_in(spark: SparkSession, feeds_root: str, files: Iterable[str]) -> DataFrame:
    """Matches named in the given files of a feeds folder (paths as in :func:`feed_listing`)."""
    found = spark.createDataFrame([], "match_id long")
    for name in GROWING_FEEDS:
        own = [f"{feeds_root}/{file}" for file in files if file.split("/")[0] == f"{name}.parquet"]
        if own:
            found = found.unionByName(spark.read.schema(FEED_SCHEMAS[name]).parquet(*own).select("match_id"))
    return found.where("match_id is not null").distinct()


def follow_folder(spark: SparkSession, feeds_root: str, warehouse_root: str) -> Warehouse:
    """Bring a warehouse up to date with the files of a feeds folder.

    Files that are new since the last commit make their matches be rebuilt; if a file that was taken in has
    changed or gone, everything is loaded anew; with neither, nothing is done.
    """
    wh, files = Warehouse(spark, warehouse_root), feed_listing(spark, feeds_root)
    prev, feeds = wh.last_commit(), Feeds.read(spark, feeds_root)
    taken = (prev or {}).get("files")
    if taken == files:
        return wh
    touched = None
    if taken is not None and all(files.get(file) == stamp for file, stamp in taken.items()):
        touched = matches_in(spark, feeds_root, files.keys() - taken.keys())
    elif taken is None and cutoff_of(prev) is not None:
        touched = touched_matches(feeds, cutoff_of(prev))
    apply_feeds(spark, wh, feeds, touched, latest_fetch_time(feeds), files=files)
    return wh


def follow_single_files(spark: SparkSession, feeds: Feeds, warehouse_root: str) -> Warehouse:
    """Bring a warehouse up to date with feeds whose files each hold one match or one season's match list.

    The matches of every file that is new, changed or gone since the last commit are rebuilt, whatever its time.
    """
    with kept_rows(spark) as keep:
        # Files are opened and parsed once; the load goes over their rows several times.
        feeds = replace(feeds, feed_files=keep(feeds.feed_files))
        return _follow_single_files(spark, feeds, warehouse_root, keep)


def _follow_single_files(spark: SparkSession, feeds: Feeds, warehouse_root: str, keep: Pin) -> Warehouse:
    wh = Warehouse(spark, warehouse_root)
    listing = feeds.feed_files.where("kind in ('matches', 'events', 'lineups')").selectExpr(
        "path", "concat(size_bytes, ':', unix_micros(fetched_at)) as stamp")
    files = {r["path"]: r["stamp"] for r in listing.collect()}
    taken = (wh.last_commit() or {}).get("files")
    if taken == files:
        return wh
    feeds = replace(feeds, **{name: keep(getattr(feeds, name)) for name in ("match_feed", "lineup_feed", "event_feed")})
    touched = None
    if taken is not None:
        changed = spark.createDataFrame([(path,) for path, _ in files.items() ^ taken.items()], "source_file string").distinct()
        own = changed.select(F.regexp_extract("source_file", r"^(?:events|lineups)/([0-9]+)\.json$", 1).alias("id")).where("id <> ''")
        season = F.regexp_replace("source_file", r"^matches/([0-9]+)/([0-9]+)\.json$", "c$1_s$2").alias("season")
        listed, known = feeds.match_feed.select("match_id", "source_file"), wh.read(PARTITIONS)
        # Matches that a changed list no longer names are found by their season, or as listed nowhere.
        parts = [own.select(F.col("id").cast("long").alias("match_id")), listed.join(changed, "source_file").select("match_id"),
                 known.withColumn("season", F.regexp_extract("match_part", "^(.*)_b", 1)).join(changed.select(season), "season").select("match_id"),
                 known.join(listed, "match_id", "left_anti").select("match_id")]
        touched = reduce(DataFrame.unionByName, parts).where("match_id is not null").distinct()
    apply_feeds(spark, wh, feeds, touched, latest_fetch_time(feeds), files=files)
    return wh


def ingest_report(wh: Warehouse) -> DataFrame:
    """One row per loaded match of the committed tables: match_id, home_team, away_team, events."""
    return loaded_report(wh.read("matches"), wh.read("match_events"))
