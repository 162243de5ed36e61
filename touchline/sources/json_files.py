"""Read a mirror of the provider's JSON files into the feed tables.

The provider publishes one JSON array per file: ``competitions.json``, ``matches/{competition_id}/
{season_id}.json``, ``events/{match_id}.json`` and ``lineups/{match_id}.json``. These readers turn a
folder holding that layout into the same feed DataFrames the loader consumes, tagging each row with
its path (relative to the folder) and the file's modification time as the fetch time. Files are read
in parallel tasks by Spark's JSON and text sources; nothing passes through the Spark driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.schemas import COMPETITION_CATALOG, LINEUP_FEED, MATCH_FEED
from touchline.sources.feeds import Feeds

XG_KEY = "provider_xg"


def _meta_path() -> F.Column:
    return F.col("_metadata.file_path")


def _meta_time() -> F.Column:
    return F.col("_metadata.file_modification_time")


def _relative(root: str) -> F.Column:
    """The file path relative to ``root`` (``events/123.json``)."""
    return F.regexp_extract(_meta_path(), r"((competitions|matches|events|lineups)(/[^/]+)*\.json)$", 1)


def _json_files(reader: DataFrameReader) -> DataFrameReader:
    """For reading all JSON files below a folder. A pattern in the path would make each file a path to be listed by itself."""
    return reader.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json")


def _body_schema(feed_schema: T.StructType, drop: set[str]) -> T.StructType:
    return T.StructType([f for f in feed_schema.fields if f.name not in drop])


def read_competitions(spark: SparkSession, root: str) -> DataFrame:
    """The catalog of competition-seasons from ``competitions.json``."""
    return (spark.read.schema(COMPETITION_CATALOG).option("multiLine", True).option("mode", "FAILFAST")
            .json(f"{root}/competitions.json"))


def read_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every match element of every ``matches/*/*.json`` file, as match_feed rows."""
    schema = _body_schema(MATCH_FEED, {"source_file", "fetched_at"})
    raw = (_json_files(spark.read).schema(schema).option("multiLine", True).option("mode", "FAILFAST")
           .json(f"{root}/matches"))
    return raw.select(*[
        _relative(root).alias("source_file") if f.name == "source_file"
        else _meta_time().alias("fetched_at") if f.name == "fetched_at"
        else F.col(f.name)
        for f in MATCH_FEED.fields])


def read_lineups(spark: SparkSession, root: str) -> DataFrame:
    """Every team entry of every ``lineups/*.json`` file, as lineup_feed rows (match id from the name)."""
    schema = _body_schema(LINEUP_FEED, {"match_id", "source_file", "fetched_at"})
    raw = (_json_files(spark.read).schema(schema).option("multiLine", True).option("mode", "FAILFAST")
           .json(f"{root}/lineups"))
    return raw.select(
        F.regexp_extract(_meta_path(), r"/([0-9]+)\.json$", 1).cast("bigint").alias("match_id"),
        _relative(root).alias("source_file"), _meta_time().alias("fetched_at"),
        "team_id", "team_name", "lineup")


def read_events(spark: SparkSession, root: str, xg_key: str = XG_KEY) -> DataFrame:
    """Every element of every ``events/*.json`` file, kept whole as JSON text, as event_feed rows.

    A file that is not a JSON array (for example a truncated download) yields one row holding the
    whole text, so the load gate quarantines it and rejects the match instead of losing it silently.
    An empty array yields no rows. ``xg_key`` is the name that the files give a shot's xG; in the rows
    it is ``provider_xg``.
    """
    files = _json_files(spark.read).text(f"{root}/events", wholetext=True).select(
        F.regexp_extract(_meta_path(), r"/([0-9]+)\.json$", 1).cast("bigint").alias("match_id"),
        _relative(root).alias("source_file"), _meta_time().alias("fetched_at"),
        "value", F.from_json("value", "array<string>").alias("elements"))
    elements = F.coalesce(F.col("elements"), F.array(F.col("value")))
    if xg_key != XG_KEY:
        key = rf'"{re.escape(xg_key)}"(\s*:)'
        elements = F.transform(elements, lambda body: F.regexp_replace(body, key, f'"{XG_KEY}"$1'))
    return files.select("match_id", "source_file", "fetched_at", F.posexplode(elements).alias("element", "body"))


def read_file_listing(spark: SparkSession, root: str) -> DataFrame:
    """One row per file of the mirror (kind, ids from the path, modification time, size), as feed_files rows.

    Only file metadata is read; the binary-file source skips the content column when it is not selected.
    """
    files = (_json_files(spark.read.format("binaryFile"))
             .load(root).select("path", "length", "modificationTime"))
    rel = F.regexp_extract("path", r"((competitions|matches|events|lineups)(/[^/]+)*\.json)$", 1)
    kind = F.regexp_extract(rel, r"^([a-z]+)", 1)
    parts = F.split(F.regexp_replace(rel, r"\.json$", ""), "/")
    return files.where(rel != "").select(
        rel.alias("path"), kind.alias("kind"),
        F.when(kind == "matches", F.get(parts, 1).cast("bigint")).alias("competition_id"),
        F.when(kind == "matches", F.get(parts, 2).cast("bigint")).alias("season_id"),
        F.when(kind.isin("events", "lineups"), F.get(parts, 1).cast("bigint")).alias("match_id"),
        F.col("modificationTime").alias("fetched_at"), F.col("length").alias("size_bytes"))


def read_mirror(spark: SparkSession, root: str, xg_key: str = XG_KEY) -> Feeds:
    """All five feeds of a folder of provider JSON files."""
    return Feeds(catalog=read_competitions(spark, root), match_feed=read_matches(spark, root),
                 lineup_feed=read_lineups(spark, root), event_feed=read_events(spark, root, xg_key),
                 feed_files=read_file_listing(spark, root))
