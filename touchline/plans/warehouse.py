"""Where the load job keeps its tables: Parquet partitions of a few dozen matches, committed by a record.

Parquet files cannot be updated in place, and replacing one match's rows means rewriting the files
that hold them. Every table row belongs to a match, and every match to the competition-season of its
first listing, so each table is stored partitioned by that season and, within it, by a hash of the match.
A run writes only the partitions that hold a touched match into a new numbered snapshot directory, then
writes a small commit record naming, for every table, the snapshot that holds each live partition. All other
partitions are carried forward unchanged (the record points at their earlier snapshot), so a run over one new
match rewrites a part of one season rather than the whole history.

Readers only see committed snapshots: a run that stops half-way, in the tables or in the record, leaves the
previous state readable. Every attempt writes under a name of its own, which its record gives, so attempts
never mix, stopped or running at once. All paths are
under one root that should live on shared storage (the cluster's checkpoint or warehouse folder).
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
PART = "season"
# The per-match partition map is itself a table (one row per match), rewritten whole each run.
PARTITIONS = "match_partitions"
#: Parts that a season's matches are divided into; a change of one match rewrites one of them.
MATCH_BUCKETS = 8

#: From the rows of whole partitions, with their partition, to the rows to write.
Finish = Callable[[DataFrame], DataFrame]


def season_key(match_feed: DataFrame) -> DataFrame:
    """match_id -> partition value: the competition-season of the match's earliest listing and the match's bucket."""
    first = (match_feed.where(F.col("match_id").isNotNull()).groupBy("match_id")
             .agg(F.min_by(F.struct(F.col("competition.competition_id").alias("c"),
                                    F.col("season.season_id").alias("s")), "fetched_at").alias("k")))
    bucket = F.pmod(F.xxhash64("match_id"), F.lit(MATCH_BUCKETS))
    return first.select("match_id", F.format_string("c%s_s%s_b%s", F.col("k.c"), F.col("k.s"), bucket).alias(PART))


class Warehouse:
    """Tables of one load pipeline under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _subdirs(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def last_commit(self) -> dict | None:
        """The latest complete commit record (snapshot number, cut-off, tables), or None before the first run."""
        for name in sorted(self._subdirs(f"{self.root}/{COMMITS}"), reverse=True):
            row = self.spark.read.schema("value string").text(f"{self.root}/{COMMITS}/{name}").first()
            if row is not None:  # else the run stopped while writing it
                return json.loads(row["value"])
        return None

    def snapshot_path(self, table: str, snapshot: str) -> str:
        return f"{self.root}/{table}/snapshot={snapshot}"

    def read(self, table: str, partitions: list[str] | None = None) -> DataFrame | None:
        """The committed version of ``table`` (optionally only some partitions); None if never written."""
        commit = self.last_commit()
        if commit is None or table not in commit["tables"]:
            return None
        return self._rows(commit["tables"][table], table, partitions).drop(PART)

    def _write(self, name: str, df: DataFrame, snap: str, keys: list[str], finish: Finish | None = None) -> dict:
        # One file for each partition, with each match's rows together, so readers prune row groups by match_id.
        out = df.repartition(PART)
        out = (finish(out) if finish else out).sortWithinPartitions(PART, *keys)
        out.write.mode("append").option("compression", "zstd").partitionBy(PART).parquet(self.snapshot_path(name, snap))
        written = [d.split("=", 1)[1] for d in self._subdirs(self.snapshot_path(name, snap)) if d.startswith(f"{PART}=")]
        return {"schema": out.drop(PART).schema.json(), "parts": {p: snap for p in written}}

    def _rows(self, entry: dict, table: str, partitions: list[str] | None = None) -> DataFrame:
        """Rows of the table that a record's ``entry`` describes (optionally only some partitions), with their partition."""
        schema = T.StructType.fromJson(json.loads(entry["schema"])).add(PART, "string")
        parts = entry["parts"] if partitions is None else {p: v for p, v in entry["parts"].items() if p in partitions}
        if not parts:
            return self.spark.createDataFrame([], schema)
        found = None
        for snap in sorted(set(parts.values())):
            top = self.snapshot_path(table, snap)
            rows = self.spark.read.schema(schema).option("basePath", top).parquet(*[f"{top}/{PART}={p}" for p, v in sorted(parts.items()) if v == snap])
            found = rows if found is None else found.unionByName(rows)
        return found

    def commit(self, tables: dict[str, DataFrame], keys: DataFrame, cutoff: dt.datetime | None,
               sort_by: dict[str, list[str]], scope: DataFrame | None = None,
               files: dict[str, str] | None = None, finish: dict[str, Finish] | None = None,
               derive: Callable[[Callable[[str], DataFrame]], dict[str, DataFrame]] | None = None) -> int:
        """Write the next snapshot and record it. Returns the snapshot number.

        ``tables`` hold rows keyed by match_id; ``keys`` maps match_id to its partition. With
        ``scope`` (match_id), ``tables`` hold only the scope's new rows: the partitions that held or now
        hold a scope match are rewritten (their other matches' rows copied over), and every other
        partition is kept where it is, named again by the new record. Without it, ``tables`` are complete.
        ``files`` are the feed files that the snapshot covers.

        ``finish`` makes a table's rows of those given, when all of a match are in one place. ``derive`` gives further
        tables from those written before; it gets a function that reads the new rows of a table by its name.
        """
        prev = self.last_commit()
        number = (prev["snapshot"] + 1) if prev else 1
        snap = f"{number:08d}-{uuid.uuid4().hex[:8]}"
        record_tables = {}
        touched = None
        part_map = keys.select("match_id", PART)
        if scope is not None and prev is not None:
            old_map = self.read(PARTITIONS).withColumnRenamed("match_part", PART)
            new_rows = keys.join(scope, "match_id", "left_semi").select("match_id", PART)
            part_map = old_map.join(scope, "match_id", "left_anti").unionByName(new_rows)
            touched = sorted({r[0] for r in old_map.join(scope, "match_id", "left_semi").select(PART)
                              .unionByName(new_rows.select(PART)).distinct().collect()})
        # The map keeps the partition inside the files too (partitionBy moves the column to the path).
        record_tables[PARTITIONS] = self._write(
            PARTITIONS, part_map.select("match_id", F.col(PART).alias("match_part"), PART), snap, ["match_id"])
        # Read back as files, whose size tells the planner that it can be broadcast.
        part_map = self._rows(record_tables[PARTITIONS], PARTITIONS).select("match_id", PART)

        def write(name: str, df: DataFrame) -> None:
            carried, order, made_of = {}, sort_by.get(name, []), (finish or {}).get(name)
            rows = df.join(part_map, "match_id")
            if touched is not None and name in prev["tables"]:
                old = self._rows(prev["tables"][name], name, touched).drop(PART).join(scope, "match_id", "left_anti").join(part_map, "match_id")
                carried = {p: v for p, v in prev["tables"][name]["parts"].items() if p not in touched}
                if made_of:  # old rows are finished: they get a file of their own in each partition
                    self._write(name, old, snap, order)
                else:
                    rows = old.unionByName(rows)
            entry = self._write(name, rows, snap, order, made_of)
            record_tables[name] = {"schema": entry["schema"], "parts": {**carried, **entry["parts"]}}

        def new_rows_of(name: str) -> DataFrame:
            entry = record_tables[name]
            new = self._rows({**entry, "parts": {p: v for p, v in entry["parts"].items() if v == snap}}, name).drop(PART)
            return new if touched is None else new.join(scope, "match_id", "left_semi")

        for name, df in tables.items():
            write(name, df)
        for name, df in (derive(new_rows_of) if derive else {}).items():
            write(name, df)
        if prev is not None:
            for name, entry in prev["tables"].items():
                record_tables.setdefault(name, entry)
        record = {"snapshot": number, "cutoff": cutoff.isoformat() if cutoff else None, "tables": record_tables,
                  "files": files}
        self.spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1).write.text(
            f"{self.root}/{COMMITS}/{snap}")
        return number


def cutoff_of(commit: dict | None) -> dt.datetime | None:
    if not commit or not commit.get("cutoff"):
        return None
    return dt.datetime.fromisoformat(commit["cutoff"])


def latest_fetch_time(feeds) -> dt.datetime | None:
    """The newest fetch time of the feeds (the natural cut-off of a run).

    Every event-file fetch is listed in the file listing, so the large event feed is not scanned.
    """
    parts = [feeds.match_feed, feeds.lineup_feed, feeds.feed_files]
    u = None
    for p in parts:
        t = p.select(F.max("fetched_at").alias("t"))
        u = t if u is None else u.unionByName(t)
    return u.agg(F.max("t")).first()[0]
