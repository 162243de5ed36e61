"""Continuous loading with Structured Streaming.

The four feeds (match lists, line-ups, event rows, file listing) are read as file streams with their
declared schemas and unioned into one stream whose ``src`` column names the feed. ``foreachBatch`` then, for every micro-batch:

1. lands the batch's rows in a per-source landing folder, under a directory named by the batch id,
   so a batch replayed after a restart overwrites its own landing and nothing is counted twice; below
   it, rows are kept apart by a hash bucket of their match;
2. marks the matches named by the batch as touched;
3. rebuilds only the touched matches (plus any tied to them by a shared event id) from everything
   landed so far in their buckets, replacing their rows in every maintained table, and commits a new snapshot.

Because each match is rebuilt from its latest fetches, fetches may arrive in any order: a late older
fetch touches the match but rebuilds the same rows, a repeated delivery is de-duplicated, and an
empty latest events file clears the match. Progress lives in the stream checkpoint, so a restarted
query resumes at the first uncommitted batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.plans.ingest_job import Derived, apply_feeds
from touchline.plans.warehouse import Warehouse
from touchline.schemas import FEED_SCHEMAS
from touchline.sources.feeds import Feeds

STREAMED = ["match_feed", "lineup_feed", "event_feed", "feed_files"]
LANDING = "_landing"
LANDING_KEYS = T.StructType([T.StructField("batch", T.LongType()), T.StructField("bucket", T.IntegerType())])
# Fixed for the life of a landing folder; a batch reads the buckets of the matches it touches.
MATCH_BUCKETS = 64


def match_bucket() -> Column:
    """The landing bucket of a row's match; rows without a match are in bucket 0."""
    return F.coalesce(F.pmod(F.hash("match_id"), F.lit(MATCH_BUCKETS)), F.lit(0)).alias("bucket")


def envelope_stream(spark: SparkSession, sources: dict[str, tuple[str, str | None]],
                    files_per_trigger: int | None = None) -> DataFrame:
    """The four feeds as one stream: ``src`` names the feed; every feed column is kept (NULL for other feeds).

    ``sources`` maps each feed name to (folder, file-name glob or None): new Parquet files landing in
    the folder are picked up as they arrive.
    """
    parts = None
    for name in STREAMED:
        folder, pattern = sources[name]
        reader = spark.readStream.schema(FEED_SCHEMAS[name])
        if pattern:
            reader = reader.option("pathGlobFilter", pattern)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        df = reader.parquet(folder).withColumn("src", F.lit(name))
        parts = df if parts is None else parts.unionByName(df, allowMissingColumns=True)
    return parts


def is_folder(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(place) and fs.getFileStatus(place).isDirectory()


def feed_folders(spark: SparkSession, root: str) -> dict[str, tuple[str, str | None]]:
    """Stream sources for feeds stored as ``{root}/{name}.parquet``, each a folder of part files or one file."""
    root = root.rstrip("/")
    return {name: (f"{root}/{name}.parquet", None) if is_folder(spark, f"{root}/{name}.parquet") else (root, f"{name}.parquet")
            for name in STREAMED}


class StreamingLoader:
    """Maintains the loaded tables (and derived per-match tables) in a warehouse from an envelope stream."""

    def __init__(self, spark: SparkSession, warehouse_root: str, catalog: DataFrame,
                 derived: dict[str, Derived] | None = None):
        self.spark = spark
        self.wh = Warehouse(spark, warehouse_root)
        self.catalog = catalog
        self.derived = derived or {}

    def landed(self, name: str, buckets: list[int] | None = None, batch_id: int | None = None) -> DataFrame:
        """What has landed so far for one feed (of the given buckets or with one batch), with its declared schema."""
        path = f"{self.wh.root}/{LANDING}/{name}"
        schema = FEED_SCHEMAS[name]
        if not is_folder(self.spark, path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(T.StructType([*schema.fields, *LANDING_KEYS.fields])).parquet(path)
        if buckets is not None:
            rows = rows.where(F.col("bucket").isin(buckets))
        if batch_id is not None:
            rows = rows.where(F.col("batch") == batch_id)
        return rows.select(*schema.fieldNames())

    def feeds(self, match_ids: DataFrame | None = None) -> Feeds:
        """The landed feeds, or those buckets of them that hold the given matches."""
        buckets = None
        if match_ids is not None:
            buckets = [r[0] for r in match_ids.select(match_bucket()).distinct().collect()]
        return Feeds(catalog=self.catalog, narrow=self.feeds, **{name: self.landed(name, buckets) for name in STREAMED})

    def process(self, batch: DataFrame, batch_id: int) -> None:
        for name in STREAMED:
            (batch.where(F.col("src") == name).select(*FEED_SCHEMAS[name].fieldNames(), match_bucket())
             .write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd")
             .partitionBy("bucket").parquet(f"{self.wh.root}/{LANDING}/{name}/batch={batch_id:010d}"))
        # The landed files are read from here on: the batch itself would be read from its source again.
        landed = [self.landed(name, batch_id=batch_id).select("match_id") for name in STREAMED]
        touched = reduce(DataFrame.unionByName, landed).where("match_id is not null").distinct()
        apply_feeds(self.spark, self.wh, self.feeds(), touched, None, self.derived)

    def run(self, stream: DataFrame, checkpoint: str, available_now: bool = True, timeout_s: float | None = None):
        """Run the stream until it has processed everything available (or keep running)."""
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        query = writer.start()
        query.awaitTermination(timeout_s)
        return query
