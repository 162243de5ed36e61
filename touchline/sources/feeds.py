"""Read the crawler feed tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import FEED_SCHEMAS


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One feed table stored as Parquet at ``{root}/{name}.parquet``, read with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(f"{root}/{name}.parquet")


@dataclass(frozen=True)
class Feeds:
    """The five feed tables of one crawl."""

    catalog: DataFrame
    match_feed: DataFrame
    lineup_feed: DataFrame
    event_feed: DataFrame
    feed_files: DataFrame
    #: Reads only the parts of the feeds that can hold the given matches, where the storage allows it.
    narrow: Callable[[DataFrame], "Feeds"] | None = None

    def narrowed(self, match_ids: DataFrame) -> "Feeds":
        """Feeds with all rows of the given matches, and perhaps of others."""
        return self.narrow(match_ids) if self.narrow else self

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Feeds":
        return cls(
            catalog=read_feed(spark, root, "competition_catalog"),
            match_feed=read_feed(spark, root, "match_feed"),
            lineup_feed=read_feed(spark, root, "lineup_feed"),
            event_feed=read_feed(spark, root, "event_feed"),
            feed_files=read_feed(spark, root, "feed_files"),
        )

    def until(self, cutoff) -> "Feeds":
        """The feeds as they stood at ``cutoff``: only fetches made at or before it."""
        from pyspark.sql import functions as F

        keep = F.col("fetched_at") <= F.lit(cutoff)
        return Feeds(
            catalog=self.catalog,
            match_feed=self.match_feed.filter(keep),
            lineup_feed=self.lineup_feed.filter(keep),
            event_feed=self.event_feed.filter(keep),
            feed_files=self.feed_files.filter(keep),
        )
