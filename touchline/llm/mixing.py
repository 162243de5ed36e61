"""Mix the sources of a corpus to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.tables import packed, pinned, read, unpacked, word_count

#: No source is repeated more often than this.
MAX_REPEATS = 3
#: The targets of so many sources are sent to all tasks; with more, documents are moved to them.
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weight: Column | None = None, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target size of each source.

    ``sizes`` has one row per source: ``source``, ``source_size``. All sizes together are shared out by
    ``weight`` (by default 1, 2, 3, 1, 2, 3, ... over the sources in code-point order, null last). A target
    stops at ``max_repeats`` times the source's size and the excess goes to the others by weight. The targets
    are therefore min(limit, level * weight) for one common level, found by going through the sources by
    limit / weight. The windows without a partition run over this one-row-per-source table only.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.col("_at") % 3 + 1 if weight is None else weight
    limits = (sizes.withColumn("_at", F.row_number().over(in_order) - 1)
              .withColumn("_weight", weight.cast("double"))
              .withColumn("_limit", (F.col("source_size") * max_repeats).cast("double"))
              .withColumn("_fills_at", F.col("_limit") / F.col("_weight")))
    rising = Window.orderBy("_fills_at", "_at")
    before, onward = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    everything = rising.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything)
    levels = limits.withColumn(
        "_level", (total - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(onward))
    level = F.first(F.when(F.col("_level") <= F.col("_fills_at"), F.col("_level")), ignorenulls=True).over(everything)
    target = F.least("_limit", F.coalesce(level * F.col("_weight"), F.col("_limit")))
    return levels.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, seed: int = 7, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` with ``_size``, ``_source_size``, ``_target`` and ``_copies``, the times the mix takes a document.

    A source's repetition rate is its target over its size. Each document is taken floor(rate) times, and once
    more with probability equal to the rest, drawn from a hash of seed, doc_id and text, so reruns agree and a
    lost task repeats its draws. Sizes are summed before the shuffle, so a dominant source is no hot key.

    Null or empty texts have size 0; a null source is a source of its own. Repeated rows are drawn alike. An
    empty table gives an empty result; further columns of ``docs`` pass through.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) / float(1 << 52)
    # Drawn before the join, so that texts need not be moved for it where only counts are asked for.
    sized = docs.withColumn("_size", word_count(F.col("text"))).withColumn("_draw", draw)
    totals = sized.groupBy("source").agg(F.sum("_size").alias("source_size"))
    targets = source_targets(totals, max_repeats=max_repeats).select(
        F.col("source").alias("_source"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"))
    targets = pinned(targets)
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    rate = F.when(F.col("_source_size") > 0, F.col("_target") / F.col("_source_size")).otherwise(0.0)
    return (sized.join(targets, sized["source"].eqNullSafe(targets["_source"]), "left").drop("_source")
            .withColumn("_copies", (F.floor(rate) + (F.col("_draw") < rate - F.floor(rate)).cast("long")).cast("long")).drop("_draw"))


def mixed_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mixed corpus: every document as many times as the mix takes it, with the columns of ``docs``."""
    copies = F.explode(F.sequence(F.lit(1), F.col("_copies")))
    mixed = mix(packed(docs, "doc_id", "text", "source"), seed).where("_copies > 0")
    return unpacked(mixed.select("text", "_row", copies), docs)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document of ``documents``."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    return mix(docs).select(
        "doc_id", "source", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), (F.col("_copies") * F.col("_size")).alias("taken"), F.col("_copies").alias("copies"))
