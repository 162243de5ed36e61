"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.tables import pinned


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node that has a link to another; ``root`` is the smallest node of its component.

    ``links`` has the columns ``a`` and ``b``; direction and repeats don't matter. Each round hangs every node's
    neighbours onto its smallest neighbour, first those above it, then those below, until all hang on their root.
    Rounds grow with the logarithm of the longest chain. Minima are taken before the shuffle, and each round is
    pinned, so a lost executor costs one round at most.
    """
    kept = pinned(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    state = None
    while True:
        both = kept.unionByName(kept.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        above = (both.join(least, "high").where("low > high")
                 .select(F.col("low").alias("high"), F.least("high", "least").alias("low")).distinct())
        least = above.groupBy("high").agg(F.min("low").alias("least"))
        below = above.join(least, "high").select(F.explode(F.array(
            F.struct(F.col("high"), F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("link"))
        kept = pinned(below.select("link.*").where("high <> low").distinct())
        # Two sums over the links tell whether a round changed them.
        mixed = F.pmod(F.xxhash64("high", "low"), F.lit(1 << 40))
        before, state = state, tuple(kept.agg(F.count("*"), F.sum(mixed)).first())
        if state == before or not state[0]:
            break
    roots = kept.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return kept.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(roots)
