"""Scoring a probability column against a binary label: log loss, Brier, ROC AUC, calibration.

Exact ROC AUC needs, for every score, the number of negatives below it: a global running sum.
Instead of sorting everything in one task, scores are first reduced to distinct values with their
class counts (map-side combined), split into value-range buckets at approximate quantiles of the
distinct scores, and summed per bucket; a prefix over the (bounded) bucket totals plus a running sum
inside each bucket gives the exact count with every bucket handled by its own task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOG_LOSS_EPS = 1e-15
AUC_BUCKETS = 256
APPROX_AUC_BINS = 10000


def _edges_bucket(score: Column, edges: list[float]) -> Column:
    """Number of edges strictly below the score: a bucket id in 0..len(edges)."""
    arr = F.array(*[F.lit(float(e)) for e in edges]) if edges else F.array().cast("array<double>")
    return F.size(F.filter(arr, lambda e: e < score))


def exact_auc(df: DataFrame, label: str, score: str, buckets: int = AUC_BUCKETS) -> DataFrame:
    """One row: auc = P(random positive outscores random negative), ties counting half; NULL if a class is empty."""
    per_score = df.groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1.0).alias("pos"), F.count_if(F.col(label) != 1.0).alias("neg"))
    probs = [i / buckets for i in range(1, buckets)]
    edges_row = per_score.agg(F.percentile_approx("s", probs, 10 * buckets).alias("e")).first()
    edges = sorted(set(edges_row["e"] or []))
    b = per_score.withColumn("b", _edges_bucket(F.col("s"), edges))
    totals = b.groupBy("b").agg(F.sum("neg").alias("bneg"))
    # Prefix over at most `buckets` rows: negatives in all lower buckets.
    totals = totals.withColumn("neg_before", F.coalesce(
        F.sum("bneg").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    inner = F.coalesce(F.sum("neg").over(
        Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = b.join(totals.select("b", "neg_before"), "b").withColumn("below", F.col("neg_before") + inner)
    agg = ranked.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                     F.sum(F.col("pos") * (F.col("below") + 0.5 * F.col("neg"))).alias("W"))
    return agg.select(F.when((F.col("P") > 0) & (F.col("N") > 0),
                             F.col("W") / (F.col("P") * F.col("N"))).alias("auc"))


def binned_auc(df: DataFrame, label: str, score: str, bins: int = APPROX_AUC_BINS) -> DataFrame:
    """One row: shots, goals and an AUC from scores cut into ``bins`` equal-width bins (ties within a bin half).

    The bin table has at most ``bins`` rows, so its running sum is bounded regardless of input size.
    """
    rng = df.agg(F.min(score).alias("lo"), F.max(score).alias("hi")).first()
    lo, hi = rng["lo"], rng["hi"]
    width = (hi - lo) / bins if lo is not None and hi > lo else 1.0
    lo = lo if lo is not None else 0.0
    bin_col = F.least(F.floor((F.col(score) - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
    per_bin = df.groupBy(bin_col.alias("bin")).agg(
        F.count_if(F.col(label) == 1.0).alias("pos"), F.count_if(F.col(label) != 1.0).alias("neg"))
    below = F.coalesce(F.sum("neg").over(Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    agg = per_bin.withColumn("below", below).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("pos") * (F.col("below") + 0.5 * F.col("neg"))).alias("W"))
    return agg.select(
        (F.coalesce(F.col("P"), F.lit(0)) + F.coalesce(F.col("N"), F.lit(0))).cast("bigint").alias("shots"),
        F.coalesce(F.col("P"), F.lit(0)).cast("bigint").alias("goals"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("W") / (F.col("P") * F.col("N"))).alias("auc"))


def probability_metrics(df: DataFrame, label: str, score: str) -> DataFrame:
    """One row: shots, goals, log_loss (clipped), brier, auc (exact) and total_xg of ``score``."""
    q = F.least(F.greatest(F.col(score), F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    y = F.col(label)
    loss = -(y * F.ln(q) + (1 - y) * F.ln(1 - q))
    base = df.agg(
        F.count(F.lit(1)).alias("shots"), F.count_if(y == 1.0).alias("goals"),
        F.avg(loss).alias("log_loss"), F.avg(F.pow(F.col(score) - y, 2)).alias("brier"),
        F.sum(score).alias("total_xg"))
    auc = exact_auc(df, label, score)
    # Two single-row aggregates folded into one row without a join: union with tags, then pick per column.
    cols = ["shots", "goals", "log_loss", "brier", "auc", "total_xg"]
    a = base.select(*[F.col(c).cast("double").alias(c) for c in ["shots", "goals", "log_loss", "brier"]],
                    F.lit(None).cast("double").alias("auc"), F.col("total_xg").cast("double"))
    b = auc.select(*[F.lit(None).cast("double").alias(c) for c in ["shots", "goals", "log_loss", "brier"]],
                   F.col("auc").cast("double"), F.lit(None).cast("double").alias("total_xg"))
    out = a.unionByName(b).agg(*[F.max(c).alias(c) for c in cols])
    return out.select(F.coalesce(F.col("shots"), F.lit(0)).cast("bigint").alias("shots"),
                      F.coalesce(F.col("goals"), F.lit(0)).cast("bigint").alias("goals"),
                      "log_loss", "brier", "auc", F.coalesce("total_xg", F.lit(0.0)).alias("total_xg"))


def _calibrate(df: DataFrame, label: str, score: str, edges: list[float]) -> DataFrame:
    edges = sorted(set(edges))
    bin_col = F.greatest(F.lit(1), _edges_bucket(F.col(score), edges))
    return (df.groupBy(bin_col.cast("int").alias("bin"))
            .agg(F.count(F.lit(1)).alias("shots"), F.avg(score).alias("pred"), F.avg(label).alias("actual")))


def exact_quantiles(df: DataFrame, col: str, parts: int, buckets: int = AUC_BUCKETS) -> list[float]:
    """The exact quantiles 0, 1/parts, ..., 1 of ``col`` with linear interpolation between order statistics (as ``percentile``).

    Spark's exact ``percentile`` holds every value in one aggregation buffer. Here values are first
    reduced to distinct values with counts (map-side combined, so a hot value is one row), cut into
    value-range buckets at approximate quantiles, and counted per bucket; the Spark driver receives only the
    bucket counts (bounded by ``buckets``) to find the bucket of each wanted rank, and a running count
    inside those buckets alone finds the order statistics. Ranks are whole-number fractions, so a
    quantile that falls on a value is that value.
    """
    per_value = df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("double").alias("v")).agg(
        F.count(F.lit(1)).alias("c"))
    edges_row = per_value.agg(F.percentile_approx("v", [i / buckets for i in range(1, buckets)],
                                                  10 * buckets).alias("e")).first()
    edges = sorted(set(edges_row["e"] or []))
    b = per_value.withColumn("b", _edges_bucket(F.col("v"), edges))
    sizes = {r["b"]: r["n"] for r in b.groupBy("b").agg(F.sum("c").alias("n")).collect()}
    n = sum(sizes.values())
    if n == 0:
        return []
    offsets, acc = {}, 0
    for k in sorted(sizes):
        offsets[k] = acc
        acc += sizes[k]
    wanted = {}
    for i in range(parts + 1):
        rank, rest = divmod(i * (n - 1), parts)
        for r in {rank, rank + (rest > 0)}:
            k = max(k for k in offsets if offsets[k] <= r)
            wanted[r] = (k, r - offsets[k])
    spark = df.sparkSession
    targets = spark.createDataFrame([(r, k, loc) for r, (k, loc) in wanted.items()], "r long, b int, loc long")
    running = b.join(targets.select("b").distinct(), "b", "left_semi").withColumn(
        "upto", F.sum("c").over(Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)))
    hits = (running.join(targets, "b")
            .where((F.col("loc") >= F.col("upto") - F.col("c")) & (F.col("loc") < F.col("upto")))
            .select("r", "v").collect())
    value = {h["r"]: h["v"] for h in hits}
    out = []
    for i in range(parts + 1):
        rank, rest = divmod(i * (n - 1), parts)
        low = value[rank]
        out.append(low + (value[rank + 1] - low) * rest / parts if rest else low)
    return out


def calibration_table(df: DataFrame, label: str, score: str, bins: int = 10) -> DataFrame:
    """Decile calibration with exact, linearly interpolated quantile edges; right-closed bins.

    bin = number of distinct edges strictly below the score, at least 1; empty bins are dropped.
    """
    edges = exact_quantiles(df, score, bins)
    return _calibrate(df, label, score, edges).orderBy("bin")


def calibration_table_approx(df: DataFrame, label: str, score: str, bins: int = 10,
                             accuracy: int = 10000) -> DataFrame:
    """Decile calibration with approximate interior edges (rank error about n / accuracy) and exact ends.

    Returns bin, lower_edge, upper_edge, shots, pred and actual, with exact means over each bin.
    """
    probs = [i / bins for i in range(1, bins)]
    row = df.agg(F.min(score).alias("lo"), F.max(score).alias("hi"),
                 F.percentile_approx(score, probs, accuracy).alias("mid")).first()
    if row["lo"] is None:
        edges: list[float] = []
    else:
        edges = sorted(set([float(row["lo"]), float(row["hi"])] + [float(e) for e in row["mid"]]))
    out = _calibrate(df, label, score, edges)
    arr = F.array(*[F.lit(e) for e in edges]) if edges else F.array().cast("array<double>")
    return out.select("bin", F.get(arr, F.col("bin") - 1).alias("lower_edge"), F.get(arr, F.col("bin")).alias("upper_edge"),
                      "shots", "pred", "actual").orderBy("bin")
