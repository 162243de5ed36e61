"""The xG model: stratified folds, standardization, out-of-fold logistic regression, coefficients.

The model is an L2 logistic regression that minimizes the summed log loss plus half the squared norm
of the coefficients (intercept free and unpenalized), fitted with Spark MLlib on z-scored features.
MLlib minimizes the *mean* loss plus ``regParam / 2 * ||w||^2``, so ``regParam = 1 / n_train`` gives
the same optimum; MLlib's own standardization is off because the features are already z-scored with
the population deviation of the fitting rows.

Only fold statistics (a count, mean and squared-deviation sum per feature) and the fitted
coefficients reach the Spark driver; the rows stay distributed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.schemas import XG_FEATURES

FOLD_BUCKETS = 256
DEFAULT_SEED = 42


def stratified_folds(features: DataFrame, k: int = 5, seed: int = DEFAULT_SEED, key: str = "id",
                     label: str = "label", buckets: int = FOLD_BUCKETS) -> DataFrame:
    """Assign each row to one of ``k`` shuffled folds that keep the class ratio: id, fold.

    Rows are ordered within their class by a seeded hash of the key (a shuffle that depends only on
    seed and key, never on row order or partitioning). That order is cut into hash-range buckets;
    each bucket is ranked by its own task and shifted by the row count of the lower buckets of its
    class, so the class rank is exact without one task sorting a whole class. fold = rank mod k, so
    fold sizes within a class differ by at most one.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    rows = features.select(key, label, h.alias("h"), F.pmod(h, F.lit(buckets)).alias("b"))
    # Bucket totals: at most 2 * buckets rows, so the prefix window over them is bounded.
    sizes = rows.groupBy(label, "b").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.withColumn("offset", F.coalesce(F.sum("n").over(
        Window.partitionBy(label).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = F.row_number().over(Window.partitionBy(label, "b").orderBy("h", key)) - 1
    ranked = rows.withColumn("local", local).join(sizes.select(label, "b", "offset"), [label, "b"])
    return ranked.select(key, F.pmod(F.col("offset") + F.col("local"), F.lit(k)).cast("int").alias("fold"))


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and scale (population deviation, or 1 for a constant feature)."""

    means: dict[str, float]
    scales: dict[str, float]

    def apply(self, df: DataFrame, cols: list[str] = XG_FEATURES) -> DataFrame:
        out = df
        for c in cols:
            out = out.withColumn(c, (F.col(c) - F.lit(self.means[c])) / F.lit(self.scales[c]))
        return out


def _scaler_from_moments(n: float, means: dict[str, float], m2: dict[str, float]) -> Scaler:
    scales = {}
    for c, s in m2.items():
        sd = (s / n) ** 0.5 if n > 0 else 0.0
        scales[c] = sd if sd > 0 else 1.0
    return Scaler(means, scales)


def fit_scaler(df: DataFrame, cols: list[str] = XG_FEATURES) -> Scaler:
    """Mean and population deviation of each column over ``df`` (one aggregation)."""
    row = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m_{c}") for c in cols],
                 *[F.var_pop(c).alias(f"v_{c}") for c in cols]).first()
    n = row["n"]
    return _scaler_from_moments(n, {c: row[f"m_{c}"] or 0.0 for c in cols},
                                {c: (row[f"v_{c}"] or 0.0) * n for c in cols})


def standardize_features(features: DataFrame, fit_on: DataFrame | None = None,
                         cols: list[str] = XG_FEATURES) -> DataFrame:
    """Z-score the features with the mean and population deviation of ``fit_on`` (default: all rows)."""
    scaler = fit_scaler(features if fit_on is None else fit_on, cols)
    return scaler.apply(features.select("id", *cols), cols)


def fold_scalers(features: DataFrame, folds: DataFrame, k: int, cols: list[str] = XG_FEATURES) -> list[Scaler]:
    """The scaler of each fold's training rows (all other folds), from one grouped aggregation.

    Per-fold counts, means and squared-deviation sums are merged with the parallel-variance formula,
    which stays accurate where the naive sum-of-squares form would cancel.
    """
    rows = (features.join(folds, "id").groupBy("fold")
            .agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m_{c}") for c in cols],
                 *[F.var_pop(c).alias(f"v_{c}") for c in cols]).collect())
    stats = {r["fold"]: r for r in rows}
    out = []
    for f in range(k):
        n, means, m2 = 0.0, {c: 0.0 for c in cols}, {c: 0.0 for c in cols}
        for g, r in stats.items():
            if g == f:
                continue
            nb = float(r["n"])
            for c in cols:
                mb, m2b = r[f"m_{c}"] or 0.0, (r[f"v_{c}"] or 0.0) * nb
                delta = mb - means[c]
                tot = n + nb
                m2[c] = m2[c] + m2b + delta * delta * n * nb / tot
                means[c] = means[c] + delta * nb / tot
            n += nb
        out.append(_scaler_from_moments(n, means, m2))
    return out


def _logistic(n_train: int) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / max(n_train, 1),
                              elasticNetParam=0.0, standardization=False, fitIntercept=True,
                              tol=1e-10, maxIter=1000)


def _assemble(df: DataFrame, cols: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol="features").transform(df)


def out_of_fold_xg(features: DataFrame, folds: DataFrame, k: int = 5, cols: list[str] = XG_FEATURES) -> DataFrame:
    """Score every row with a model fitted (scaler included) on the other folds: id, fold, our_xg."""
    data = features.select("id", "label", *cols).join(folds, "id")
    scalers = fold_scalers(features, folds, k, cols)
    sizes = {r["fold"]: r["n"] for r in folds.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())

    def fit(f: int):
        n_train = total - sizes.get(f, 0)
        if n_train == 0 or sizes.get(f, 0) == 0:
            return None
        train = scalers[f].apply(data.where(F.col("fold") != f), cols)
        return _logistic(n_train).fit(_assemble(train, cols))

    # The k fits are independent Spark jobs; submitting them from threads lets the scheduler run
    # them side by side, as MLlib's own cross-validation does with its parallelism setting.
    with ThreadPoolExecutor(max_workers=k) as pool:
        models = list(pool.map(fit, range(k)))
    scored = None
    for f, model in enumerate(models):
        if model is None:
            continue
        held = _assemble(scalers[f].apply(data.where(F.col("fold") == f), cols), cols)
        part = model.transform(held).select(
            "id", "fold", F.get(vector_to_array("probability"), 1).alias("our_xg"))
        scored = part if scored is None else scored.unionByName(part)
    return scored


def xg_coefficients(spark: SparkSession, features: DataFrame, cols: list[str] = XG_FEATURES) -> DataFrame:
    """Refit on all rows (standardized on all rows); the seven coefficients ascending: feature, coefficient."""
    scaler = fit_scaler(features, cols)
    train = scaler.apply(features.select("label", *cols), cols)
    model = _logistic(train.count()).fit(_assemble(train, cols))
    pairs = [(c, float(v)) for c, v in zip(cols, model.coefficients.toArray())]
    return spark.createDataFrame(pairs, "feature string, coefficient double").orderBy("coefficient", "feature")
