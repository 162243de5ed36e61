"""Does an xG model carry over to competitions that it has not seen?"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.evaluation import LOG_LOSS_EPS
from touchline.operators.model import fit_scaler, fold_scalers
from touchline.schemas import XG_FEATURES

#: Newton's method ends when no coefficient moves by more.
SETTLED = 1e-10
SIZE = len(XG_FEATURES) + 1


def logistic_sums(rows: DataFrame, weights: np.ndarray) -> dict[int, np.ndarray]:
    """Loss, slope and curvature of the log loss for the model of each fold over the rows of all other folds.

    All models are evaluated in one pass over ``rows`` (fold, label and features); a task sends one line per model.
    """
    names = ["fold", "loss", *[f"s{i}" for i in range(SIZE + SIZE * SIZE)]]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(weights), 1 + SIZE + SIZE * SIZE))
        for batch in batches:
            x = np.column_stack([np.ones(len(batch)), batch[XG_FEATURES].to_numpy(float)])
            y, fold = batch["label"].to_numpy(float), batch["fold"].to_numpy()
            for k, w in enumerate(weights):
                other = fold != k
                a, b = x[other], y[other]
                z = a @ w
                p = 1 / (1 + np.exp(-z))
                total[k, 0] += (np.logaddexp(0, z) - b * z).sum()
                total[k, 1:SIZE + 1] += a.T @ (p - b)
                total[k, SIZE + 1:] += ((a * (p * (1 - p))[:, None]).T @ a).ravel()
        yield pd.DataFrame(np.column_stack([np.arange(len(weights)), total]), columns=names)

    parts = rows.select("fold", "label", *XG_FEATURES).mapInPandas(add_up, ", ".join(f"{n} double" for n in names))
    return {int(r["fold"]): np.array(r[1:]) for r in parts.groupBy("fold").agg(*[F.sum(n).alias(n) for n in names[1:]]).collect()}


def fit_without_each_fold(rows: DataFrame, penalties: np.ndarray) -> np.ndarray:
    """Coefficients (intercept first) of one logistic model per fold, fitted on all other folds, by damped Newton steps.

    ``penalties`` weigh half the squares of each model's coefficients. A step that raises the loss is halved.
    """
    at, best = np.zeros(penalties.shape), np.full(len(penalties), np.inf)
    tried, step = at.copy(), np.zeros(penalties.shape)
    while True:
        sums = logistic_sums(rows, tried)
        for k, s in sums.items():
            loss = s[0] + (penalties[k] * tried[k] ** 2).sum() / 2
            if loss <= best[k] * (1 + 1e-12):
                at[k], best[k] = tried[k], loss
                slope, curve = s[1:SIZE + 1] + penalties[k] * at[k], s[SIZE + 1:].reshape(SIZE, SIZE) + np.diag(penalties[k])
                step[k] = -np.linalg.lstsq(curve, slope, rcond=None)[0]
            else:
                step[k] /= 2
        tried = at + step
        if not sums or np.abs(step).max() <= SETTLED:
            return tried


def xg_across_competitions(modelled: DataFrame, matches: DataFrame) -> DataFrame:
    """Each competition's shots scored by an xG model of all other competitions, beside the vendor's xG.

    Columns: competition_id, shots, goals, own_xg, provider_xg, own_log_loss, provider_log_loss. A competition is left out
    if the others' shots are all goals or all misses. The models of all competitions are fitted together, so the number
    of passes over the shots doesn't grow with that of competitions.
    """
    spark = modelled.sparkSession
    shots = modelled.select("id", "match_id", "label", "provider_xg", *XG_FEATURES).join(matches.select("match_id", "competition_id"), "match_id").checkpoint()
    # One row per competition of the catalog.
    per = shots.groupBy("competition_id").agg(F.count("*").alias("n"), F.sum("label").alias("goals")).orderBy("competition_id").collect()
    n, goals = sum(r["n"] for r in per), sum(r["goals"] for r in per)
    able = [r["competition_id"] for r in per if 0 < goals - r["goals"] < n - r["n"]]
    numbers = spark.createDataFrame([(r["competition_id"], able.index(r["competition_id"]) if r["competition_id"] in able else len(able) + i) for i, r in enumerate(per)],
                                    "competition_id long, fold int")
    scaler = fit_scaler(shots)
    rows = scaler.apply(shots).join(F.broadcast(numbers), "competition_id").checkpoint()
    # Coefficients are penalized as for features scaled by each model's own rows.
    penalties = np.array([[0.0, *[s.scales[c] ** 2 for c in XG_FEATURES]] for s in fold_scalers(rows.drop("fold"), rows.select("id", "fold"), len(able))]).reshape(-1, SIZE)
    weights = fit_without_each_fold(rows, penalties) if able else penalties
    models = spark.createDataFrame([(k, w.tolist()) for k, w in enumerate(weights)], "fold int, w array<double>")
    score = F.col("w")[0]
    for i, c in enumerate(XG_FEATURES, 1):
        score = score + F.col("w")[i] * F.col(c)
    clipped = lambda p: F.least(F.greatest(F.col(p), F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    loss = lambda p: F.avg(-F.ln(F.when(F.col("label") == 1.0, clipped(p)).otherwise(1 - clipped(p))))
    scored = rows.join(F.broadcast(models), "fold").withColumn("own_xg", 1 / (1 + F.exp(-score)))
    return scored.groupBy("competition_id").agg(
        F.count("*").alias("shots"), F.count_if(F.col("label") == 1.0).alias("goals"), F.sum("own_xg").alias("own_xg"), F.sum("provider_xg").alias("provider_xg"),
        loss("own_xg").alias("own_log_loss"), loss("provider_xg").alias("provider_log_loss"))
