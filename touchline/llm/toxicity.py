"""Toxicity by a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

A text's features are the hashed byte n-grams present in it. Each is scaled by the log of how much more often it
is present in toxic than in other texts; a logistic regression on the scaled features weighs them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.ngrams import bucket_slices, ngram_buckets
from touchline.llm.tables import bounded_sample, fold_of, read

SIZES, BITS = (5, 6), 20
#: Labelled texts the classifier is fitted on, at most (about), and n-grams it keeps: those with the clearest ratios.
TRAINING_TEXTS, FEATURES = 6000, 1500
#: Penalty on the squared weights. It and the number of n-grams do best on parts of the training texts left out.
PENALTY = 1e-3
#: From this score on a text counts as toxic.
TOXIC_FROM = 0.3


@dataclass
class ToxicityModel:
    """``weights[bucket]``: log-count ratio times regression weight; 0 for the n-grams that are not kept."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        known = [np.unique(buckets[self.weights[buckets] != 0]) for buckets in bucket_slices(text, SIZES, BITS)]
        present = np.unique(np.concatenate(known)) if known else np.zeros(0, np.int64)
        return float(1 / (1 + np.exp(-np.clip(self.weights[present].sum() + self.bias, -30, 30))))


def regression(rows: np.ndarray, label: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    """Weights and bias of the logistic regression with a penalty on squared weights, by Newton's method to its optimum."""
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    found, keep_small = np.zeros(rows.shape[1]), np.append(np.full(rows.shape[1] - 1, penalty), 1e-9)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        spread = np.maximum(chance * (1 - chance), 1e-9).astype(np.float32)
        slope = rows.T @ (chance - label) / len(label) + keep_small * found
        step = np.linalg.solve((rows * spread[:, None]).T @ rows / len(label) + np.diag(keep_small), slope)
        found -= step
        if np.abs(step).max() < 1e-5:
            break
    return found[:-1], float(found[-1])


def train(texts: list[str], toxic: list[int], penalty: float = PENALTY) -> ToxicityModel:
    """Fit to 0/1 labels. With one class only, every text gets its share of the other one's prior."""
    label, weights = np.array(toxic, float), np.zeros(1 << BITS, np.float32)
    prior = float(np.log((label.sum() + 1) / (len(label) - label.sum() + 1)))
    if len(set(toxic)) < 2:
        return ToxicityModel(weights, prior)
    counts = np.zeros((2, 1 << BITS))
    for text, y in zip(texts, toxic):
        counts[int(y), np.unique(ngram_buckets(text, SIZES, BITS))] += 1
    rates = (counts + 1) / (np.array([[len(label) - label.sum()], [label.sum()]]) + 2)
    ratios = np.log(rates[1] / rates[0])
    clarity = np.abs(rates[1] - rates[0]) / np.sqrt(counts.sum(axis=0) + 1)
    kept = np.sort(np.argsort(-clarity * (np.abs(ratios) > 0.5), kind="stable")[:FEATURES])
    place = np.full(1 << BITS, -1)
    place[kept] = np.arange(len(kept))
    scaled = np.zeros((len(texts), len(kept)), np.float32)
    for row, text in zip(scaled, texts):
        present = place[ngram_buckets(text, SIZES, BITS)]
        row[present[present >= 0]] = 1
    scaled *= ratios[kept].astype(np.float32)
    own, bias = regression(scaled, label, penalty)
    weights[kept] = own * ratios[kept]
    return ToxicityModel(weights, bias)


def fit(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> ToxicityModel:
    """A classifier from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic), or about ``limit`` labelled rows.

    A document with several labels counts as toxic if any says so; null labels, ids and texts are left out.
    """
    marks = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = bounded_sample(marks, "doc_id", limit)
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").toArrow()
    return train(sample["text"].to_pylist(), sample["toxic"].to_pylist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic`` (1 from ``toxic_from`` on, else 0).

    Only ``text`` is read, and read whole; null counts as empty, which has the score of a text without any known
    n-gram. Repeated rows get equal results; columns of these names are replaced. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of a fixed size

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array((shared.value.score(value.as_py() or "") for value in text), pa.float64())

    return docs.withColumn("toxicity", score(F.col("text"))).withColumn("toxic", (F.col("toxicity") >= toxic_from).cast("int"))


def document_toxicity(spark: SparkSession, folder: str, held_out_fold: int = 2) -> DataFrame:
    """Toxicity score of every text of ``documents``; the labels of one fold of four are never trained on."""
    held_out = fold_of(F.col("doc_id"), 4) == held_out_fold
    docs, labels = read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels")
    model = fit(docs, labels.where(~held_out))
    return score_toxicity(docs.withColumn("held_out", held_out), model).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), F.col("toxic").alias("predicted"))
