"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its hashed byte n-grams; a linear softmax on it gives the languages'
probabilities. Both layers are trained by stochastic gradient descent in numpy. Part of the sample is held back
to calibrate the probabilities and the threshold below which a prediction is marked as not accepted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.ngrams import ngram_buckets, ngram_counts
from touchline.llm.tables import bounded_sample, fold_of, read

SIZES, BITS, DIMENSIONS = (2, 3, 4), 15, 16
#: Labelled texts the model is fitted on, at most (about).
TRAINING_TEXTS = 4000
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """``table[bucket]`` is what an n-gram adds to each language's logit, the embedding times the softmax weights."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        """Counts n-grams before adding up, so that a long text takes no more memory than a short one's table."""
        counts = ngram_counts(text, SIZES, BITS)
        used = np.flatnonzero(counts)
        return counts[used] @ self.table[used] / counts.sum() + self.bias

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        return softmax(logits / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def train(texts: list[str], languages: list[str], epochs: int = 5, rate: float = 0.5, accuracy: float = 0.99, seed: int = 1) -> LanguageModel:
    """Fit on four texts of five; the fifth sets the temperature (least log loss) and the threshold.

    The threshold is the lowest probability from which on the held-back predictions reach ``accuracy``.
    """
    names = sorted(set(languages))
    if not names:
        return LanguageModel([UNDETERMINED], np.zeros((1 << BITS, 1), np.float32), np.zeros(1, np.float32))
    label = np.array([names.index(x) for x in languages])
    rng = np.random.default_rng(seed)
    embed = rng.uniform(-1, 1, (1 << BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    weights, bias = np.zeros((DIMENSIONS, len(names)), np.float32), np.zeros(len(names), np.float32)
    order = rng.permutation(len(texts))
    held, fitted = (order[::5], np.delete(order, np.s_[::5])) if len(texts) >= 10 else (order, order)
    grams = {i: np.unique(ngram_buckets(texts[i], SIZES, BITS), return_counts=True) for i in fitted}
    steps = epochs * len(fitted)
    for step, i in enumerate(np.concatenate([rng.permutation(fitted) for _ in range(epochs)])):
        buckets, counts = grams[i]
        share = (counts / counts.sum()).astype(np.float32)
        average = share @ embed[buckets]
        slope = softmax(average @ weights + bias)
        slope[label[i]] -= 1
        pace = rate * (1 - step / steps)
        back = weights @ slope
        weights -= pace * np.outer(average, slope)
        bias -= pace * 0.1 * slope
        embed[buckets] -= pace * len(buckets) ** 0.5 * share[:, None] * back
    model = LanguageModel(names, embed @ weights, bias)
    logits = np.array([model.logits(texts[i]) for i in held])
    loss = lambda t: -np.log(np.maximum(softmax(logits / t)[np.arange(len(held)), label[held]], 1e-9)).mean()
    model.temperature = float(min((2.0 ** np.arange(-5, 6, 0.5)), key=loss))
    chances = model.probabilities(logits)
    falling = np.argsort(-chances.max(axis=1), kind="stable")
    right = np.cumsum(chances.argmax(axis=1)[falling] == label[held][falling]) / np.arange(1, len(held) + 1)
    reached = np.flatnonzero(right >= accuracy)
    model.threshold = float(chances.max(axis=1)[falling][reached[-1]]) if len(reached) else 1.0
    return model


def fit(labelled: DataFrame, limit: int = TRAINING_TEXTS) -> LanguageModel:
    """A model from the rows (doc_id, text, lang) with a text and a language, or a sample of about ``limit`` of them."""
    known = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sample = bounded_sample(known, "doc_id", limit).select("text", "lang").toArrow()
    return train(sample["text"].to_pylist(), sample["lang"].to_pylist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its probability) and ``accepted`` (the score reaches the threshold).

    Only ``text`` is read, and read whole. Texts that are null or have no letter are ``und`` with score 0 and not
    accepted. Repeated rows get equal results; columns of these three names are replaced. An empty table gives an
    empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of a fixed size

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(text: pa.Array) -> pa.Array:
        own, found = shared.value, []
        for value in text:
            chances = own.probabilities(own.logits(value.as_py() or ""))
            best = int(chances.argmax())
            found.append((own.languages[best], float(chances[best])))
        return pa.StructArray.from_arrays(
            [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], ["lang", "score"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (docs.withColumn("_has_letter", has_letter).withColumn("_predicted", predict(F.col("text")))
            .withColumns({
                "lang_pred": F.when(F.col("_has_letter"), F.col("_predicted.lang")).otherwise(UNDETERMINED),
                "score": F.when(F.col("_has_letter"), F.col("_predicted.score")).otherwise(0.0),
                "accepted": F.col("_has_letter") & (F.col("_predicted.score") >= model.threshold)})
            .drop("_has_letter", "_predicted"))


def document_languages(spark: SparkSession, folder: str, held_out_fold: int = 0) -> DataFrame:
    """Predicted language of every text of ``documents``; one fold of five is never trained on."""
    docs = read(spark, folder, "documents").withColumn("held_out", fold_of(F.col("doc_id"), 5) == held_out_fold)
    model = fit(docs.where("not held_out"))
    return identify(docs.select("doc_id", "text", "held_out"), model).select("doc_id", "held_out", "lang_pred", "score", "accepted")
