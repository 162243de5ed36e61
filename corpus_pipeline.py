"""Prepare a text corpus for language-model training, stage by stage.

Toxic documents go, one document of each group of near copies stays, byte strings that still repeat are cut out,
sources are mixed to their target weights, and what is left is tokenized. Every stage reads what the one before it
wrote, so a run that stops loses one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import bpe, mixing, simhash, substrings, toxicity
from touchline.llm.tables import fold_of, packed, read, shared_folder, unpacked

#: Labels of this fold (of four) are never trained on, so that the classifier can be tested on them.
HELD_OUT_FOLD = 2


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the table ``labels``, does not find toxic."""
    labels = read(spark, sf_dir, "labels").where(fold_of(F.col("doc_id"), 4) != HELD_OUT_FOLD)
    scored = toxicity.score_toxicity(packed(docs, "doc_id", "text"), toxicity.fit(docs, labels))
    return unpacked(scored.where("toxic = 0"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return simhash.one_of_each(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings of 200 bytes that occur more than once.

    A character that a cut divides becomes a replacement character.
    """
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    cut = substrings.remove_repeated_substrings(packed(docs, "doc_id", "text")).withColumn("text", F.when(F.col("text").isNotNull(), text))
    return unpacked(cut, docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned so that each source has its target share of the words."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``source``, ``n_tokens``, ``token_ids``, and whether the tokens decode to the text again."""
    encoded = bpe.encode(docs.select("doc_id", "source", "text"), and_decode=True)
    return encoded.select(
        "doc_id", "source", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeated_strings),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``; each result is kept in the shared folder."""
    docs, folder = read(spark, sf_dir, "documents"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
