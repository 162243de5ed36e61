"""Questions that every part of a corpus asks about all of it, answered in shards.

Finding repeats takes several rounds: each bucket of documents sends what it holds (hashes of windows, say) to the
shards responsible for those hashes; a shard compares what all buckets sent and answers each of them. A bucket
sends equal things once, so a passage that fills a third of the corpus costs its shard one entry for each bucket.
Texts are shuffled into buckets once; the later rounds use the same exchange again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text in a bucket, and the most that a shard gets from 1 GB of text, on average; both bound a task's memory.
BUCKET_BYTES, SHARDS_PER_GB = 12 << 20, 128

#: From a bucket's table and the answers so far to (shard, message) pairs.
Ask = Callable[[pa.Table, list[bytes]], Iterator[tuple[int, bytes]]]
#: From the (bucket, message) pairs of a shard to (bucket, answer) pairs.
Answer = Callable[[list[tuple[int, bytes]]], Iterator[tuple[int, bytes]]]


class Buckets:
    """Documents dealt into buckets of about equal size by a hash of id and text."""

    def __init__(self, docs: DataFrame):
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.count = max(1, -(-size // BUCKET_BYTES))
        #: A power of two, so that a hash's upper bits name its shard.
        self.shard_bits = max(3, (size * SHARDS_PER_GB >> 30).bit_length())
        self.columns = docs.columns
        self.docs = docs.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.count)))

    def ask(self, ask: Ask, answer: Answer, answers: DataFrame | None = None) -> DataFrame:
        """One round: ``_bucket``, ``data`` with the shards' answers to what the buckets ask."""

        def questions(bucket: int, table: pa.Table, so_far: list[bytes]) -> pa.Table:
            sent = [(shard, bucket, data) for shard, data in ask(table, so_far)]
            return pa.table({"shard": pa.array([x[0] for x in sent], pa.int64()), "_bucket": pa.array([x[1] for x in sent], pa.int64()),
                             "data": pa.array([x[2] for x in sent], pa.binary())})

        def answered(table: pa.Table) -> pa.Table:
            got = list(answer(list(zip(table["_bucket"].to_pylist(), table["data"].to_pylist()))))
            return pa.table({"_bucket": pa.array([x[0] for x in got], pa.int64()), "data": pa.array([x[1] for x in got], pa.binary())})

        sent = self._each(questions, answers, "shard long, _bucket long, data binary")
        return sent.groupBy("shard").applyInArrow(answered, "_bucket long, data binary")

    def finish(self, change: Callable[[pa.Table, list[bytes]], dict[str, pa.Array]], answers: DataFrame, fields: str) -> DataFrame:
        """The documents with the columns that ``change`` makes of them (``fields``: their names and types)."""

        def changed(bucket: int, table: pa.Table, so_far: list[bytes]) -> pa.Table:
            table = table.drop_columns(["_bucket"])
            for name, values in change(table, so_far).items():
                table = table.append_column(name, values)
            return table

        kept = self.docs.drop("_bucket").schema
        types = self.docs.sparkSession.createDataFrame([], fields).schema
        return self._each(changed, answers, type(kept)([*kept.fields, *types.fields]))

    def _each(self, function: Callable[[int, pa.Table, list[bytes]], pa.Table], answers: DataFrame | None, schema) -> DataFrame:
        grouped = self.docs.groupBy("_bucket")
        if answers is None:
            return grouped.applyInArrow(lambda table: function(table["_bucket"][0].as_py(), table, []), schema)

        def both(table: pa.Table, got: pa.Table) -> pa.Table:
            return function(table["_bucket"][0].as_py(), table, got["data"].to_pylist())

        return grouped.cogroup(answers.groupBy("_bucket")).applyInArrow(both, schema)


def by_shard(hashes: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The shards of sorted unsigned 64-bit hashes (their upper ``bits``) and the slice that each gets."""
    shards = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    edges = np.flatnonzero(np.concatenate([[True], shards[1:] != shards[:-1], [True]])) if len(hashes) else []
    for start, end in zip(edges[:-1], edges[1:]):
        yield int(shards[start]), slice(int(start), int(end))


def in_sorted(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is in the sorted ``known``, and where."""
    if not len(known):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[at] == values, at
