"""Remove passages of words that an earlier document already has.

A document's words are cut into blocks of fixed length. Every run of ``window`` words that repeats elsewhere holds
one whole block of the other document, so a rolling window of the block's length, moved over every word, finds it.
From those hits the repeats are extended: all runs of ``window`` words around a hit are compared, and runs that
overlap join into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.exchange import Buckets, by_shard, in_sorted
from touchline.llm.rolling import ByteHashes, window_hashes
from touchline.llm.tables import read

WINDOW_WORDS = 13
#: Bits of a block hash that are sent below those that name its shard; chance hits cost a comparison, not the result.
SENT_BITS = 40
SEGMENT_BYTES = 1 << 20
NO_ID = np.iinfo(np.int64).max


class Words:
    """The words of a bucket's texts in one array of hashes, with a word that no text has after each text."""

    def __init__(self, table: pa.Table):
        self.texts = [b" ".join((t or "").encode("utf-8", "replace").split()) for t in table["text"].to_pylist()]
        self.ids = np.array([NO_ID if i is None else i for i in table["doc_id"].to_pylist()], np.int64)
        found, counts = [], []
        start = 0
        while start < len(self.texts):
            end, size = start, 0
            while end < len(self.texts) and (end == start or size + len(self.texts[end]) < SEGMENT_BYTES):
                size += len(self.texts[end]) + 3
                end += 1
            data = np.frombuffer(b"".join(t + b" \xff " if t else b"\xff " for t in self.texts[start:end]), np.uint8)
            ends = np.flatnonzero(data == 32)
            starts = np.concatenate([[0], ends[:-1] + 1])
            found.append(ByteHashes(data).of(starts, ends))
            stops = np.flatnonzero(data[starts] == 255)
            counts.append(np.diff(np.concatenate([[-1], stops])) - 1)
            start = end
        self.hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
        self.counts = np.concatenate(counts) if counts else np.zeros(0, np.int64)  # words of each text
        self.firsts = np.concatenate([[0], np.cumsum(self.counts + 1)])[:-1]
        self.doc = np.repeat(np.arange(len(self.counts)), self.counts + 1)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words within one text."""
        hashes = window_hashes(self.hashes, size)
        place = np.arange(len(hashes))
        doc = self.doc[:len(hashes)]
        inside = place + size <= self.firsts[doc] + self.counts[doc]
        return place[inside], hashes[inside]


def short(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The SENT_BITS below the upper ``bits``."""
    return (hashes << np.uint64(bits)) >> np.uint64(64 - SENT_BITS)


def pack(values: np.ndarray) -> bytes:
    """40-bit numbers in five bytes each."""
    return (values >> np.uint64(8)).astype("<u4").tobytes() + values.astype(np.uint8).tobytes()


def unpack(data: bytes) -> np.ndarray:
    count = len(data) // 5
    return (np.frombuffer(data, "<u4", count).astype(np.uint64) << np.uint64(8)) | np.frombuffer(data, np.uint8, count, 4 * count)


def ask_blocks(table: pa.Table, block: int, bits: int) -> Iterator[tuple[int, bytes]]:
    """Every rolling window of a block's length, once for each bucket, marked if it is a block or repeats here."""
    words = Words(table)
    place, hashes = words.windows(block)
    is_block = (place - words.firsts[words.doc[place]]) % block == 0
    order = np.argsort(hashes)
    hashes, is_block = hashes[order], is_block[order]
    firsts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, np.int64)
    repeats = np.diff(np.concatenate([firsts, [len(hashes)]])) > 1
    blocks = np.logical_or.reduceat(is_block, firsts) if len(firsts) else is_block
    hashes = hashes[firsts]
    for shard, part in by_shard(hashes, bits):
        marks = np.packbits(np.concatenate([blocks[part], repeats[part]])).tobytes()
        yield shard, len(marks).to_bytes(4, "little") + marks + pack(short(hashes[part], bits))


def answer_blocks(messages: list[tuple[int, bytes]]) -> Iterator[tuple[int, bytes]]:
    """To each bucket those of its windows that are a block somewhere and occur at least twice."""
    values, blocks, repeats = [], [], []
    for _, data in messages:
        size = int.from_bytes(data[:4], "little")
        values.append(unpack(data[4 + size:]))
        marks = np.unpackbits(np.frombuffer(data, np.uint8, size, 4)).astype(bool)
        blocks.append(marks[:len(values[-1])])
        repeats.append(marks[len(values[-1]):2 * len(values[-1])])
    own, place, count = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    is_block, repeated = np.zeros(len(own), bool), count > 1
    is_block[place[np.concatenate(blocks)]] = True
    repeated[place[np.concatenate(repeats)]] = True
    hit = (is_block & repeated)[place]
    start = 0
    for (bucket, data), sent in zip(messages, values):
        found = sent[hit[start:start + len(sent)]]
        start += len(sent)
        if len(found):
            yield bucket, pack(found)


def ask_windows(table: pa.Table, hits: list[bytes], block: int, window: int, bits: int) -> Iterator[tuple[int, bytes]]:
    """Runs of ``window`` words that hold a hit: their hash, the smallest id here and whether there are others."""
    words = Words(table)
    place, hashes = words.windows(block)
    known = np.sort(np.concatenate([unpack(x) for x in hits])) if hits else np.zeros(0, np.uint64)
    hit = np.zeros(len(words.hashes) + window + 1, np.int64)
    hit[place[in_sorted(short(hashes, bits), known)[0]] + 1] = 1
    before = np.cumsum(hit)
    place, hashes = words.windows(window)
    near = before[place + window - block + 1] > before[place]
    place, hashes = place[near], hashes[near]
    ids = words.ids[words.doc[place]]
    order = np.lexsort([ids, hashes])
    hashes, ids = hashes[order], ids[order]
    firsts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, np.int64)
    lasts = np.concatenate([firsts[1:], [len(hashes)]])[:len(firsts)] - 1
    several = ids[firsts] < ids[lasts]
    hashes, ids = hashes[firsts], ids[firsts]
    for shard, part in by_shard(hashes, bits):
        yield shard, hashes[part].tobytes() + ids[part].tobytes() + several[part].tobytes()


def answer_windows(messages: list[tuple[int, bytes]]) -> Iterator[tuple[int, bytes]]:
    """To each bucket the runs that some document there has after an earlier one, with the smallest id of all."""
    parts = [(np.frombuffer(d, np.uint64, len(d) // 17), np.frombuffer(d, np.int64, len(d) // 17, len(d) // 17 * 8),
              np.frombuffer(d, bool, len(d) // 17, len(d) // 17 * 16)) for _, d in messages]
    hashes, ids = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    order = np.lexsort([ids, hashes])
    sorted_hashes = hashes[order]
    firsts = np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
    least = np.empty(len(ids), np.int64)
    least[order] = ids[order][np.flatnonzero(firsts)[np.cumsum(firsts) - 1]]
    start = 0
    for (bucket, _), (own, own_ids, several) in zip(messages, parts):
        first = least[start:start + len(own)]
        start += len(own)
        later = several | (first < own_ids)
        if later.any():
            yield bucket, own[later].tobytes() + first[later].tobytes()


def remove_later(table: pa.Table, answers: list[bytes], window: int) -> dict[str, pa.Array]:
    """Each text without the words that an earlier document has in a run of ``window`` words."""
    words = Words(table)
    half = [len(x) // 16 for x in answers]
    known = np.concatenate([np.frombuffer(x, np.uint64, n) for x, n in zip(answers, half)]) if answers else np.zeros(0, np.uint64)
    least = np.concatenate([np.frombuffer(x, np.int64, n, 8 * n) for x, n in zip(answers, half)]) if answers else np.zeros(0, np.int64)
    order = np.argsort(known)
    known, least = known[order], least[order]
    place, hashes = words.windows(window)
    found, at = in_sorted(hashes, known)
    place, at = place[found], at[found]
    place = place[least[at] < words.ids[words.doc[place]]]
    covered = np.zeros(len(words.hashes) + window + 1, np.int64)
    np.add.at(covered, place, 1)
    np.add.at(covered, place + window, -1)
    gone = np.cumsum(covered) > 0
    kept, removed = [], []
    for text, first, count in zip(words.texts, words.firsts.tolist(), words.counts.tolist()):
        own = gone[first:first + count]
        removed.append(int(own.sum()))
        kept.append(b" ".join(w for w, out in zip(text.split(b" "), own.tolist()) if not out) if removed[-1] else text)
    return {"n_words": pa.array(words.counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string())}


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``, the remaining words joined by single spaces.

    A word is removed if it lies in a run of ``window`` words that also starts in a document with a smaller
    doc_id; runs are judged on the given texts. Null ids count as the largest. Null texts have no words; repeated
    rows share their id and don't remove each other; columns of these three names are replaced.
    """
    block = (window + 1) // 2
    buckets = Buckets(docs.drop("n_words", "n_removed", "kept_text"))
    bits = buckets.shard_bits
    hits = buckets.ask(lambda table, _: ask_blocks(table, block, bits), answer_blocks)
    runs = buckets.ask(lambda table, got: ask_windows(table, got, block, window, bits), answer_windows, hits)
    return buckets.finish(lambda table, got: remove_later(table, got, window), runs, "n_words long, n_removed long, kept_text string")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every text of ``documents`` without the passages of 13 words or more that earlier documents have."""
    return remove_repeated_passages(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
