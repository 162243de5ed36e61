"""Remove every byte string of fixed length that occurs more than once in a corpus.

The repeats are read off a collection's Burrows-Wheeler transform that is built column by column: each round puts
one symbol in front of every string, keeps the strings in suffix order and updates the common prefix of each with
the one before it. A string's suffix repeats if that common prefix is long enough.

Whole documents would take a round for each byte of the longest one, so they are first cut into short strings of
equal layout. In every window of ``length`` bytes the n-gram with the smallest hash is its anchor. Windows with one
anchor are taken 16 at a time: what the 16 share is one symbol, with 15 bytes on either side. Equal windows have equal
anchors, so they fall on the same place of equal cores, and 31 rounds cover them all. Only anchors that occur more
than once go on to this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.exchange import Buckets, by_shard, in_sorted
from touchline.llm.rolling import BASE, ByteHashes, mixed
from touchline.llm.tables import read

LENGTH = 200
ANCHOR_BYTES = 32
#: Bytes beside a core, so that a core serves SIDE + 1 windows.
SIDE = 15
#: Windows handled at once: their arrays take about 150 bytes a window, beside the text itself.
SEGMENT = 1 << 18
#: Stands between texts; no UTF-8 text holds it.
GAP = 255
#: First byte of the answers that the last round gets, to tell them apart.
ANCHORS, STRINGS = b"a", b"s"


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    count = len(values) - width + 1
    blocks = np.concatenate([values, np.full(-len(values) % width, values.max(), values.dtype)]).reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], onward[width - 1:width - 1 + count])


class Stream:
    """A bucket's texts as one array of bytes, with gaps between them and around."""

    def __init__(self, table: pa.Table, length: int):
        self.texts = [(t or "").encode("utf-8", "replace") for t in table["text"].to_pylist()]
        self.length, self.margin = length, length + SIDE + 1
        edge = bytes([GAP]) * self.margin
        self.data = np.frombuffer(edge + b"".join(t + bytes([GAP]) for t in self.texts) + edge, np.uint8)
        sizes = np.array([len(t) + 1 for t in self.texts], np.int64)
        self.firsts = self.margin + np.concatenate([[0], np.cumsum(sizes)])[:-1].astype(np.int64)

    def segments(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, ByteHashes, int]]:
        """For one stretch of windows after another: the bytes, the windows' starts within one text, their anchors'
        places and hashes, the stretch's range hashes and its offset in the stream."""
        for start in range(self.margin, len(self.data) - self.margin, SEGMENT):
            offset = start - self.margin
            data = self.data[offset:min(start + SEGMENT, len(self.data) - self.margin) + self.margin]
            hashes = ByteHashes(data)
            places = np.arange(len(data) - ANCHOR_BYTES + 1)
            grams = hashes.of(places, places + ANCHOR_BYTES)
            # The place in the lower bits makes the first of equal n-grams the anchor.
            low = np.uint64((1 << 24) - 1)
            least = window_minima((grams & ~low) | places.astype(np.uint64), self.length - ANCHOR_BYTES + 1)
            gaps = np.concatenate([[0], np.cumsum(data == GAP)])
            starts = np.arange(self.margin, len(data) - self.margin)
            starts = starts[gaps[starts + self.length] == gaps[starts]]
            anchors = (least[starts] & low).astype(np.int64)
            yield data, starts, anchors, grams[anchors], hashes, offset


def ask_anchors(table: pa.Table, length: int, bits: int) -> Iterator[tuple[int, bytes]]:
    """The hash of every anchor, once for each bucket, and whether it occurs at several places here."""
    found = []
    for _, _, anchors, grams, _, _ in Stream(table, length).segments():
        found.append(grams[np.flatnonzero(np.diff(anchors, prepend=-1))])
    hashes, counts = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint64), return_counts=True)
    for shard, part in by_shard(hashes, bits):
        yield shard, hashes[part].tobytes() + (counts[part] > 1).tobytes()


def answer_anchors(messages: list[tuple[int, bytes]]) -> Iterator[tuple[int, bytes]]:
    """To each bucket those of its anchors that occur at several places of the corpus."""
    parts = [np.frombuffer(d, np.uint64, len(d) // 9) for _, d in messages]
    several = np.concatenate([np.frombuffer(d, bool, len(d) // 9, len(d) // 9 * 8) for _, d in messages])
    own, place, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    repeated = counts > 1
    repeated[place[several]] = True
    start = 0
    for (bucket, _), sent in zip(messages, parts):
        hit = repeated[place[start:start + len(sent)]]
        start += len(sent)
        if hit.any():
            yield bucket, sent[hit].tobytes()


def strings(stream: Stream, known: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The strings of a bucket around its repeated anchors: core hash, the 2 * SIDE bytes beside it, a hash of both
    and the core's place in the stream;
    then for every window its start in the stream, its string and how many bytes before the core it begins."""
    for data, starts, anchors, grams, hashes, offset in stream.segments():
        chosen = in_sorted(grams, known)[0]
        starts, anchors = starts[chosen], anchors[chosen]
        if not len(starts):
            continue
        before = (anchors - starts) % (SIDE + 1)
        cores = starts + before
        at, string = np.unique(cores, return_inverse=True)
        size = stream.length - SIDE
        core = hashes.of(at, at + size)
        left = data[at[:, None] + np.arange(-1, -SIDE - 1, -1)]
        right = data[at[:, None] + np.arange(size, size + SIDE)]
        for side in (left, right):  # nothing beyond the text's own ends
            side[np.maximum.accumulate(side == GAP, axis=1)] = GAP
        sides = np.concatenate([left[:, ::-1], right], axis=1)
        padded = np.zeros((len(at), -(-2 * SIDE // 8) * 8), np.uint8)
        padded[:, :2 * SIDE] = sides
        name = core.copy()
        for column in padded.view(np.uint64).T:
            name = mixed(name * np.uint64(BASE) + column)
        yield core, sides, name, at + offset, starts + offset, string, before


def ask_strings(table: pa.Table, answers: list[bytes], length: int, bits: int) -> Iterator[tuple[int, bytes]]:
    """Each different string once, in core order, and whether it occurs at several places here."""
    known = np.sort(np.concatenate([np.frombuffer(x, np.uint64) for x in answers])) if answers else np.zeros(0, np.uint64)
    found = [x[:4] for x in strings(Stream(table, length), known)]
    if not found:
        return
    core, sides, name, at = (np.concatenate(x) for x in zip(*found))
    once = np.unique(at, return_index=True)[1]  # a core at the edge of two stretches comes with both
    core, sides, name = core[once], sides[once], name[once]
    _, firsts, counts = np.unique(name, return_index=True, return_counts=True)
    order = np.argsort(core[firsts], kind="stable")
    firsts, several = firsts[order], counts[order] > 1
    core, sides, name = core[firsts], sides[firsts], name[firsts]
    for shard, part in by_shard(core, bits):
        yield shard, core[part].tobytes() + name[part].tobytes() + sides[part].tobytes() + several[part].tobytes()


def repeated_suffixes(cores: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """For each string, bit t set if the window that begins t bytes before its core is also in another string.

    ``order`` is the suffix order of the strings from the present column on, ``symbols`` their transform, and
    ``differ[i]`` the first column in which string i of that order differs from the one before it.
    """
    count, last = len(cores), 2 * SIDE + 1
    columns = [*sides[:, :SIDE].T, cores, *sides[:, SIDE:].T]
    order, differ = np.arange(count), np.full(count + 1, last)
    differ[0] = -1
    found = np.zeros(count, np.uint16)
    for column in range(last - 1, -1, -1):
        symbols = columns[column][order]
        moved = np.argsort(symbols, kind="stable")
        symbols, order = symbols[moved], order[moved]
        after = np.full(count + 1, -1)
        same = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
        after[1:count] = column
        if len(same):
            # Strings that stay neighbours by this symbol share what all between them shared before.
            ranges = np.stack([moved[same - 1] + 1, moved[same] + 1], axis=1).ravel()
            after[same] = np.minimum.reduceat(differ, ranges)[::2]
        differ = after
        if column <= SIDE:
            alike = np.flatnonzero(differ[:count] > SIDE + column)
            bit = np.uint16(1 << (SIDE - column))
            found[order[alike]] |= bit
            found[order[alike - 1]] |= bit
    return found


def answer_strings(messages: list[tuple[int, bytes]]) -> Iterator[tuple[int, bytes]]:
    """To each bucket the names of its strings with repeated windows, and which windows those are."""
    width = 17 + 2 * SIDE
    sizes = [len(d) // width for _, d in messages]
    core = np.concatenate([np.frombuffer(d, np.uint64, n) for (_, d), n in zip(messages, sizes)])
    name = np.concatenate([np.frombuffer(d, np.uint64, n, 8 * n) for (_, d), n in zip(messages, sizes)])
    sides = np.concatenate([np.frombuffer(d, np.uint8, 2 * SIDE * n, 16 * n).reshape(n, -1) for (_, d), n in zip(messages, sizes)])
    several = np.concatenate([np.frombuffer(d, bool, n, (16 + 2 * SIDE) * n) for (_, d), n in zip(messages, sizes)])
    _, place, counts = np.unique(core, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(counts[place] > 1)
    found = np.where(several, np.uint16((1 << (SIDE + 1)) - 1), np.uint16(0))
    found[shared] |= repeated_suffixes(place[shared], sides[shared])
    start = 0
    for (bucket, _), n in zip(messages, sizes):
        hit = start + np.flatnonzero(found[start:start + n])
        start += n
        if len(hit):
            yield bucket, name[hit].tobytes() + found[hit].tobytes()


def cut(table: pa.Table, answers: list[bytes], length: int) -> dict[str, pa.Array]:
    """Each text without the bytes of its repeated windows."""
    stream = Stream(table, length)
    none, anchors = [np.zeros(0, np.uint64)], [x for x in answers if x[:1] == ANCHORS]
    repeats = [(x, len(x) // 10) for x in answers if x[:1] == STRINGS]
    known = np.sort(np.concatenate(none + [np.frombuffer(x, np.uint64, offset=1) for x in anchors]))
    names = np.concatenate(none + [np.frombuffer(x, np.uint64, n, 1) for x, n in repeats])
    bits = np.concatenate([np.zeros(0, np.uint16)] + [np.frombuffer(x, np.uint16, n, 1 + 8 * n) for x, n in repeats])
    order = np.argsort(names)
    names, bits = names[order], bits[order]
    found = [np.zeros(0, np.int64)]
    for _, _, name, _, starts, string, before in strings(stream, known):
        there, at = in_sorted(name, names)
        windows = np.where(there, bits[at] if len(bits) else 0, 0)
        found.append(starts[(windows[string] >> before) & 1 == 1])
    starts = np.concatenate(found)
    new = np.flatnonzero(np.diff(starts, prepend=-length - 1) > length)  # windows that touch form one span
    begins = starts[new]
    ends = starts[np.concatenate([new[1:], [len(starts)]])[:len(new)] - 1] + length
    edges = np.searchsorted(begins, np.concatenate([stream.firsts, [len(stream.data)]]))
    kept, removed = [], []
    for text, first, a, b in zip(stream.texts, stream.firsts.tolist(), edges[:-1].tolist(), edges[1:].tolist()):
        pieces, at = [], 0
        for begin, end in zip(begins[a:b].tolist(), ends[a:b].tolist()):
            pieces.append(text[at:begin - first])
            at = end - first
        kept.append(b"".join([*pieces, text[at:]]))
        removed.append(len(text) - len(kept[-1]))
    return {"n_bytes": pa.array([len(t) for t in stream.texts], pa.int64()), "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(np.diff(edges), pa.int64()), "kept": pa.array(kept, pa.binary())}


def remove_repeated_substrings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining UTF-8 bytes (binary).

    A byte is removed if a string of ``length`` bytes that covers it also starts anywhere else, in this text or
    another; strings never cross texts and are judged on the given ones, so every copy goes, the first included.
    ``n_spans`` counts the maximal removed runs. Null texts count as empty; repeated rows remove each other;
    columns of these four names are replaced.
    """
    buckets = Buckets(docs.drop("n_bytes", "n_removed", "n_spans", "kept"))
    bits = buckets.shard_bits
    anchors = buckets.ask(lambda table, _: ask_anchors(table, length, bits), answer_anchors)
    repeats = buckets.ask(lambda table, got: ask_strings(table, got, length, bits), answer_strings, anchors)
    marked = lambda answers, kind: answers.select("_bucket", F.concat(F.lit(kind), "data").alias("data"))
    both = marked(anchors, ANCHORS).unionByName(marked(repeats, STRINGS))
    return buckets.finish(lambda table, got: cut(table, got, length), both, "n_bytes long, n_removed long, n_spans long, kept binary")


def document_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Every text of ``documents`` without the strings of 200 bytes that occur more than once."""
    return remove_repeated_substrings(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
