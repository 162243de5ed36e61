"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Fingerprints within a distance are found by the general pigeonhole principle. The 64 bits are divided into parts
with a threshold each, so that the thresholds plus one add up to the distance plus one: two fingerprints within
the distance are then within the threshold in at least one part. Correlated bits share a part, and the thresholds
are those with the lowest estimated cost. Fingerprints are indexed by the value of each part and probed with all
values within its threshold; what meets there is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.tables import bounded_sample, looked_up, packed, pinned, read, unpacked

SHINGLE_WORDS, MAX_DISTANCE, SEED = 4, 4, 42
#: Fingerprints from which costs are estimated; the search itself covers all.
SAMPLE = 2000
#: Cost of moving a row to its index entry, in comparisons of two fingerprints.
ROW_COST = 100
#: Rows of one index entry that are compared in one task; larger entries are split into pairs of blocks.
BLOCK = 20_000


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """Bits that are set in over half the XXH64 hashes of the text's shingles, repeats included.

    Words are runs without ASCII white space, A-Z lower-cased. A text with fewer words is one shingle; one
    without any has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(0, len(words) - shingle)
    spans = zip(starts[:last + 1].tolist(), ends[len(words) - last - 1:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[start:start + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``fingerprint``, the 64 bits as a signed integer."""

    @F.arrow_udf("long")
    def of_text(text: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(value.as_py(), shingle) for value in text], np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", of_text(F.col("text")))


def group_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the columns of a 0/1 matrix into parts of nearly equal size, each gathering correlated columns."""
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred ** 2).sum(axis=0)) + 1e-9
    likeness = np.abs(centred.T @ centred) / np.outer(spread, spread)
    left, groups = set(range(bits.shape[1])), []
    for k in range(parts):
        group = [min(left)]
        left.discard(group[0])
        for _ in range((len(left) + 1) // (parts - k) - 1):
            group.append(max(sorted(left), key=lambda b: likeness[b, group].sum()))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def plan_search(sample: np.ndarray, total: int, distance: int) -> list[tuple[list[int], int]]:
    """Parts (bit positions) and their thresholds with the least estimated cost for ``total`` fingerprints.

    A threshold of -1 leaves a part out. For each number of parts, dynamic programming shares the thresholds out.
    The cost counts probes and the pairs that will meet, estimated from all pairs of the sample.
    """
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
    best: tuple[float, list] = (float("inf"), [])
    for parts in range(1, distance + 2):
        groups = group_bits(bits, parts)
        states: dict[int, tuple[float, list]] = {0: (0.0, [])}  # sum of thresholds plus one -> cost, thresholds
        for group in groups:
            own = bits[:, group]
            ones = own.sum(axis=1)
            apart = ones[:, None] + ones[None, :] - 2 * own @ own.T
            costs = {-1: 0.0}
            for threshold in range(min(distance, len(group)) + 1):
                probes = sum(comb(len(group), k) for k in range(threshold + 1))
                meet = max(0.0, float((apart <= threshold + 0.5).sum()) - len(sample)) / max(1, len(sample) * (len(sample) - 1))
                costs[threshold] = total * probes * ROW_COST + total * total * (meet + probes / 2.0 ** len(group)) / 2
            after: dict[int, tuple[float, list]] = {}
            for used, (cost, chosen) in states.items():
                for threshold, more in costs.items():
                    at = used + threshold + 1
                    if at <= distance + 1 and (at not in after or cost + more < after[at][0]):
                        after[at] = (cost + more, [*chosen, threshold])
            states = after
        if distance + 1 in states and states[distance + 1][0] < best[0]:
            best = (states[distance + 1][0], list(zip(groups, states[distance + 1][1])))
    return [(group, threshold) for group, threshold in best[1] if threshold >= 0]


def index_entries(prints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """``part``, ``value``, ``fingerprint``, ``own``: each fingerprint's own value and, as probes, those near it."""
    found = []
    for part, (group, threshold) in enumerate(plan):
        as_long = lambda chosen: int(np.array([sum(1 << b for b in chosen)], np.uint64).view(np.int64)[0])
        flips = [as_long(c) for k in range(1, threshold + 1) for c in combinations(group, k)]
        value = F.col("fingerprint").bitwiseAND(F.lit(as_long(group)))
        found.append(prints.select(F.lit(part).alias("part"), value.alias("value"), "fingerprint", F.lit(True).alias("own")))
        if flips:
            probes = prints.select("fingerprint", value.alias("value"), F.explode(F.lit(flips)).alias("flip"))
            found.append(probes.select(F.lit(part).alias("part"), F.col("value").bitwiseXOR(F.col("flip")).alias("value"), "fingerprint", F.lit(False).alias("own")))
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    return rows


def near(one: np.ndarray, others: np.ndarray, distance: int) -> np.ndarray:
    """Whether signed 64-bit fingerprints differ in ``distance`` bits at most."""
    return np.bitwise_count((others ^ one).view(np.uint64)) <= distance


def grow(own: np.ndarray, probes: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect all fingerprints of an index entry that are linked within it, one for each added one.

    Every fingerprint that joins a component is compared once with those not yet in any, so a group of near
    copies yields as many links as it has members, not all its pairs.
    """
    while len(own):
        first, own = own[0], own[1:]
        joined = [(first, True)]
        while joined and (len(own) or len(probes)):
            one, is_own = joined.pop()
            hit = near(one, own, distance)
            new = [(x, True) for x in own[hit]]
            own = own[~hit]
            if is_own and len(probes):
                hit = near(one, probes, distance)
                new += [(x, False) for x in probes[hit]]
                probes = probes[~hit]
            joined += new
            yield from ((int(first), int(x)) for x, _ in new if x != first)


def linked(batches: Iterable[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within the index entries of rows that come sorted by ``entry``; the last entry waits for the next batch."""
    names = ("entry", "fingerprint", "own")
    waiting = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)]

    def links(entry: np.ndarray, prints: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.concatenate([[True], entry[1:] != entry[:-1], [True]]))
        owners = np.concatenate([[0], np.cumsum(own)])
        found: list[tuple[int, int]] = []
        sizes, kept = np.diff(edges), owners[edges[1:]] - owners[edges[:-1]]
        for k in np.flatnonzero((sizes > 1) & (kept > 0)):
            x, o = prints[edges[k]:edges[k + 1]], own[edges[k]:edges[k + 1]]
            if len(x) > 500 or near(x[o][:, None], x[None, :], distance).sum() > o.sum():
                found += grow(x[o], x[~o], distance)
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    for batch in batches:
        rows = [np.concatenate([old, batch[name].to_numpy(zero_copy_only=False)]) for old, name in zip(waiting, names)]
        cut = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0
        waiting = [x[cut:] for x in rows]
        if cut:
            yield links(*(x[:cut] for x in rows))
    if len(waiting[0]):
        yield links(*waiting)


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints of ``prints`` within ``distance`` bits."""
    total = prints.count()
    if total < 2:
        return prints.sparkSession.createDataFrame([], "a long, b long")
    sample = bounded_sample(prints, "fingerprint", SAMPLE).toArrow()["fingerprint"].to_numpy().view(np.uint64)
    if not len(sample):
        sample = np.zeros(2, np.uint64)
    entries = index_entries(prints, plan_search(sample, total, distance))
    large = entries.groupBy("part", "value").count().where(F.col("count") > BLOCK).select(
        "part", "value", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    placed = entries.join(large, ["part", "value"], "left").withColumn("block", F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1))))
    # Blocks of a large entry meet in pairs; each other entry is one block that meets itself.
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1)))
    entry = F.xxhash64("part", "value", F.least("block", "other"), F.greatest("block", "other"))
    rows = paired.select(entry.alias("entry"), "fingerprint", "own").repartition("entry").sortWithinPartitions("entry")
    return rows.mapInArrow(lambda batches: linked(batches, distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint``, ``root`` and ``component_id`` for each row of ``docs`` (doc_id, text).

    Documents are linked when their fingerprints differ in ``distance`` bits or fewer. ``component_id`` is the
    smallest doc_id that links lead to; ``root`` names the component also where ids are null. Copies meet as one
    fingerprint, and only links between different fingerprints are stored. Null and empty texts share fingerprint
    0; repeated rows stay; an empty table gives an empty result.
    """
    marked = pinned(with_fingerprints(docs.select("doc_id", "text"), shingle).select("doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint"))
    prints = pinned(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))
    roots = connected_components(near_links(prints.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    rooted = pinned(prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = pinned(rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("members")))
    # Many prints can share a root, and many documents a print.
    named = pinned(looked_up(rooted.select("fingerprint", "copies", "root"), smallest, ["root"], "members"))
    return looked_up(marked, named, ["fingerprint"], "copies").select(*marked.columns, "root", "component_id")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of each group of near copies, with the columns of ``docs``: that with the smallest doc_id.

    Null ids come last; of several texts with the smallest id, one stays.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    first = near_duplicates(docs, shingle, distance).groupBy("root").agg(F.min(order).alias("first"))
    first = first.select(F.col("root").alias("_root"), F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return unpacked(packed(docs, "doc_id", "text").join(first, same).dropDuplicates(["_root"]), docs)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every text of ``documents``."""
    return near_duplicates(read(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
