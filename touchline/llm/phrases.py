"""Phrases of two and three words that occur together more often than their parts would, for each language.

A phrase is scored by a * a / (l * r): its own count against those of the two parts that it can be cut into. The search
grows phrases word by word, best first. No phrase is more frequent than its parts, so the count of a beginning over
that of its first word bounds the score of everything that begins so; the same holds from the end. Three-word phrases
are therefore counted only where a bound reaches the score that the wanted number of phrases is expected to reach, or
where they decide whether a pair of that score is just a part of a longer phrase. If too few phrases come out, the
expected score is lowered for that language and the search goes on.

What to count is told to the tasks as bitmaps of a fixed size over hashed phrases. Phrases that share a hash with a
wanted one are counted needlessly, but rightly; at sizes that fill the bitmaps everything is counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.tables import looked_up, pinned, read

LEAST_COUNT, TOP, PART_PERCENT = 10, 2000, 50
SCALE = 1_000_000
#: Bits in a bitmap.
BITMAP_BITS = 24
#: How many times the wanted number of phrases each round of the search makes room for; the last one takes all.
ROOM = (1.5, 24)
#: Rows and bytes of text that are split into words at once.
SLICE_ROWS, SLICE_BYTES = 1000, 1 << 20

#: What each byte is: 0 part of a word, 1 between words, 2 between pieces that no phrase spans.
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = 1
KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words:
    """Words of some texts: ``distinct`` texts, the ``codes`` of all words in order, and whether the next one ``follows``
    in the same piece."""

    def __init__(self, data: np.ndarray):
        data = LOWER[data]
        kind = KIND[data]
        inside = kind == 0
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        texts = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
        coded = texts.dictionary_encode()
        self.codes, self.distinct = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        piece = np.cumsum(kind == 2)[starts] if len(starts) else starts
        self.follows = piece[1:] == piece[:-1]


def slices(texts: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of the texts, a line end after each, in slices that end between two pieces."""
    waiting, size = [], 0
    for text in texts:
        data = np.frombuffer((text.as_py() or "").encode("utf-8") + b"\n", np.uint8)
        while size + len(data) > SLICE_BYTES:
            room = max(0, SLICE_BYTES - size)
            ends = np.flatnonzero(KIND[data[:room]] == 2)
            cut = int(ends[-1]) + 1 if len(ends) else 0
            if not cut and not size:  # a piece longer than a slice stays whole
                cut = room + int(np.argmax(KIND[data[room:]] == 2)) + 1
            yield np.concatenate([*waiting, data[:cut]])
            waiting, size, data = [], 0, data[cut:]
        if len(data):
            waiting.append(data)
            size += len(data)
    if size:
        yield np.concatenate(waiting)


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(64 * len(bitmap) - 1)
    return (bitmap[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def hash_words(words: pa.Array, seed: int) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w, seed) for w in words.to_pylist()], np.uint64)


def bitmaps(phrases: DataFrame, flags: list[Column]) -> list[np.ndarray]:
    """A bitmap for each flag with the hashes of the phrases (``lang``, ``phrase``) that have it.

    It is put together in Spark; 2**BITMAP_BITS bits for each flag reach the driver.
    """
    at = F.xxhash64("lang", "phrase").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
    marks = [F.bit_or(F.when(flag, F.expr("shiftleft(1L, int(at & 63))")).otherwise(F.lit(0).cast("long"))).alias(f"f{i}") for i, flag in enumerate(flags)]
    found = phrases.withColumn("at", at).groupBy(F.shiftright("at", 6).alias("place")).agg(*marks).toArrow()
    filled = []
    for i in range(len(flags)):
        bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
        bitmap[found["place"].to_numpy()] = found[f"f{i}"].to_numpy()
        filled.append(bitmap.view(np.uint64))
    return filled


def counted(docs: DataFrame, count) -> DataFrame:
    """``lang``, ``phrase``, ``a``: how often each phrase occurs that ``count`` finds.

    ``count`` gets the words of a slice of text and the hash of its language, and gives phrases and their counts.
    """

    def partly(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(start, SLICE_ROWS) for b in batches for start in range(0, b.num_rows, SLICE_ROWS)):
            for lang in batch["lang"].unique():
                seed = xxhash.xxh64_intdigest(lang.as_py(), 42)
                for data in slices(batch["text"].filter(pc.equal(batch["lang"], lang))):
                    phrases, counts = count(Words(data), seed)
                    yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(counts)).cast(pa.string()), phrases.cast(pa.string()), pa.array(counts, pa.int64())], ["lang", "phrase", "a"])

    return docs.select("lang", "text").mapInArrow(partly, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def single_words(words: Words, seed: int) -> tuple[pa.Array, np.ndarray]:
    """Every word and, as the empty phrase, their number."""
    return pa.concat_arrays([words.distinct, pa.array([""])]), np.append(np.bincount(words.codes, minlength=len(words.distinct)), len(words.codes))


def joined(words: Words, *codes: np.ndarray) -> pa.Array:
    return pc.binary_join_element_wise(*[words.distinct.take(pa.array(c)) for c in codes], " ")


def distinct_pairs(words: Words, frequent: np.ndarray, seed: int) -> tuple[np.ndarray, ...]:
    """Positions of pairs of frequent words; the distinct pairs as two codes; which of these each one is."""
    often = in_bitmap(frequent, hash_words(words.distinct, seed))[words.codes]
    at = np.flatnonzero(words.follows & often[:-1] & often[1:])
    pairs, which = np.unique(words.codes[at] * len(words.distinct) + words.codes[at + 1], return_inverse=True)
    return at, pairs // max(1, len(words.distinct)), pairs % max(1, len(words.distinct)), which


def pairs_of(frequent: np.ndarray):
    """Counts pairs of words that are both frequent."""

    def count(words: Words, seed: int) -> tuple[pa.Array, np.ndarray]:
        at, first, second, which = distinct_pairs(words, frequent, seed)
        return joined(words, first, second), np.bincount(which, minlength=len(first))

    return count


def triples_of(frequent: np.ndarray, begins: np.ndarray, ends: np.ndarray, judged: np.ndarray):
    """Counts three words whose first two may begin and last two may end a good phrase, or that hold a pair to judge."""

    def count(words: Words, seed: int) -> tuple[pa.Array, np.ndarray]:
        at, first, second, which = distinct_pairs(words, frequent, seed)
        hashes = hash_words(joined(words, first, second), seed)
        begin, end, judge = (in_bitmap(b, hashes) for b in (begins, ends, judged))
        next_to = np.flatnonzero(np.diff(at) == 1)
        one, two = which[next_to], which[next_to + 1]
        good = begin[one] & end[two] | judge[one] | judge[two]
        triples, counts = np.unique(one[good] * len(first) + two[good], return_counts=True)
        one, two = triples // max(1, len(first)), triples % max(1, len(first))
        return joined(words, first[one], second[one], second[two]), counts

    return count


def score(a: str, left: str, right: str) -> Column:
    """floor(SCALE * a * a / (left * right)), exact up to 38 digits."""
    wide = [f"cast({c} as decimal(38,0))" for c in (a, a, left, right)]
    return F.expr(f"({SCALE} * {wide[0]} * {wide[1]}) div ({wide[2]} * {wide[3]})")


def scored_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """``pairs`` with ``first``, ``second``, their counts ``l`` and ``r``, and ``score``."""
    parts = F.split("phrase", " ")
    pairs = pinned(pairs.select("*", parts[0].alias("first"), parts[1].alias("second")))
    for word, count in (("first", "l"), ("second", "r")):
        pairs = looked_up(pairs, words.select("lang", F.col("phrase").alias(word), F.col("a").alias(count)), ["lang", word], count)
    return pairs.withColumn("score", score("a", "l", "r"))


def scored_triples(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """``triples`` with ``l``, ``r`` and ``score`` of their lowest cut, and the pairs in them (``front``, ``back``)."""
    parts = F.split("phrase", " ")
    triples = pinned(triples.select("*", F.concat_ws(" ", parts[0], parts[1]).alias("front"), F.concat_ws(" ", parts[1], parts[2]).alias("back")))
    fronts = pairs.select("lang", F.col("phrase").alias("front"), F.col("a").alias("front_a"), F.col("l").alias("first_a"))
    backs = pairs.select("lang", F.col("phrase").alias("back"), F.col("a").alias("back_a"), F.col("r").alias("last_a"))
    triples = looked_up(triples, fronts, ["lang", "front"], "front_a")
    triples = looked_up(triples, backs, ["lang", "back"], "back_a")
    after_one, after_two = score("a", "first_a", "back_a"), score("a", "front_a", "last_a")
    cuts = triples.withColumn("one", after_one).withColumn("two", after_two)
    early = F.col("one") <= F.col("two")
    return cuts.select("lang", "phrase", "a", F.when(early, F.col("first_a")).otherwise(F.col("front_a")).alias("l"),
                       F.when(early, F.col("back_a")).otherwise(F.col("last_a")).alias("r"), F.least("one", "two").alias("score"), "front", "back")


def score_at_rank(pairs: DataFrame, rank: int) -> dict[str, int]:
    """The score that ``rank`` pairs of each language reach; 0 where there are fewer. One entry for each language."""
    by_score = pairs.groupBy("lang", "score").agg(F.count("*").alias("pairs"))
    falling = Window.partitionBy("lang").orderBy(F.col("score").desc())
    reached = by_score.withColumn("reached", F.sum("pairs").over(falling)).where(F.col("reached") >= rank)
    return dict(reached.groupBy("lang").agg(F.max("score")).collect())


def collocations(docs: DataFrame, top: int = TOP, least_count: int = LEAST_COUNT, part_percent: int = PART_PERCENT) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``docs`` has ``lang`` and ``text``; other columns don't matter. A-Z are lower-cased; words are divided by spaces and
    tabs, and no phrase spans .,;:!? or a line end. Phrases have two or three words and occur ``least_count`` times or
    more. The lowest-scoring cut into two parts counts; ``l`` and ``r`` are its parts' counts, ``n`` all words of the
    language. A pair is left out if a phrase of three words around it has ``part_percent`` % of its count or more. Ties
    go to the more frequent phrase, then by the text. A null language is ``und``, a null text is empty; repeated rows
    count each time; without phrases the result is empty.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    words = pinned(counted(docs, single_words).where((F.col("a") >= least_count) | (F.col("phrase") == "")))
    sizes, words = words.where("phrase = ''").select("lang", F.col("a").alias("n")), words.where("phrase <> ''")
    frequent, = bitmaps(words, [F.lit(True)])
    pairs = pinned(scored_pairs(counted(docs, pairs_of(frequent)).where(F.col("a") >= least_count), words))
    open_langs, settled = [r["lang"] for r in pairs.select("lang").distinct().collect()], None
    for room in (*ROOM, None):
        if not open_langs:
            break
        reached = score_at_rank(pairs, int(top * room)) if room else {}
        least = F.lit(0)
        for lang in open_langs:
            least = F.when(F.col("lang") == lang, reached.get(lang, 0)).otherwise(least)
        now = pairs.where(F.col("lang").isin(open_langs))
        wanted = bitmaps(now, [(SCALE * F.col("a").cast("decimal(38,0)")) >= least * F.col(c) for c in ("l", "r")] + [F.col("score") >= least])
        triples = counted(docs.where(F.col("lang").isin(open_langs)), triples_of(frequent, *wanted)).where(F.col("a") >= least_count)
        triples = pinned(scored_triples(triples, pairs))
        around = triples.select("lang", F.explode(F.array("front", "back")).alias("phrase"), F.col("a").alias("longer"))
        around = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
        whole = now.join(around, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {part_percent} * a")
        columns = ["lang", "phrase", "a", "l", "r", "score"]
        found = pinned(whole.select(*columns).unionByName(triples.select(*columns)).where(F.col("score") >= least))
        counts = dict(found.groupBy("lang").count().collect())
        done = [lang for lang in open_langs if counts.get(lang, 0) >= top or not reached.get(lang)]
        found = found.where(F.col("lang").isin(done))
        settled = found if settled is None else settled.unionByName(found)
        open_langs = [lang for lang in open_langs if lang not in done]
    if settled is None:
        settled = pairs.select("lang", "phrase", "a", "l", "r", "score")
    best = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = settled.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(sizes), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language of ``documents`` whose words belong together most."""
    return collocations(read(spark, folder, "documents"))
