"""Exact top-k search by inner product with a pivot-distance index.

With one more component that gives all vectors the same norm, the largest inner product is the smallest distance.
Every vector is keyed by its nearest pivot and its distance from it, cut into rings of equal width. By the triangle
inequality a ring can hold a vector within r of a query only if it overlaps the ring from d - r to d + r, where d is
the query's distance from the pivot. A first search of the rings nearest to the query finds k vectors and with them
r; a second search covers every other ring that r reaches, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.tables import bounded_sample, pinned, read

K = 20
#: Pivots, the sample they are chosen from, and rings around each: all of fixed size.
PIVOTS, SAMPLE, RINGS = 24, 2000, 16
#: Vectors of a ring that are compared in one task; larger rings are split.
BLOCK = 4096
SCALE = 64


@dataclass
class Pivots:
    """``points`` have the extra component; ``norm`` is the common norm and ``width`` that of a ring."""

    points: np.ndarray
    norm: float
    width: float

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        extra = np.sqrt(np.maximum(self.norm ** 2 - (vectors ** 2).sum(axis=1), 0))
        raised = np.column_stack([vectors, extra])
        squares = 2 * self.norm ** 2 - 2 * raised @ self.points.T
        return np.sqrt(np.maximum(squares, 0))

    def ring(self, distances: np.ndarray) -> np.ndarray:
        return np.clip(distances / self.width, 0, RINGS - 1).astype(np.int64)


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1 if len(vectors) else 0)


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``vector``: the components' floor after scaling; vectors that are null, empty or hold null or
    non-finite components are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.where(F.coalesce(usable, F.lit(False)) & (F.size("embedding") > 0)).select("vec_id", scaled.alias("vector"))


def choose_pivots(vectors: DataFrame) -> Pivots:
    """Points of a bounded sample, each the farthest from those before it."""
    largest = vectors.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()[0] or 1.0
    sample = matrix(bounded_sample(vectors, "vec_id", SAMPLE).toArrow()["vector"])
    if not len(sample):
        sample = np.zeros((1, len((vectors.first() or [0, [0.0]])[1])))
    norm = float(np.sqrt(largest))
    raised = np.column_stack([sample, np.sqrt(np.maximum(norm ** 2 - (sample ** 2).sum(axis=1), 0))])
    chosen, apart = [0], np.full(len(raised), np.inf)
    for _ in range(min(PIVOTS, len(raised)) - 1):
        apart = np.minimum(apart, ((raised - raised[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(apart.argmax()))
    return Pivots(raised[chosen], norm, 2 * norm / RINGS)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort([ids[near], -scores[near]])[:k]]
    return np.lexsort([ids, -scores])[:k]


def search(queries: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``scores``, ``ids``: the k best ids of each index entry for each query sent to it.

    ``queries`` has an ``entry`` for each visit; both sides meet by it. Distances are compared for a whole entry at once.
    An id with several vectors takes one place, with its best score.
    """

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        names, scores, found = [], [], []
        if len(asked) and len(held):
            held = held.sort_by("vec_id")
            vectors = matrix(held["vector"])
            ids, starts = np.unique(held["vec_id"].to_numpy(), return_index=True)
            for start in range(0, len(asked), 256):
                part = asked.slice(start, 256)
                products = matrix(part["vector"]) @ vectors.T
                if len(ids) < len(vectors):
                    products = np.maximum.reduceat(products, starts, axis=1)
                for query, row in zip(part["query_id"].to_pylist(), products):
                    others = row if query not in ids else np.where(ids == query, -np.inf, row)
                    top = best(others, ids, k)
                    top = top[others[top] > -np.inf]
                    names.append(query)
                    scores.append(others[top].astype(np.int64))
                    found.append(ids[top])
        return pa.table({"query_id": pa.array(names, pa.int64()), "scores": pa.array(scores, pa.list_(pa.int64())), "ids": pa.array(found, pa.list_(pa.int64()))})

    return queries.groupBy("entry").cogroup(index.groupBy("entry")).applyInArrow(compare, "query_id long, scores array<long>, ids array<long>")


def best_of_all(found: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score`` from the entries' results; each id once, with its best score."""
    pairs = found.select("query_id", F.explode(F.arrays_zip("scores", "ids")).alias("pair"))
    scores = pairs.groupBy("query_id", F.col("pair.ids").alias("vec_id")).agg(F.max("pair.scores").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top_k(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """The k other vectors with the highest integer inner product for every vector with ``is_query``.

    ``vectors`` has ``vec_id`` and ``embedding``; see ``integer_vectors`` for those left out. Ties go to the
    smaller vec_id; a query has fewer rows if there are fewer vectors. An id with several vectors is one neighbour and
    one query, with the best score of any of them, and null ids take no part. All vectors need the same length.
    """
    rows = pinned(integer_vectors(vectors.where("vec_id is not null")).distinct())
    pivots = choose_pivots(rows)
    count = len(pivots.points)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                apart = pivots.distances(matrix(batch["vector"]))
                nearest = apart.argmin(axis=1)
                ring = pivots.ring(apart[np.arange(len(apart)), nearest])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest * RINGS + ring)], [*batch.schema.names, "ring"])

    index = pinned(rows.mapInArrow(keyed, "vec_id long, vector array<double>, ring long"))
    # One row for each ring in use, at most PIVOTS * RINGS.
    sizes = {r["ring"]: r["count"] for r in index.groupBy("ring").count().collect()}
    blocks = {ring: -(-n // BLOCK) for ring, n in sizes.items()}
    most = max(blocks.values(), default=1)
    split = F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair])[F.col("ring")] if blocks else F.lit(1)
    entries = index.withColumn("entry", F.col("ring") * most + F.pmod(F.xxhash64("vec_id", "vector"), split))
    used = np.array(sorted(sizes), np.int64)
    held = np.array([sizes[r] for r in used.tolist()], np.int64)

    def gaps(vectors: np.ndarray) -> np.ndarray:
        """Least possible distance of each query from what lies in each used ring."""
        apart = pivots.distances(vectors)[:, used // RINGS]
        inner, outer = used % RINGS * pivots.width, (used % RINGS + 1) * pivots.width
        return np.maximum(np.maximum(inner - apart, apart - outer), 0)

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """First the rings nearest to a query that hold more than k vectors together; later those its reach adds."""
        for batch in batches:
            if not len(batch):
                continue
            vectors = matrix(batch["vector"])
            away = gaps(vectors)
            order = np.argsort(away, axis=1, kind="stable")
            enough = (np.cumsum(held[order], axis=1) - held[order]) <= k
            first = np.zeros(away.shape, bool)
            np.put_along_axis(first, order, enough, axis=1)
            chosen = first
            if "least" in batch.schema.names:
                least = batch["least"].to_numpy(zero_copy_only=False).astype(float)
                # Squared distance of the k-th best; one more for the rounding of square roots.
                reach = np.sqrt(np.maximum(2 * pivots.norm ** 2 - 2 * least, 0) + 1)
                chosen = ~first & ~(away > reach[:, None])
            at, ring = np.nonzero(chosen)
            parts = np.array([blocks[r] for r in used.tolist()])[ring]
            at, ring = np.repeat(at, parts), np.repeat(ring, parts)
            block = np.arange(len(at)) - np.repeat(np.cumsum(parts) - parts, parts)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(at)), batch["vector"].take(pa.array(at)), pa.array(used[ring] * most + block)], ["query_id", "vector", "entry"])

    queries = rows.where(is_query)
    visited = "query_id long, vector array<double>, entry long"
    near = pinned(search(queries.mapInArrow(visits, visited), entries, k))
    kth = best_of_all(near, k).groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    reached = queries.join(kth.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").mapInArrow(visits, visited)
    return best_of_all(near.unionByName(search(reached, entries, k)), k)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of ``embeddings`` for every vector whose id is divisible by 20."""
    return top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
