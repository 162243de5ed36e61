"""Shards that hold neighbouring metadata, so that readers with several kinds of filters skip most files.

Each metadata column is divided into cells of about equal row counts. A Hilbert curve goes through all combinations
of cells so that neighbours on the curve are neighbours in every column. Rows are sorted along the curve and cut into
runs: each shard then covers a short range of each column, which Parquet's statistics tell a reader.
"""

from __future__ import annotations

from collections import Counter
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.tables import numbered, read

SHARDS = 40
#: A column has 2**CELL_BITS cells; the curve's table has one entry for each combination.
CELL_BITS = 4
#: Accuracy of the approximate quantiles that divide a column.
ACCURACY = 10_000


def curve_index(cells: tuple[int, ...], bits: int) -> int:
    """Place of a point on the Hilbert curve through a cube with 2**bits cells a side, by Skilling's transform."""
    x, top = list(cells), 1 << (bits - 1)
    bit = top
    while bit > 1:  # undo the turns that the curve takes inside each larger cube
        for i in range(len(x)):
            if x[i] & bit:
                x[0] ^= bit - 1
            else:
                swapped = (x[0] ^ x[i]) & (bit - 1)
                x[0] ^= swapped
                x[i] ^= swapped
        bit >>= 1
    for i in range(1, len(x)):  # Gray code
        x[i] ^= x[i - 1]
    flips, bit = 0, top
    while bit > 1:
        if x[-1] & bit:
            flips ^= bit - 1
        bit >>= 1
    index = 0
    for k in reversed(range(bits)):
        for value in x:
            index = index << 1 | ((value ^ flips) >> k & 1)
    return index


def as_number(docs: DataFrame, by: list[str]) -> dict[str, Column]:
    """Each column as a number in the same order; text counts by six bytes after what all values have in common."""
    texts = [c for c in by if isinstance(docs.schema[c].dataType, T.StringType)]
    found = {c: F.col(c).cast("double") for c in by if c not in texts}
    if texts:
        ends = docs.agg(*[f(F.col(c).cast("binary")).alias(f"{n}_{i}") for i, c in enumerate(texts) for n, f in (("low", F.min), ("high", F.max))]).first()
        for i, c in enumerate(texts):
            low, high = bytes(ends[f"low_{i}"] or b""), bytes(ends[f"high_{i}"] or b"")
            shared = next((k for k, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
            six = F.rpad(F.hex(F.substring(F.col(c).cast("binary"), shared + 1, 6)), 12, "0")
            found[c] = F.conv(six, 16, 10).cast("double")
    return found


def along_curve(docs: DataFrame, by: list[str]) -> Column:
    """Place of each row on the curve through the cells of the columns ``by``; nulls are in the lowest cell."""
    numbers, cells = as_number(docs, by), 1 << CELL_BITS
    shares = [k / cells for k in range(1, cells)]
    cuts = docs.agg(*[F.percentile_approx(number, shares, ACCURACY).alias(f"c{i}") for i, number in enumerate(numbers.values())]).first()
    cell = F.lit(0)
    for i, number in enumerate(numbers.values()):
        # A frequent value takes up several cells, of which it has the first.
        above = [F.when(number > cut, times).otherwise(0) for cut, times in sorted(Counter(cuts[f"c{i}"] or []).items())]
        cell = cell * cells + sum(above, F.lit(0))
    places = [curve_index(point, CELL_BITS) for point in product(range(cells), repeat=len(by))]
    return F.get(F.expr(f"array({', '.join(map(str, places))})"), cell)


def shard_rows(docs: DataFrame, by: list[str], shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``_shard`` (0 to ``shards`` - 1) and ``_slot`` (place in it, from 0), in runs along the curve.

    Shards differ by one row at most. Ties on the curve are broken by doc_id, then by the other columns, so a cell
    with a third of all rows is cut like any other and reruns agree. Rows with nulls and repeated rows are dealt
    out too; with fewer rows than shards some stay empty; an empty table gives an empty result. Pass only the
    columns to keep: all are moved, but for any of the two names added. Two or three columns suit ``by``.
    """
    total, kept = docs.count(), [c for c in docs.columns if c not in ("_shard", "_slot")]
    # Packed, so that no column's name clashes with those added here.
    packed = docs.select(F.struct(*kept).alias("row"), along_curve(docs, by).alias("curve"), "doc_id", F.xxhash64(*kept).alias("ties"))
    placed = numbered(packed, [F.col("curve"), F.col("doc_id"), F.col("ties")])
    placed = placed.select("row", "_at", F.expr(f"int((_at * {shards}) div {max(1, total)})").alias("_shard"))
    first = F.expr(f"(_shard * {total}L + {shards - 1}) div {shards}")
    return placed.select(*[F.col("row").getField(c).alias(c) for c in kept], "_shard", (F.col("_at") - first).alias("_slot"))


def write_shards(docs: DataFrame, path: str, by: list[str], shards: int = SHARDS) -> None:
    """Write ``docs`` as Parquet, one folder ``shard=N`` for each shard with its rows in order."""
    placed = shard_rows(docs, by, shards).withColumnRenamed("_shard", "shard")
    placed.repartition(shards, "shard").sortWithinPartitions("shard", "_slot").drop("_slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place in it of every row of ``documents``, near others of like source, language and size."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, folder, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(docs, ["source", "lang", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("_shard").alias("shard"), F.col("_slot").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
