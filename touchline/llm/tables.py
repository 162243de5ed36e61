"""Reading the corpus tables and pinning intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The white space that separates words: space, tab, newline, vertical tab, form feed, carriage return.
SPACE = r"\x20\x09-\x0D"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate results that all executors reach: ``spark.checkpoint.dir``, or one in the SQL
    warehouse where that is unset."""
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return found or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"


def pinned(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so lost executors repeat nothing."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used`` and all but the text in ``_row``, where no name clashes with what an operator adds."""
    return docs.select(*used, F.struct(*[c for c in docs.columns if c != "text"]).alias("_row"))


def unpacked(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like`` again."""
    return docs.select(*[F.col("text") if c == "text" else F.col("_row").getField(c).alias(c) for c in like.columns])


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def fold_of(key: Column, folds: int) -> Column:
    """Fold 0 to ``folds`` - 1 of a row, from the CRC-32 of its key as text; null keys count as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows at most, picked by a hash of ``key`` so that reruns pick the same ones.

    Rows without a key are picked by a hash of all their columns, as nulls would share one hash.
    """
    share = min(1.0, limit / max(1, rows.count()))
    hashed = F.when(F.col(key).isNull(), F.xxhash64(*rows.columns)).otherwise(F.xxhash64(key))
    return rows.where(F.pmod(hashed, F.lit(1 << 32)) <= int(share * (1 << 32)))


#: A key with this share of a table's weight is looked up by broadcast, so at most the inverse of it are broadcast.
HOT_SHARE = 1 / 1000


def looked_up(rows: DataFrame, table: DataFrame, on: list[str], weight: str) -> DataFrame:
    """Inner join of ``rows`` with the one row that ``table`` has for each key, without a hot key.

    ``weight`` is a column of ``table`` that bounds how many of ``rows`` can have a key, up to a common factor.
    Both tables are read twice, so pin what is costly to compute.
    """
    total = table.agg(F.sum(F.col(weight).cast("double"))).first()[0] or 0.0
    is_hot = F.col(weight) >= total * HOT_SHARE
    hot = F.broadcast(table.where(is_hot))
    rest = rows.join(hot.select(*on), on, "left_anti").join(table.where(~is_hot), on)
    return rows.join(hot, on).unionByName(rest)


def numbered(rows: DataFrame, order: list[Column], within: list[str] | None = None) -> DataFrame:
    """``rows`` with ``_at``: their places from 0 in the order of ``order``, for each value of ``within`` anew.

    Rows are sorted over all partitions and counted in each, so a group of any size is spread over many tasks.
    ``order`` should leave no ties but between equal rows. The sorted rows are kept in the shared folder, as a
    repeated task could deal them out otherwise; pass only the columns that are needed.
    """
    within = within or []
    keys = [F.col(c) for c in within] + order
    slices = pinned(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("_at", F.monotonically_increasing_id()).withColumn("_slice", F.spark_partition_id()))
    earlier = Window.partitionBy(*within).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.groupBy(*within, "_slice").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    starts = starts.select(*within, "_slice", (F.col("_first") - F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).alias("_shift"))
    return slices.join(starts, [*within, "_slice"]).withColumn("_at", F.col("_at") - F.col("_shift")).drop("_slice", "_shift")
