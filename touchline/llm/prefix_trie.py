"""A trie of conversations that begin alike, with totals over the subtree of every node.

A node stands for one sequence of first turns. It is named by the smallest conversation that begins with it and by its
depth, so the way from a node up to the root is the way back through that conversation.

Subtree totals are rolled up in bands of depth. Within a band, each node's value goes to its ancestors there. The nodes
on top of the bands then form a trie that is lower by the height of a band; its totals are found the same way, and each
goes to the band above it. A node thus sends its value to a band's height of ancestors at most, and the rounds grow
with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.tables import looked_up, numbered, pinned, read

#: Turns taken over from the first conversation of each group of GROUP ids: 0 to MOST_SHARED.
GROUP, MOST_SHARED = 5, 8
#: Depths in a band.
BAND = 8
#: Turns summed up in one window; longer conversations are dealt out in such stretches.
STRETCH = 1024
#: Conversations that end in one node are joined to texts of 2**ID_BITS ids at most.
ID_BITS = 12
#: Characters by which turns of the same number are put in order; a digest decides beyond them.
ORDER_CHARS = 64


def in_order(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``at`` (place from 0), ``one`` and ``two`` (digests of role and text), ``size`` (bytes of the text).

    Turns come by number, null first; those with the same number by role and text. Null role or text is empty; turns
    without a conversation are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.select("conv_id", "turn", role.alias("role"), F.substring(text, 1, ORDER_CHARS).alias("start"),
                                 F.xxhash64(F.lit(1), role, text).alias("one"), F.xxhash64(F.lit(2), role, text).alias("two"),
                                 F.octet_length(text).cast("long").alias("size"))
    order = [F.col("turn").asc_nulls_first(), *map(F.col, ("role", "start", "one", "two"))]
    return numbered(turns.where("conv_id is not null"), order, ["conv_id"]).select("conv_id", F.col("_at").alias("at"), "one", "two", "size")


def rebuilt(turns: DataFrame, origin: Column, shared: Column) -> tuple[DataFrame, DataFrame]:
    """Conversations whose first ``shared`` turns are those of ``origin`` (both are functions of ``conv_id``).

    Gives (``conv_id``, ``depth``, ``one``, ``two``, ``size``) for every turn, depths from 1, and (``conv_id``, ``last``)
    with the depth at which each conversation ends.
    """
    lengths = turns.groupBy("conv_id").agg(F.count("*").alias("turns"))
    firsts = turns.where(F.col("at") < MOST_SHARED).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("at", "one", "two", "size"))).alias("head"))
    taken = F.slice(F.coalesce("head", F.array().cast("array<struct<at:bigint,one:bigint,two:bigint,size:bigint>>")), 1, F.col("shared"))
    plans = lengths.select("conv_id", "turns", origin.alias("origin"), shared.cast("int").alias("shared"))
    plans = pinned(plans.join(firsts.withColumnRenamed("conv_id", "origin"), "origin", "left").select("conv_id", "turns", "shared", taken.alias("head")))
    heads = plans.select("conv_id", F.explode("head").alias("turn")).select("conv_id", (F.col("turn.at") + 1).alias("depth"), "turn.one", "turn.two", "turn.size")
    moved = plans.select("conv_id", "turns", "shared", (F.size("head") - F.col("shared")).alias("by"))
    own = looked_up(turns, moved, ["conv_id"], "turns").where("at >= shared").select(
        "conv_id", (F.col("at") + F.col("by") + 1).alias("depth"), "one", "two", "size")
    ends = plans.select("conv_id", (F.size("head") + F.greatest(F.col("turns") - F.col("shared"), F.lit(0))).alias("last"))
    return heads.unionByName(own), ends


def with_prefixes(turns: DataFrame) -> DataFrame:
    """``turns`` with ``prefix``, which is equal for equal sequences of turns from the first up to this one.

    It is made of two sums of 64-bit hashes of each turn and its depth, so stretches of a conversation can be summed
    apart and put together.
    """
    stretch = F.expr(f"(depth - 1) div {STRETCH}")
    hashed = [F.xxhash64(c, "depth").cast("decimal(38,0)").alias(c) for c in ("one", "two")]
    rows = turns.select("conv_id", "depth", "size", stretch.alias("stretch"), *hashed)
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("conv_id", "stretch").agg(F.sum("one").alias("one"), F.sum("two").alias("two"))
    before = totals.select("conv_id", "stretch", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("one", "two")])
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.select("conv_id", "stretch", "depth", "size", *[F.sum(c).over(so_far).alias(c) for c in ("one", "two")])
    prefix = F.struct(*[F.xxhash64(F.col(c) + F.col(f"{c}_before")).alias(c) for c in ("one", "two")])
    return summed.join(before, ["conv_id", "stretch"]).select("conv_id", "depth", "size", prefix.alias("prefix"))


def subtree_totals(paths: DataFrame, values: list[str], deepest: int) -> DataFrame:
    """``node``, ``depth`` and the sums of ``values`` over the subtree of every node.

    ``paths`` has a row for each conversation and depth: ``conv_id``, ``depth``, ``node`` (the conversation that names
    the node there) and the node's values, which are 0 where it has another conversation's name.
    """
    band = F.expr(f"depth div {BAND}")
    # What a conversation's own nodes send to an ancestor is summed up beforehand.
    below = Window.partitionBy("conv_id", "band").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    sent = paths.withColumn("band", band).select("node", "depth", *[F.sum(v).over(below).alias(v) for v in values])
    within = pinned(sent.groupBy("node", "depth").agg(*[F.sum(v).alias(v) for v in values]))
    if deepest < BAND:
        return within
    tops = paths.where(F.col("depth") % BAND == 0).select("conv_id", "depth", "node")
    own = within.withColumn("conv_id", F.col("node"))
    tops = tops.join(own, ["conv_id", "node", "depth"], "left").select(
        "conv_id", band.alias("depth"), "node", *[F.coalesce(v, F.lit(0)).alias(v) for v in values])
    complete = subtree_totals(pinned(tops), values, deepest // BAND).where("depth > 0")
    carried = complete.select(F.col("node").alias("conv_id"), (F.col("depth") - 1).alias("band"), *values)
    above = paths.select("conv_id", "depth", "node", band.alias("band")).join(carried, ["conv_id", "band"]).select("node", "depth", *values)
    return within.unionByName(above).groupBy("node", "depth").agg(*[F.sum(v).alias(v) for v in values])


def hashed_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ``ids`` of each node, from rows sorted by node and then by ids."""
    now, digest = None, None
    for batch in batches:
        done = []
        for node, depth, ids in zip(*(batch[c].to_pylist() for c in ("node", "depth", "ids"))):
            if (node, depth) == now:
                digest.update(b",")
            else:
                if now:
                    done.append((*now, digest.hexdigest()))
                now, digest = (node, depth), hashlib.sha256()
            digest.update(ids.encode())
        yield listed(done)
    yield listed([(*now, digest.hexdigest())] if now else [])


def listed(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())], ["node", "depth", "ends"])


def list_digests(ends: DataFrame) -> DataFrame:
    """``node``, ``depth``, ``ends``: SHA-256 of the conversations that end in each node, in the order of their ids.

    Ids are joined in short ranges first. A digest has to go through a list from end to end, which one task does for
    each node, a range at a time.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    ranges = ends.groupBy("node", "depth", F.shiftright("conv_id", ID_BITS).alias("range")).agg(ids.alias("ids"))
    rows = ranges.repartition("node", "depth").sortWithinPartitions("node", "depth", "range").select("node", "depth", "ids")
    return rows.mapInArrow(hashed_lists, "node long, depth long, ends string")


def trie(turns: DataFrame, ends: DataFrame) -> DataFrame:
    """All nodes of the trie of the given conversations (as :func:`rebuilt` gives them).

    ``conv_id`` (the smallest with this beginning), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (in the subtree), ``saved_bytes`` (text that the subtree holds once instead of once
    for each conversation) and ``ends_sha256`` (of the comma-joined ids of conversations that end here).
    """
    root = F.struct(F.lit(0).cast("long").alias("one"), F.lit(0).cast("long").alias("two"))
    starts = ends.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("size"), root.alias("prefix"))
    members = pinned(with_prefixes(turns).unionByName(starts))
    named = pinned(members.groupBy("depth", "prefix").agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.first("size").alias("bytes")))
    paths = pinned(looked_up(members.select("conv_id", "depth", "prefix"), named, ["depth", "prefix"], "n_convs").drop("prefix"))
    # A node's parent is where its conversation was one turn before.
    own, before = paths.where("conv_id = node"), paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent_conv_id"))
    nodes = own.drop("conv_id").join(before.withColumnRenamed("conv_id", "node"), ["node", "depth"], "left")
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = pinned(nodes.join(children, ["node", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    values = nodes.select("node", "depth", F.col("node").alias("conv_id"), (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes"))
    valued = paths.select("conv_id", "depth", "node").join(values, ["conv_id", "node", "depth"], "left").na.fill(0, ["n_leaves", "saved_bytes"])
    deepest = named.agg(F.max("depth")).first()[0] or 0
    totals = subtree_totals(pinned(valued), ["n_leaves", "saved_bytes"], deepest)
    last = paths.join(ends.withColumnRenamed("last", "depth"), ["conv_id", "depth"]).select("node", "depth", "conv_id")
    digests = list_digests(last)
    return nodes.join(totals, ["node", "depth"]).join(digests, ["node", "depth"], "left").select(
        F.col("node").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
        F.coalesce("ends", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def rebuilt_trie(conversations: DataFrame) -> DataFrame:
    """The trie of conversations (``conv_id``, ``turn``, ``role``, ``text``) that each took over their first turns from
    the first one of their group.

    A group is GROUP ids in a row. How many turns are taken over (0 to MOST_SHARED) follows from the id's checksum. If
    that first conversation is missing, the turns just go. Other columns don't matter; no conversation gives no node.
    """
    origin = F.col("conv_id") - F.col("conv_id") % GROUP
    shared = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (MOST_SHARED + 1)
    return trie(*rebuilt(in_order(conversations), origin, shared))


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """What ``conversations`` would save if equal beginnings were stored once, for every node of their trie."""
    return rebuilt_trie(read(spark, folder, "conversations")).withColumnRenamed("saved_bytes", "saved_tokens")
