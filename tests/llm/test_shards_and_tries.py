"""Shards along a Hilbert curve, and the trie of conversations against one built step by step."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import pytest

from tests.llm.corpus import odd_rows, sentence, table
from touchline.llm import prefix_trie, sharding
from touchline.llm.tables import looked_up, numbered


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 1), (2, 4), (3, 3), (4, 2)])
def test_the_curve_takes_single_steps_and_misses_no_cell(dimensions, bits):
    cells = {sharding.curve_index(p, bits): p for p in product(range(1 << bits), repeat=dimensions)}
    assert sorted(cells) == list(range(1 << bits * dimensions))
    assert all(sum(abs(a - b) for a, b in zip(cells[i], cells[i + 1])) == 1 for i in range(len(cells) - 1))


def test_shards_are_even_and_hold_short_ranges(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, sentence(i, rng.randint(1, 60)), rng.choice(["de", "en", "fr", None]), f"src{min(i % 12, 8)}", rng.randint(1, 10 ** 6)) for i in range(2000)]
    docs = table(spark, rows + odd_rows()).withColumnRenamed("kept", "_shard").withColumnRenamed("rule", "curve")
    found = sharding.shard_rows(docs, ["source", "lang", "n_chars"], 16).collect()
    assert len(found) == len(rows) + len(odd_rows())
    slots = defaultdict(list)
    for r in found:
        slots[r["_shard"]].append(r["_slot"])
    assert sorted(slots) == list(range(16)) and {len(s) for s in slots.values()} <= {len(found) // 16, len(found) // 16 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # A filter on any of the columns reads far fewer shards than all.
    sharding.write_shards(docs.select("doc_id", "text", "source", "lang", "n_chars"), f"{tmp_path}/shards", ["source", "lang", "n_chars"], 16)
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert written.count() == len(found)
    for wanted in ("source = 'src3'", "lang = 'fr'", "n_chars < 100000"):
        assert written.where(wanted).select("shard").distinct().count() <= 10
    assert written.where("source = 'src3' and lang = 'fr' and n_chars < 100000").select("shard").distinct().count() <= 3


@pytest.mark.parametrize("count", [0, 1, 5])
def test_few_rows_leave_shards_empty(spark, count):
    found = sharding.shard_rows(table(spark, odd_rows()[:count]), ["source", "lang"], 40).collect()
    assert len({r["_shard"] for r in found}) == count and all(r["_slot"] == 0 for r in found)


def test_places_span_partitions(spark):
    rows = [("a" if i % 3 else "b", i * 7919 % 1000) for i in range(1000)] + [(None, 1)]
    docs = spark.createDataFrame(rows, "name string, value long")
    found = numbered(docs, [docs["value"]], ["name"]).collect()
    for name in ("a", "b", None):
        values = sorted(v for n, v in rows if n == name)
        assert sorted((r["_at"], r["value"]) for r in found if r["name"] == name) == (list(enumerate(values)) if name else [])


def test_a_lookup_finds_hot_and_rare_keys(spark):
    rows = spark.createDataFrame([(i % 7 if i % 2 else 0, i) for i in range(500)], "k long, v long")
    keys = rows.groupBy("k").count().where("k <> 3")
    assert sorted(map(tuple, looked_up(rows, keys, ["k"], "count").collect())) == sorted(map(tuple, rows.join(keys, "k").collect()))


def brute_force(rows):
    """The trie of the rebuilt conversations, node by node."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(own):
        shared = zlib.crc32(str(c).encode()) % 9
        turns = own.get(c - c % 5, [])[:shared] + own[c][shared:]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
        ends[tuple(turns)].append(c)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    return sorted((convs[0], len(path), members[path[:-1]][0] if path else -1, len(convs), children[path], leaves[path], saved[path],
                   hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest()) for path, convs in members.items())


def conversations():
    """Invented chat turns: common beginnings, equal conversations, repeated turns, nulls, and one that is very long."""
    rng = random.Random(8)
    rows = [(c, t, ["user", "assistant"][t % 2], f"t{rng.randint(0, 2)} é") for c in range(300) for t in range(rng.randint(1, 12)) if c % 35]
    rows += [(1000 + c, t, "user", "same") for c in range(60) for t in range(4)]
    rows += [(2000, t, "user", f"long {t % 3}") for t in range(700)] + [(2003, t, "user", f"long {t % 3}") for t in range(650)]
    return rows + [(3, None, None, None), (3, None, "user", "x"), (4, 1, "user", None), (4, 1, None, "z"), (4, 1, None, "z"), (10 ** 12, 0, "system", "ß" * 500)]


@pytest.mark.parametrize("size", [None, 1, 0])
def test_every_node_of_the_trie(spark, monkeypatch, size):
    monkeypatch.setattr(prefix_trie, "STRETCH", 50)
    monkeypatch.setattr(prefix_trie, "ID_BITS", 4)
    rows = conversations()[:size]
    want = brute_force(rows)
    path = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "'own' as node", "1 as depth")
    found = prefix_trie.rebuilt_trie(path.repartition(5)).na.fill(-1, ["parent_conv_id"]).collect()
    assert sorted(map(tuple, found)) == want


def test_turns_without_a_conversation_are_left_out(spark):
    path = spark.createDataFrame([(None, 1, "user", "a"), (0, 1, "user", "a")], "conv_id long, turn int, role string, text string")
    assert prefix_trie.rebuilt_trie(path).count() == 2
