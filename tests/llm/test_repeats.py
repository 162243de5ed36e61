"""Repeated strings, repeated passages and near copies against versions that compare everything."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash

from tests.llm.corpus import WORDS, key, odd_rows, sentence, table
from touchline.llm import passages, simhash, substrings


def corpora():
    near = sentence(20, 300).split()
    copies = [(100 + i, " ".join(near[:i * 7] + ["changed"] + near[i * 7 + 1:]), "en", "a", 1) for i in range(12)]
    yield odd_rows() + copies
    yield []


def test_repeated_strings_go_wherever_they_start(spark):
    for rows in corpora():
        texts = [(r[1] or "").encode() for r in rows]
        seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
        want = []
        for row, text in zip(rows, texts):
            gone = np.zeros(len(text) + 1, bool)
            for i in range(len(text) - 199):
                if seen[text[i:i + 200]] > 1:
                    gone[i:i + 200] = True
            spans = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if len(text) else 0
            want.append((row[0], len(text), int(gone.sum()), spans, bytes(np.frombuffer(text, np.uint8)[~gone[:-1]])))
        found = substrings.remove_repeated_substrings(table(spark, rows)).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
        assert sorted(((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found), key=key) == sorted(want, key=key)


def test_later_documents_lose_shared_passages(spark):
    for rows in corpora():
        split = [(float("inf") if r[0] is None else r[0], WORDS.findall(r[1] or "")) for r in rows]
        first = {}
        for i, words in split:
            for a in range(len(words) - 12):
                run = tuple(words[a:a + 13])
                first[run] = min(i, first.get(run, i))
        want = []
        for row, (i, words) in zip(rows, split):
            gone = [False] * len(words)
            for a in range(len(words) - 12):
                if first[tuple(words[a:a + 13])] < i:
                    gone[a:a + 13] = [True] * 13
            want.append((row[0], len(words), sum(gone), " ".join(w for w, out in zip(words, gone) if not out)))
        found = passages.remove_repeated_passages(table(spark, rows)).select("doc_id", "n_words", "n_removed", "kept_text").collect()
        assert sorted(map(tuple, found), key=key) == sorted(want, key=key)


def fingerprint(text):
    words = WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_share_the_smallest_id(spark):
    for rows in corpora():
        prints = [fingerprint(r[1]) for r in rows]
        group = list(range(len(rows)))
        for _ in rows:  # as many rounds as the longest chain can need
            group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
        smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
        want = [(r[0], p, smallest[g]) for r, p, g in zip(rows, prints, group)]
        docs = table(spark, rows)
        found = simhash.near_duplicates(docs).select("doc_id", "fingerprint", "component_id").collect()
        assert sorted(((r[0], r[1] % 2 ** 64, r[2]) for r in found), key=key) == sorted(want, key=key)
        one = simhash.one_of_each(docs)
        assert one.columns == docs.columns
        assert one.count() == len(set(group))


def test_every_pair_within_the_distance_meets_in_some_part():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2 ** 63, 300, dtype=np.uint64)
    for total in (10, 10 ** 6, 10 ** 9):
        plan = simhash.plan_search(prints, total, 4)
        assert sorted(b for group, _ in plan for b in group) == sorted(set(b for group, _ in plan for b in group))
        assert sum(threshold + 1 for _, threshold in plan) == 5
        for _ in range(300):
            flipped = set(rng.choice(64, 4, replace=False).tolist())
            assert any(len(flipped & set(group)) <= threshold for group, threshold in plan)


def test_a_large_index_entry_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 10)
    prints = [1 << b for b in range(40)] + [0, (1 << 50) - 1]
    docs = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    linked = {x for r in simhash.near_links(docs).collect() for x in r}
    assert linked == set(prints[:-1])


def test_a_buckets_strings_are_found_in_little_memory():
    rng = np.random.default_rng(1)
    half = rng.integers(97, 123, 2 << 20, np.uint8).tobytes().decode()  # made-up text that repeats once
    bucket = pa.table({"text": [half, half]})
    tracemalloc.start()
    found = sum(len(data) // 9 for _, data in substrings.ask_anchors(bucket, 200, 3))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > len(half) // 200 and peak < 80 << 20
