"""Phrase mining against a version that counts everything."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tests.llm.corpus import SCHEMA, key, odd_rows, table
from touchline.llm import phrases


def brute_force(rows, top, least):
    """All phrases with their scores, straight from the definition."""
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        parts = {part for p, a in often.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        scored = []
        for p, a in often.items():
            if p not in parts:
                cut = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-cut[0], -a, " ".join(p).encode(), f[p[:cut[1]]], f[p[cut[1]:]]))
        found += [(lang, rank, p.decode(), -a, l, r, sizes[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return found


def texts(seed, count):
    """Invented sentences from few words, some of which like to stand together."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(12)] + ["Ärger", "x\u00a0y", "漢字", "A", "a"]
    groups = ["new york city", "new york", "ping pong", "à la carte", "one two three four"]
    return [" ".join(rng.choice(groups) if rng.random() < 0.2 else rng.choice(words) + rng.choice(["", "", "", ".", ", ", "\n", "\t"]) for _ in range(60)) for _ in range(count)]


@pytest.mark.parametrize("top", [5, 60, 2000])
def test_phrases_equal_those_of_a_full_count(spark, top):
    rows = [(i, t, ["en", "de", None][i % 3], "a", 1) for i, t in enumerate(texts(top, 300))] + odd_rows() + [(99, "hot pair " * 3000, "de", "a", 1)]
    found = phrases.collocations(table(spark, rows), top=top).collect()
    assert sorted(map(tuple, found), key=key) == sorted(brute_force(rows, top, 10), key=key)
    assert len(found) >= 3 * min(top, 20)


def test_full_bitmaps_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BITMAP_BITS", 8)
    rows = [(i, t, "en", "a", 1) for i, t in enumerate(texts(1, 150))]
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA), top=40).collect()
    assert sorted(map(tuple, found)) == sorted(brute_force(rows, 40, 10))


def test_scores_are_exact_beyond_64_bits(spark):
    row = spark.createDataFrame([(10 ** 13 + 1, 10 ** 13 + 3, 10 ** 13 + 7)], "a long, l long, r long").select(phrases.score("a", "l", "r")).first()
    assert row[0] == 10 ** 6 * (10 ** 13 + 1) ** 2 // ((10 ** 13 + 3) * (10 ** 13 + 7))


def test_no_texts_give_no_phrases(spark):
    assert phrases.collocations(table(spark, [])).count() == 0
    assert phrases.collocations(table(spark, [(1, None, "en", "a", 1), (2, "", None, "a", 1), (3, "a b", "en", "a", 1)])).count() == 0


@pytest.mark.parametrize("size", [1, 20, 300, 10 ** 6])
def test_slices_end_between_pieces(monkeypatch, size):
    monkeypatch.setattr(phrases, "SLICE_BYTES", size)
    rows = [*texts(3, 5), "", None, "no end " * 100, "x"]
    found = list(phrases.slices(pa.array(rows)))
    assert b"".join(s.tobytes() for s in found) == "".join((t or "") + "\n" for t in rows).encode()
    assert all(phrases.KIND[s[-1]] == 2 for s in found) and len(found) > 1 or size == 10 ** 6
