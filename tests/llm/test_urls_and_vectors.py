"""Url rules and exact vector search against versions that try everything."""

import math
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import key
from touchline.llm import nearest, url_rules

URLS = [
    "http://example.net/en/1", "https://WWW.Example.NET/en/", "https://example.net/fr/1", "http://net/", "http://net", "http://a.b.net?x=/en/",
    "http://internet/x", "http://example.com/de/", "http://x.example.com/de/a#b", "http://badexample.com/de/", "http://example.org/fr/a://b/c",
    "ftp://org/fr/", "http://org/de/", "example.net/en/", "", None, "://", "http:///de/", "x://y\n.net/\nz", "http://a.example.net:80/en/", "http://sub.x.example.net/en/deep/1",
    "http://é.net/ü", "http://example.net/en/1",
]
NESTED = [("block", "net", ""), ("allow", "example.net", "/en/"), ("block", "x.example.net", ""), ("allow", "x.example.net", "/en/deep/"), ("block", "é.net", "/")]


def verdict(url, rules):
    found = re.match(r"(?s)(.*?)://([^/?#]*)([^?#]*)", url or "")
    host, path = ("".join(c.lower() if "A" <= c <= "Z" else c for c in found[2]), found[3]) if found else ("", "")
    fitting = [(len(h) + len(p), len(h), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fitting)[2:] if fitting else (None, "allow")))


@pytest.mark.parametrize("rules", [url_rules.DEFAULT_RULES, NESTED])
def test_longest_fitting_rule_wins(spark, rules):
    pages = spark.createDataFrame([(i, u, "own", "own") for i, u in enumerate(URLS)], "page_id long, url string, rule string, stack string")
    found = url_rules.filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, found)) == sorted(((i, *verdict(u, rules)) for i, u in enumerate(URLS)), key=lambda r: r[0])
    assert url_rules.filter_urls(pages.limit(0), rules).count() == 0


def vectors():
    import random
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(6)]) for i in range(400)]
    rows += [(400 + i, [0.5, 0.5, 0.0, 0.0, 0.0, 0.0]) for i in range(60)]  # ties
    return rows + [(1000, None), (1020, [0.1, None, 0.0, 0.0, 0.0, 0.0]), (1040, [math.nan] * 6), (1060, [math.inf] * 6), (None, [0.1] * 6), (1080, [0.0] * 6)]


def test_search_is_exact(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 50)
    rows = vectors()
    usable = {i: [math.floor(64 * x) for x in v] for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in (i for i in usable if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)[:20]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.top_k(table, F.col("vec_id") % 20 == 0).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, found), key=key) == sorted(want)


def test_an_id_stored_many_times_takes_one_place(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [1.0, 0.0])] * 25 + [(2, [1.0 - i / 64, 0.0]) for i in range(25)] + [(i, [0.5, i / 64]) for i in range(3, 33)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.top_k(table, F.col("vec_id") == 0).orderBy("rank").select("vec_id", "score").collect()
    assert list(map(tuple, found)) == [(1, 4096), (2, 4096)] + [(i, 2048) for i in range(3, 21)]


def test_few_or_no_vectors(spark):
    rows = [(0, [1.0, 0.0]), (20, [0.5, 0.5]), (3, [0.0, 1.0])]
    for n, expected in ((3, 4), (1, 0), (0, 0)):
        table = spark.createDataFrame(rows[:n], "vec_id long, embedding array<float>")
        assert nearest.top_k(table, F.col("vec_id") % 20 == 0).count() == expected
