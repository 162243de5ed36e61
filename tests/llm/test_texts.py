"""Tokens, languages, toxicity, quality and source mixing on small corpora."""

import os
import random
import string
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import SCHEMA, WORDS, key, odd_rows, sentence, table
from touchline.llm import bpe, language, mixing, quality, toxicity
from touchline.llm.ngrams import ngram_buckets, ngram_counts
from touchline.llm.tables import bounded_sample, fold_of


def test_tokens_equal_the_tokenizer_library_and_decode_to_the_text(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = odd_rows() + [(20, "a<|endoftext|> b <|endoftext|><|endoftext|>", "en", "a", 1), (21, "don't  stop\n\n x  ", "en", "a", 1)]
    encoded = bpe.encode(table(spark, rows), and_decode=True)
    found = bpe.decode(encoded.withColumnRenamed("decoded", "at_once")).where("decoded = at_once").select("text", "token_ids", "decoded").collect()
    assert len(found) == len(rows)
    for text, ids, decoded in found:
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert decoded == (text or "")
    assert bpe.encode(table(spark, [])).count() == 0


def test_every_character_is_split_as_the_library_does():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [f"{chr(c)}a1 {chr(c)} " for c in range(0x3400) if not 0xD800 <= c < 0xE000]
    for text, ids in zip(texts, bpe.vocabulary(bpe.read_vocabulary()).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_very_long_words_take_little_memory():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own = bpe.vocabulary(bpe.read_vocabulary())
    texts = ["".join(random.Random(n).choices(letters, k=n)) for n in (99, 100, 101, 5000) for letters in ("ab", string.ascii_letters, "漢字é")]
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    word = sentence(7, 400_000).replace(" ", "")
    tracemalloc.start()
    ids = own.encode([word])[0]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert own.decode(ids) == word and word not in own.words
    assert most < 30 * len(word)


def test_portions_cover_all_items_in_order():
    assert list(bpe.portions([], 5)) == [] and list(bpe.portions([0], 5)) == [(0, 1)]
    assert list(bpe.portions([2, 3, 1, 9, 0, 0, 5], 5)) == [(0, 2), (2, 3), (3, 4), (4, 7)]
    assert list(bpe.portions([0] * 5, 5, count=2)) == [(0, 2), (2, 4), (4, 5)]


def test_language_is_learned_from_text_alone(spark):
    letters = {"xx": "abcde", "yy": "defgh", "zz": "ghijk"}
    rows = [(i, sentence(i, 30, letters[lang]), lang, None, 1) for i in range(300) for lang in [list(letters)[i % 3]]]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.fit(docs.where(fold_of(F.col("doc_id"), 5) != 0))
    found = language.identify(docs.where(fold_of(F.col("doc_id"), 5) == 0), model).collect()
    assert len(found) > 30 and all(r["lang"] == r["lang_pred"] and 0.5 < r["score"] <= 1 for r in found)
    odd = language.identify(table(spark, odd_rows()), model).collect()
    without = [r for r in odd if not r["text"] or not any(c.isalpha() for c in r["text"])]
    assert len(odd) == len(odd_rows()) and len(without) == 3
    assert all((r["lang_pred"], r["score"], r["accepted"]) == ("und", 0.0, False) for r in without)
    assert language.identify(docs, language.fit(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_folds_follow_the_checksum_of_the_id(spark):
    ids = [0, 1, -5, 10 ** 12]
    found = spark.createDataFrame([(i,) for i in ids], "i long").select("i", fold_of(F.col("i"), 4)).collect()
    assert [tuple(r) for r in found] == [(i, zlib.crc32(str(i).encode()) % 4) for i in ids]


def test_a_sample_stays_bounded_without_ids(spark):
    rows = spark.range(4000).selectExpr("cast(null as long) as doc_id", "cast(id as string) as text")
    assert 100 < bounded_sample(rows, "doc_id", 200).count() < 300


def test_toxic_texts_are_told_from_others(spark):
    # Made up for the test: "grumph" and "snarl" stand for abuse.
    rows = [(i, sentence(i, 80) + (" you grumph " if i % 6 == 0 else " snarling " if i % 6 == 1 else " ") + sentence(9000 + i, 40), "en", "a", 1) for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 6 < 2)) for i in range(400)] + [(None, 1), (3, None), (0, 0)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    found = toxicity.score_toxicity(docs.where("doc_id >= 400"), model).collect()
    assert np.mean([r["toxic"] == int(r["doc_id"] % 6 < 2) for r in found]) > 0.97
    odd = toxicity.score_toxicity(table(spark, odd_rows()), model).select("toxicity", "toxic").collect()
    assert len(odd) == len(odd_rows()) and all(0 <= s <= 1 and t == int(s >= 0.3) for s, t in odd)
    assert toxicity.score_toxicity(docs, toxicity.fit(docs, labels.limit(0))).where("toxicity is null").count() == 0


def test_quality_counts_and_outliers(spark):
    rows = [(100 + i, sentence(i, 120), "en", "a", 1) for i in range(300)]
    rows += [(500 + i, " ".join(w + " #|" for w in sentence(i, 60).split()), "en", "a", 1) for i in range(3)]
    rows += odd_rows() + [(30, "a b c a b c a b c x\nx\nx\n \n" + sentence(8, 80), "en", "a", 1)]
    found = quality.judge_quality(table(spark, rows)).collect()
    want = []
    for i, text, *_ in rows:
        words, lines = WORDS.findall(text or ""), [x for x in (text or "").split("\n") if WORDS.search(x)]
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {a + k for a, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        want.append((i, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
                     len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words)))
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted((tuple(r[n] for n in names) for r in found), key=key) == sorted(want, key=key)
    kept = {r["doc_id"]: r["kept"] for r in found}
    assert all(kept[100 + i] for i in range(300)) and not any(kept[500 + i] for i in range(3))
    assert not any(r["kept"] and r["base_failed"] for r in found)
    assert quality.judge_quality(table(spark, [])).count() == 0


def test_a_third_of_junk_does_not_widen_the_usual_range(spark):
    # The texts full of symbols are made up for the test.
    rows = [(i, " ".join(w + " #|" * (i % 3 == 0) for w in sentence(i, 80).split()), "en", "a", 1) for i in range(600)]
    found = quality.judge_quality(table(spark, rows)).select("doc_id", "base_failed", "kept").collect()
    assert not any(r["base_failed"] for r in found)
    assert all(r["kept"] == (r["doc_id"] % 3 > 0) for r in found)


def test_sources_with_different_habits_get_their_own_thresholds(spark):
    # Made-up texts: prose with some junk of one symbol in two words, and tables that use as many as a matter of course.
    marked = lambda i, every: " ".join(w + "|" * (every > 0 and k % every == 0) for k, w in enumerate(sentence(i, 120).split()))
    prose = [(i, marked(i, 2 * (i % 10 == 0)), "en", "prose", 1) for i in range(300)]
    tables = [(1000 + i, " ".join(w + "|" * (9 if i % 10 == 0 else (k % 3 > 0) + (i + k) % 7 // 6) for k, w in enumerate(sentence(i, 100 + i % 40).split())), "en", "tables", 1)
              for i in range(300)]
    found = quality.judge_quality(table(spark, prose + tables)).selectExpr("doc_id", "kept", "n_symbols / n_words as rate").collect()
    assert all(r["kept"] == (r["doc_id"] % 10 > 0) for r in found)
    dropped, usual = [r["rate"] for r in found if not r["kept"]], [r["rate"] for r in found if r["kept"]]
    assert min(dropped) < max(usual)  # no single threshold would do


def test_long_texts_are_counted_in_slices():
    text = sentence(3, 400) + " é漢" * 50
    for text in (text, "", "a"):
        whole = np.bincount(ngram_buckets(text, (2, 3, 4), 15), minlength=1 << 15)
        assert all((ngram_counts(text, (2, 3, 4), 15, step) == whole).all() for step in (1, 7, 1000, 1 << 20))
    tracemalloc.start()
    ngram_counts("language " * 1_200_000, (2, 3, 4), 15)
    toxicity.ToxicityModel(np.ones(1 << toxicity.BITS, np.float32), 0.0).score("language " * 1_200_000)
    assert tracemalloc.get_traced_memory()[1] < 200_000_000
    tracemalloc.stop()


def test_outliers_on_both_sides_and_wide_shares_leave_a_range(spark):
    lengths = {0: 1.0, 1: 1.0, 2: 40.0, 3: 40.0}
    rows = [("en", "a", 200, 20, 0.0, i / 1200, 0.0, lengths.get(i % 12, 5 + i % 5 / 100)) for i in range(600)]
    scored = spark.createDataFrame(rows, "lang string, source string, n_words long, n_lines long, symbols_per_word double, dup_line_share double, repeated_share double, word_length double")
    fence = quality.adaptive_fences(scored).first()
    assert 1 < fence["word_length_low"] < 5 and 5.04 < fence["word_length_high"] < 40
    assert 0.5 < fence["dup_line_share_high"] < 0.95


def shared_out(sizes):
    """Targets by resharing the excess until no source is above three times its size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / sum(weight[x] for x in names if x not in full) for s in names}
        above = {s for s in names if s not in full and target[s] > 3 * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("rows", [odd_rows(), [(i, sentence(i, 5 + i % 40), "en", "bcdef"[min(i % 17, 4)], 1) for i in range(3000)], []])
def test_sources_reach_their_targets(spark, rows):
    docs = table(spark, rows)
    found = mixing.mix(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, _, source, _ in rows:
        sizes[source] += len(WORDS.findall(text or ""))
    target = shared_out(sizes) if rows else {}
    assert len(found) == len(rows)
    for r in found:
        assert r["_source_size"] == sizes[r["source"]] and r["_target"] == pytest.approx(target[r["source"]])
        assert 0 <= r["_copies"] <= 3
        taken[r["source"]] += r["_copies"] * r["_size"]
    if len(rows) > 1000:
        assert all(taken[s] == pytest.approx(target[s], rel=0.15) for s in sizes)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["_copies"] for r in found)
