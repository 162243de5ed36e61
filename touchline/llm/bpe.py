"""Byte-level BPE encoding and decoding with a given vocabulary.

The distinct words of a batch are put in a trie. A word's BPE tokens are found from left to right: a token that
ends at a position is the last token of that prefix exactly if it and the last token of the prefix before it
merge into those two tokens and no others. The state of a trie node is therefore one token, and a depth-first
walk hands it down, so a prefix shared by many words is encoded once. Words already met stay in a bounded cache.
Very long words, such as encoded images, share little and are walked alone, without nodes.
"""

from __future__ import annotations

import gc
import json
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from touchline.llm.tables import read


def word_pattern(letters: str, digits: str, white: str) -> str:
    """What BPE treats as a word: English contractions, and letters, digits or signs with a space before them."""
    return (rf" ?[{letters}]+|'(?:[stmd]|re|ve|ll)| ?[{digits}]+| ?[^{white}{letters}{digits}]+"
            rf"|[{white}]+(?![^{white}])|[{white}]+")


#: White space by the Unicode property; the regex module's \s has four control characters more.
WORD = regex.compile(word_pattern(r"\p{L}", r"\p{N}", r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"))
#: The same for texts of ASCII and Latin letters only, which the standard library splits faster.
LATIN = r"A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
LATIN_WORD, NOT_LATIN = re.compile(word_pattern(LATIN, "0-9", r"\t-\r ")), re.compile(rf"[^\x00-\x7f{LATIN}]")
#: Entries of the word cache, letters put in one trie, letters of a word that is walked alone, and texts and bytes
#: of text split at a time; they bound memory, not the result.
CACHED_WORDS, TRIE_LETTERS, LONG_WORD, TEXTS, TEXT_BYTES = 250_000, 200_000, 100, 500, 8 << 20
WORD_ENDS = -1


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def portions(sizes: Iterable[int], most: int, count: int | None = None) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of items whose sizes add up to ``most`` at most, or of one larger item; at most ``count`` items."""
    start = end = total = 0
    for size in sizes:
        if end > start and (total + size > most or end - start == count):
            yield start, end
            start, total = end, 0
        end, total = end + 1, total + size
    if end > start:
        yield start, end


class State:
    """The longest end of the bytes read that begins a token, and the tokens that end there, longest first."""

    __slots__ = ("read", "ends", "moves")

    def __init__(self, read: bytes, ends: list):
        self.read, self.ends, self.moves = read, ends, {}


class Vocabulary:
    """Tokens, merge ranks and special tokens of a ``tokenizers`` file with a byte-level BPE model."""

    def __init__(self, spec: bytes):
        tokenizer, letters = json.loads(spec), byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.ids = {as_bytes(t): i for t, i in tokenizer["model"]["vocab"].items() if t not in self.special}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in tokenizer["model"]["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.tokens = [b""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, i in [*self.ids.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.tokens[i] = token
        self.beginnings = {token[:n] for token in self.ids for n in range(len(token) + 1)}
        self.start = State(b"", [])
        self.states = {b"": self.start}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.follows: dict[int, dict[int, bool]] = defaultdict(dict)
        self.words: dict[str, bytes] = {}

    def merged(self, text: bytes) -> list[bytes]:
        """BPE by its definition: again and again merge the adjacent pair of lowest rank."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, last: int, token: int) -> bool:
        """Whether ``token`` stays a token of its own after ``last`` (-1: at a word's start)."""
        own = self.tokens[token]
        apart = [own] if last < 0 else [self.tokens[last], own]
        self.follows[token][last] = known = self.merged(b"".join(apart)) == apart
        return known

    def move(self, state: State, byte: int) -> State:
        """The state after one more byte."""
        read = state.read + bytes([byte])
        read = next(read[i:] for i in range(len(read) + 1) if read[i:] in self.beginnings)
        after = self.states.get(read)
        if after is None:
            ends = [(self.ids[read[i:]], len(read) - i) for i in range(len(read)) if read[i:] in self.ids]
            after = self.states[read] = State(read, [(token, size, self.follows[token]) for token, size in ends])
        state.moves[byte] = after
        return after

    def encode_trie(self, words: list[str]) -> None:
        """Put the token ids of ``words``, as little-endian 32-bit integers, into the cache."""
        root: dict = {}
        for word in words:
            node = root
            for byte in word.encode():
                below = node.get(byte)
                if below is None:
                    below = node[byte] = {}
                node = below
            node[WORD_ENDS] = word
        last = [-1]  # last[n]: last token of the path's first n bytes
        walk = [(0, root, self.start)]
        while walk:
            size, node, state = walk.pop()
            if size:
                del last[size:]
                for token, length, known in state.ends:
                    before = last[size - length]
                    fits = known.get(before)
                    if fits or fits is None and self.may_follow(before, token):
                        last.append(token)
                        break
            moves = state.moves
            for byte, below in node.items():
                if byte != WORD_ENDS:
                    walk.append((size + 1, below, moves.get(byte) or self.move(state, byte)))
                else:
                    found, at = [], size
                    while at:
                        found.append(last[at])
                        at -= len(self.tokens[last[at]])
                    self.words[below] = pack(f"<{len(found)}I", *reversed(found))

    def encode_alone(self, word: str) -> bytes:
        """The token ids of one word by the same states; it takes a few bytes of memory for each of its own."""
        last, state = array("i", [-1]), self.start
        for byte in word.encode():
            state = state.moves.get(byte) or self.move(state, byte)
            for token, length, known in state.ends:
                before = last[-length]
                fits = known.get(before)
                if fits or fits is None and self.may_follow(before, token):
                    last.append(token)
                    break
        found, at = array("i"), len(last) - 1
        while at:
            found.append(last[at])
            at -= len(self.tokens[last[at]])
        return np.array(found[::-1], "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers; special tokens' strings become those tokens."""
        split = []
        for text in texts:
            parts = self.special_split.split(text or "") if self.special_split else [text or ""]
            pattern = WORD if NOT_LATIN.search(text or "") else LATIN_WORD
            split.append([pattern.findall(part) if i % 2 == 0 else part for i, part in enumerate(parts)])
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new = sorted(set().union(*(words for parts in split for words in parts[::2])).difference(self.words))
        long = [word for word in new if len(word) > LONG_WORD]
        new = [word for word in new if len(word) <= LONG_WORD]
        gc.disable()  # a trie is many small dictionaries without cycles, which collections would only go over
        try:
            for start, end in portions(map(len, new), TRIE_LETTERS):
                self.encode_trie(new[start:end])
        finally:
            gc.enable()
        self.words.update((word, self.encode_alone(word)) for word in long)
        known = self.words.__getitem__
        ids = [b"".join(b"".join(map(known, part)) if i % 2 == 0 else np.array([self.special[part]], "<u4").tobytes()
                        for i, part in enumerate(parts)) for parts in split]
        for word in long:
            del self.words[word]
        return ids

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def vocabulary(spec: bytes) -> Vocabulary:
    """Built once in each Python worker."""
    return Vocabulary(spec)


def read_vocabulary(path: str | None = None) -> bytes:
    """A tokenizer file's content; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary_file: str | None = None, and_decode: bool = False) -> DataFrame:
    """``docs`` with ``token_ids``: the tokens of ``text`` as little-endian unsigned 32-bit integers (binary).

    With ``and_decode`` the tokens' text follows as ``decoded``, made in the same pass. The vocabulary has a fixed
    size and is sent to the executors once. Null and empty texts have no tokens. Texts are encoded whole, whatever
    their length, a few hundred at a time. Repeated rows stay; existing columns of these names are replaced.
    """
    added = ["token_ids", *["decoded"] * and_decode]
    docs = docs.drop(*added)
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))
    schema = StructType([*docs.schema.fields, StructField("token_ids", BinaryType()), *[StructField("decoded", StringType())] * and_decode])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary(spec.value)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist()
            for start, end in portions(sizes, TEXT_BYTES, TEXTS):
                part = batch.slice(start, end - start)
                ids = own.encode(part["text"].to_pylist())
                found = [pa.array(ids, pa.binary()), *[pa.array(map(own.decode, ids), pa.string())] * and_decode]
                yield pa.RecordBatch.from_arrays([*part.columns, *found], [*part.schema.names, *added])

    return docs.mapInArrow(encoded, schema)


def decode(encoded: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``: the text of ``token_ids``; null ids give an empty text."""
    spec = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))

    @F.arrow_udf("string")
    def decoded(token_ids: pa.Array) -> pa.Array:
        return pa.array((vocabulary(spec.value).decode(ids.as_py() or b"") for ids in token_ids), pa.string())

    return encoded.withColumn("decoded", decoded(F.col("token_ids")))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text of ``documents`` and decode it again: token count and SHA-256 of ids and decoded text."""
    docs = encode(read(spark, folder, "documents").select("doc_id", "text"), and_decode=True)
    return docs.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
