"""Byte-level BPE encoding and decoding of a text column.

A word's merges are found with a segment tree over the ranks of its adjacent
pairs: the root is the leftmost pair of lowest rank, a merge changes three
leaves, and each change walks up one path, so a word of ``n`` bytes costs
``O(n log n)`` even without a single space in a megabyte of text.

Token ids travel as binary: little-endian unsigned 32-bit integers, one after
another. That is the layout training readers map into memory.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Unicode white space, as the split pattern's \s reads it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Runs of text that no word crosses; each is split into words and encoded once, then remembered.
# Latin words before a sign are runs of their own, so "river" is one entry whatever follows it.
LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
RUNS = re.compile(rf" ?[{LATIN}]++(?=[\x00-\x40\x5b-\x60\x7b-\x7f]|\Z)"
                  rf"| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# The split pattern of byte-level BPE vocabularies.
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
REMEMBERED = 150_000  # runs that make a generation; a worker keeps this one and the one before
TOGETHER = 2_000_000  # characters whose new runs are encoded together
SHORT = 64  # bytes of the longest word that merges in step with others


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec(dict):
    """Encodes and decodes with one vocabulary; as a dict, the packed ids of runs seen so far."""

    def __init__(self, vocabulary: dict):
        model, symbols = vocabulary["model"], byte_symbols()
        ids = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.pairs = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        keys = np.array([a << 32 | b for a, b in self.pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.key_ranks = keys[order], np.array(list(self.pairs.values()), np.int64)[order]
        self.bytes = {b: ids[c] for c, b in symbols.items()}
        special = {t["content"]: t["id"] for t in vocabulary.get("added_tokens", [])}
        self.texts = {i: bytes(symbols[c] for c in token) for token, i in ids.items() if token not in special}
        self.texts |= {i: token.encode() for token, i in special.items()}
        self.special = {t: np.uint32(i).tobytes() for t, i in special.items()}
        self.older: dict[str, bytes] = {}
        self.cut = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def __reduce__(self):
        return _restored, (self.__dict__,)

    def learn(self, runs: set[str]) -> None:
        """Have the ids of all these runs at hand; those not remembered are encoded together."""
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        new = {run for run in runs if run not in self}
        self.update([(run, self.older[run]) for run in new if run in self.older])
        new = {run for run in new if run not in self}
        # Letters alone are one word, and so is a word that stands alone.
        split = {run: WORDS.findall(run) for run in new if not run.removeprefix(" ").isalpha()}
        words = list(new.difference(split).union(*split.values()))
        coded = [word.encode() for word in words]
        short = [i for i, word in enumerate(coded) if len(word) <= SHORT]
        found = [b"" if len(word) <= SHORT else np.array(self.merge(word), "<u4").tobytes() for word in coded]
        for i, ids in zip(short, self.merge_short([coded[i] for i in short])):
            found[i] = ids
        self.update(zip(words, found))
        self.update([(run, b"".join([self[w] for w in ws])) for run, ws in split.items()])

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs, or the number of merges where two tokens do not merge."""
        key = (a << 32) | b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.key_ranks[at], len(self.merged))

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of many short words: one segment tree a row, all merging in step."""
        found: list[bytes] = [b""] * len(words)
        lengths = np.array([len(w) for w in words], np.int64)
        classes = np.maximum(np.ceil(np.log2(np.maximum(lengths, 2))), 1).astype(int)
        merged = np.array(self.merged, np.int64)
        byte_ids = np.array([self.bytes[b] for b in range(256)], np.int64)
        for c in np.unique(classes):
            chosen, size = np.flatnonzero(classes == c), 1 << int(c)
            n, none = lengths[chosen], len(merged) * size
            # Column `size` stands for the end of every word.
            ids = np.full((len(chosen), size + 1), -1, np.int64)
            filled = np.arange(size + 1) < n[:, None]
            ids[filled] = byte_ids[np.frombuffer(b"".join([words[i] for i in chosen]), np.uint8)]
            after = np.where(filled, np.arange(1, size + 2), size)
            after[np.arange(len(n)), n - 1] = size
            before = np.tile(np.arange(-1, size), (len(n), 1))
            tree = np.full((len(chosen), 2 * size), none, np.int64)
            leaf = self.ranks(ids[:, :-1], ids[:, 1:]) * size + np.arange(size)
            tree[:, size:] = np.where(filled[:, 1:], np.minimum(leaf, none), none)
            for level in range(int(c) - 1, -1, -1):
                lo, hi = 1 << level, 2 << level
                tree[:, lo:hi] = np.minimum(tree[:, 2 * lo:2 * hi:2], tree[:, 2 * lo + 1:2 * hi:2])
            row = np.flatnonzero(tree[:, 1] < none)
            while len(row):
                rank, i = np.divmod(tree[row, 1], size)
                gone = after[row, i]
                nxt, prev = after[row, gone], before[row, i]
                ids[row, i], ids[row, gone] = merged[rank], -1
                after[row, i], before[row, nxt] = nxt, i
                leaves = np.stack([gone, i, np.maximum(prev, 0)], 1)
                right = self.ranks(ids[row, i], ids[row, nxt]) * size + i
                left = self.ranks(ids[row, prev], ids[row, i]) * size + prev
                tree[row, size + gone] = none
                tree[row, size + i] = np.where(nxt < size, np.minimum(right, none), none)
                has = prev >= 0
                tree[row[has], size + prev[has]] = np.minimum(left[has], none)
                p, rows = size + leaves, row[:, None]
                for _ in range(int(c)):
                    p = p >> 1
                    tree[rows, p] = np.minimum(tree[rows, 2 * p], tree[rows, 2 * p + 1])
                row = row[tree[row, 1] < none]
            kept = ids >= 0
            packed, ends = ids[kept].astype("<u4").tobytes(), np.cumsum(kept.sum(1)) * 4
            start = 0
            for i, end in zip(chosen.tolist(), ends.tolist()):
                found[i] = packed[start:end]
                start = end
        return found

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word of any length."""
        ids = [self.bytes[b] for b in word]
        n = len(ids)
        if n == 1:
            return ids
        pairs, merged = self.pairs, self.merged
        size = 1 << (n - 1).bit_length()
        none = len(merged) * size
        # A leaf holds rank * size + position, so the least one is the leftmost of lowest rank.
        tree = [none] * (2 * size)
        for i in range(n - 1):
            rank = pairs.get((ids[i], ids[i + 1]))
            if rank is not None:
                tree[size + i] = rank * size + i
        for p in range(size - 1, 0, -1):
            a, b = tree[2 * p], tree[2 * p + 1]
            tree[p] = a if a < b else b
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        while tree[1] < none:
            rank, i = divmod(tree[1], size)
            gone = after[i]
            ids[i], ids[gone] = merged[rank], None
            nxt = after[i] = after[gone]
            changes = [(gone, none), (i, none)]
            if nxt < n:
                before[nxt] = i
                rank = pairs.get((ids[i], ids[nxt]))
                if rank is not None:
                    changes[1] = (i, rank * size + i)
            if (prev := before[i]) >= 0:
                rank = pairs.get((ids[prev], ids[i]))
                changes.append((prev, none if rank is None else rank * size + prev))
            for leaf, value in changes:
                p = size + leaf
                tree[p] = value
                while p > 1:
                    other = tree[p ^ 1]
                    p >>= 1
                    value = other if other < value else value
                    if tree[p] == value:
                        break
                    tree[p] = value
        return [i for i in ids if i is not None]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        waiting, chars = [], 0
        for text in texts:
            parts = self.cut.split(text or "") if self.cut else [text or ""]
            waiting.append([part if k % 2 else RUNS.findall(part) for k, part in enumerate(parts)])
            chars += len(text or "")
            if chars > TOGETHER:
                yield from self._packed(waiting)
                waiting, chars = [], 0
        yield from self._packed(waiting)

    def _packed(self, texts: list[list]) -> Iterator[bytes]:
        self.learn({run for parts in texts for runs in parts[::2] for run in runs})
        ids = self.__getitem__
        for parts in texts:
            yield b"".join([self.special[part] if k % 2 else b"".join(map(ids, part)) for k, part in enumerate(parts)])

    def decode(self, ids: bytes | None) -> str:
        if not ids:
            return ""
        return b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _restored(state: dict) -> Codec:
    codec = Codec.__new__(Codec)
    codec.__dict__ = state
    return codec


class BytePairs:
    """Column functions for one vocabulary file (the JSON of a byte-level BPE tokenizer).

    The file is read once, here; tasks get the vocabulary by broadcast, whose
    size is that of the file. Special tokens written out in a text become
    their own ids, as readers of such files do by default.
    """

    def __init__(self, spark: SparkSession, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as f:
            shared = spark.sparkContext.broadcast(Codec(json.load(f)))

        @F.arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array(list(shared.value.encode(t.as_py() for t in texts)), pa.binary())

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in batches:
                yield pa.array([shared.value.decode(i.as_py()) for i in ids], pa.string())

        @F.arrow_udf("struct<ids:binary,text:string>")
        def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                ids = list(shared.value.encode(t.as_py() for t in texts))
                decoded = pa.array(map(shared.value.decode, ids), pa.string())
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["ids", "text"])

        self._encode, self._decode, self._both = encode, decode, both

    def encode(self, text: Column) -> Column:
        """Packed token ids of a whole text; empty for null or empty text."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The text of packed token ids; bytes that are no UTF-8 become U+FFFD."""
        return self._decode(ids)

    def round_trip(self, text: Column) -> Column:
        """The packed ``ids`` of a whole text and the ``text`` they decode to, in one pass."""
        return self._both(text)


def encode_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and packed ``ids`` of every document.

    Null and empty texts have no tokens; repeated rows stay repeated; other
    columns of ``docs`` are not read.
    """
    pairs = BytePairs(docs.sparkSession, vocabulary_file)
    return docs.select("doc_id", pairs.encode(F.col("text")).alias("ids")).select("doc_id", count_tokens("ids"), "ids")


def count_tokens(ids: str) -> Column:
    return (F.length(ids) / 4).cast("long").alias("n_tokens")


def round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the text they decode to, for every document."""
    pairs = BytePairs(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    coded = docs.select("doc_id", pairs.round_trip(F.col("text")).alias("coded")).select("doc_id", "coded.*")
    return coded.select("doc_id", count_tokens("ids"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
