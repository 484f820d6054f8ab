"""Removing long passages that other documents hold already.

A passage counts if it has at least ``length`` words. Hashing every window of
that length would give one row for each word of the corpus. Instead, shorter
windows are hashed at the positions of a difference cover only: whatever the
distance between two copies of a passage, both have such a position within
the first ``PERIOD`` words, at the same place.

Anchors that several documents share are extended by the words around them, as
far as a passage can reach. Copies that agree that far are settled at once, so
a thousand copies cost one row each. Only where the surroundings of an anchor
differ are the full windows compared, and only those of the first document
with each surrounding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rivulet.session import work_dir

# Modulo the period, every number is the difference of two of these.
COVER = np.array([1, 5, 11, 24, 25, 27])
PERIOD = 31
LENGTH = 50
BASE = 0x9E3779B97F4A7C15  # of the polynomial over word hashes; odd, so it has an inverse modulo 2 to the 64
NO_ID = (1 << 63) - 1


def word_hashes(text: str | None) -> np.ndarray:
    """Two 64-bit hashes of every word, one row each."""
    return np.frombuffer(b"".join(map(xxh3_128_digest, (text or "").encode().split())), "<u8").reshape(-1, 2).T


def window_hashes(words: np.ndarray, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """A hash of ``length`` words from each start, the same wherever these words stand."""
    n = len(words)
    powers = lambda base: np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)))
    sums = np.append(np.uint64(0), np.cumsum(words * powers(BASE)[:n]))
    return ((sums[starts + length] - sums[starts]) * powers(pow(BASE, -1, 1 << 64))[starts]).view(np.int64)


def _lists(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.append(0, np.cumsum([len(p) for p in parts])).astype(np.int32)
    return offsets, np.concatenate([*parts, np.empty(0, np.int64)]).astype(np.int64)


def _anchors(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of a text's anchors; none if it is shorter than a passage."""
    short = length - PERIOD + 1
    starts = (np.arange(0, len(words), PERIOD)[:, None] + COVER).ravel()
    starts = starts[(starts + short <= len(words)) & (len(words) >= length)]
    return starts, window_hashes(words, starts, short)


def _reach(starts: np.ndarray, length: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of all passages of ``length`` words around anchors."""
    return np.maximum(starts - PERIOD + 1, 0), np.minimum(starts + length, words)


def anchors(length: int):
    """A column function from text to the different hashes of its anchors."""

    @F.arrow_udf("array<bigint>")
    def hashes(texts: pa.Array) -> pa.Array:
        found = [np.unique(_anchors(word_hashes(text.as_py())[0], length)[1]) for text in texts]
        return pa.ListArray.from_arrays(*map(pa.array, _lists(found)))

    return hashes


def _structs(rows: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Array:
    """An array of structs for each row, from one array for each field."""
    offsets = _lists([r[0] for r in rows])[0]
    fields = [pa.array(_lists([r[i] for r in rows])[1]) for i in range(len(names))]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, names))


def surroundings(length: int):
    """A column function from text and hashes to the anchors with these hashes, and two hashes of what is around each."""

    @F.arrow_udf("array<struct<anchor:bigint,a:bigint,b:bigint,at:bigint>>")
    def extended(texts: pa.Array, shared: pa.Array) -> pa.Array:
        found = []
        for text, hashes in zip(texts, shared):
            words = word_hashes(text.as_py())
            at, own = _anchors(words[0], length)
            known = np.isin(own, hashes.values.to_numpy())
            at, own = at[known], own[known]
            start, end = _reach(at, length, words.shape[1])
            place = (at - start) * PERIOD + (end - at)  # near the ends of a text there is less around
            found.append((own, *(window_hashes(w, start, end - start) + place for w in words), at))
        return _structs(found, ["anchor", "a", "b", "at"])

    return extended


def windows_around(length: int):
    """A column function from text and starts of anchors to all full windows that hold one of them."""

    @F.arrow_udf("array<struct<a:bigint,b:bigint,start:bigint>>")
    def windows(texts: pa.Array, anchored: pa.Array) -> pa.Array:
        found = []
        for text, at in zip(texts, anchored):
            words = word_hashes(text.as_py())
            starts = np.unique(at.values.to_numpy()[:, None] - np.arange(PERIOD))
            starts = starts[(starts >= 0) & (starts + length <= words.shape[1])]
            found.append((*(window_hashes(w, starts, length) for w in words), starts))
        return _structs(found, ["a", "b", "start"])

    return windows


def without_repeats(length: int):
    """A column function from text, starts of repeated anchors and of repeated windows to what is left without these."""

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,kept:string>")
    def cut(texts: pa.Array, anchored: pa.Array, windows: pa.Array) -> pa.Array:
        rows = []
        for text, at, starts in zip(texts, anchored, windows):
            words = (text.as_py() or "").encode().split()
            gone = np.zeros(len(words) + 1, np.int64)
            spans = [_reach(at.values.to_numpy(), length, len(words))] if at.is_valid else []
            if starts.is_valid:
                spans.append((starts.values.to_numpy(), starts.values.to_numpy() + length))
            for start, end in spans:
                np.add.at(gone, start, 1)
                np.subtract.at(gone, end, 1)
            gone = np.cumsum(gone)[:-1] > 0
            kept = [words[i] for i in np.flatnonzero(~gone)] if gone.any() else words
            rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
        counts = np.array([r[:2] for r in rows], np.int64).reshape(-1, 2)
        kept = pa.array([r[2] for r in rows], pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays([pa.array(counts[:, 0]), pa.array(counts[:, 1]), kept],
                                          ["n_words", "n_removed", "kept"])

    return cut


def drop_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` text of every document.

    A word goes if it lies in ``length`` consecutive words that also stand in a
    document of smaller ``doc_id``, removed there or not; ``length`` is at least
    ``PERIOD``. The words kept are joined by one space. Rows without an id come
    after all others; rows of equal id never remove words from each other.
    Null texts have no words. Other columns are not read.
    """
    if length < PERIOD:
        raise ValueError(f"passages of at least {PERIOD} words are supported")
    spark = docs.sparkSession
    out = work_dir(spark, "repeats")
    # Rows that share an id are told apart by their text.
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    doc = F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc")

    rows.select("row", anchors(length)("text").alias("hashes")).write.parquet(f"{out}/anchors")
    anchored = spark.read.parquet(f"{out}/anchors").select("row", F.explode("hashes").alias("anchor"))
    shared = anchored.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    near = anchored.join(shared, "anchor").groupBy("row").agg(F.collect_set("anchor").alias("shared"))

    # The first document with each surrounding of an anchor, and how many surroundings the anchor has.
    same = ["anchor", "a", "b"]
    (rows.join(near, "row").select("row", doc, surroundings(length)("text", "shared").alias("found"))
     .write.parquet(f"{out}/found"))
    found = spark.read.parquet(f"{out}/found").select("row", "doc", F.inline("found"))
    around = found.groupBy(*same).agg(F.min("doc").alias("first"))
    around = around.join(around.groupBy("anchor").agg(F.count("*").alias("n")), "anchor")
    repeated = F.col("first") < F.col("doc")
    (found.join(around, same).where(repeated | (F.col("n") > 1)).groupBy("row")
     .agg(F.collect_set(F.when(repeated, F.col("at"))).alias("repeated"), F.collect_set(F.when(~repeated, F.col("at"))).alias("open"))
     .write.parquet(f"{out}/extended"))
    extended = spark.read.parquet(f"{out}/extended")

    open_rows = rows.join(extended.where(F.size("open") > 0), "row")
    windows = open_rows.select("row", doc, F.inline(windows_around(length)("text", "open")))
    first = windows.groupBy("a", "b").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    later = windows.join(first, ["a", "b"]).where("first < doc").groupBy("row").agg(F.collect_set("start").alias("starts"))

    judged = rows.join(extended.select("row", "repeated"), "row", "left").join(later, "row", "left")
    cut = judged.select("doc_id", without_repeats(length)("text", "repeated", "starts").alias("cut"))
    return cut.select("doc_id", "cut.*")


def drop_repeats_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document, and a digest of the rest."""
    kept = drop_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
