"""Toxicity by multiple-instance learning: labels mark documents, the model scores sentences.

A document is toxic if at least one of its sentences is, so its probability
is the noisy-or of theirs: ``1 - prod(1 - p)``. Training fits the sentence
weights to document labels through that formula; scoring returns the
document's probability and the places of the sentences that made it so.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root

MAX_TRAINING_DOCS = 12_000  # labelled documents the model is fitted on
MAX_WORDS = 4_096  # words that may carry weight: those whose documents differ most in label
MIN_DOCS = 3  # training documents a word must occur in
STEPS = 300

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
STEM = 4  # leading letters that count as a word of their own, for insults with many endings
SCORED = "struct<score: double, sentences: array<struct<start: int, end: int, score: double>>>"
SCORED_ARROW = pa.struct({"score": pa.float64(), "sentences": pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "score": pa.float64()}))})


def features(sentence: str) -> set[str]:
    """The different words of a sentence and their first letters."""
    words = set(WORD.findall(sentence.lower()))
    return words | {w[:STEM] for w in words}


@dataclass
class Model:
    """Log-odds of a sentence: ``bias`` plus the weights of its known features."""

    bias: float
    weights: dict[str, float]

    def score(self, text: str | None) -> dict:
        """Probability of a whole text, and spans (code points) of sentences likelier toxic than not."""
        text = text or ""
        known, weights = self.weights.keys(), self.weights
        plain, hazard, spans = 0, 0.0, []
        for m in SENTENCE.finditer(text):
            words = known & features(m[0])
            if not words:
                plain += 1
                continue
            z = self.bias + sum(weights[w] for w in sorted(words))
            hazard += float(np.logaddexp(0, z))
            if z > 0:
                spans.append({"start": m.start(), "end": m.end(), "score": float(1 / (1 + np.exp(-z)))})
        hazard += plain * float(np.logaddexp(0, self.bias))
        return {"score": float(-np.expm1(-hazard)), "sentences": spans}


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_docs: int = MAX_TRAINING_DOCS,
          max_words: int = MAX_WORDS, min_docs: int = MIN_DOCS) -> Model:
    """Fit the sentence model to 0/1 document labels.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and the
    label column, whose nulls are left out. At most ``max_docs`` labelled
    documents are used, chosen by a hash of their id. Their words are counted
    on the cluster; only the counts of ``max_words`` words, each in ``min_docs``
    documents at least, and the places of those words come to the driver. Without documents of both labels every
    text scores near zero.
    """
    checkpoint_root(docs.sparkSession)
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    # Drawn by hash first, so that no task sorts more than about twice the sample.
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    chosen = (usable.where(drawn * usable.count() < 2 * max_docs).select("doc_id", F.col(label).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_docs))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text").checkpoint()
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return Model(-20.0, {})
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    words = F.concat(words, F.transform(words, lambda w: F.substring(w, 1, STEM)))
    words = sample.select("toxic", F.explode(F.array_distinct(words)).alias("word"))
    rate = lambda kind: (F.sum((F.col("toxic") == kind).cast("int")) + 0.5) / (totals[kind] + 1)
    counted = (words.where("word != ''").groupBy("word")
               .agg(F.count("*").alias("n"), F.log(rate(1) / rate(0)).alias("lean"))
               .where(F.col("n") >= min_docs))
    # Evidence for a difference: its size in standard errors.
    found = (counted.orderBy(F.desc(F.abs("lean") * F.sqrt("n")), "word").limit(max_words)
             .select("word", "lean").collect())
    index = {r.word: i for i, r in enumerate(sorted(found, key=lambda r: r.word))}
    known = frozenset(index)

    @F.arrow_udf("struct<n: int, words: array<array<int>>>")
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct({"n": pa.int32(), "words": pa.list_(pa.list_(pa.int32()))})
        for texts in batches:
            rows = []
            for text in texts:
                sentences = [sorted(map(index.get, known & features(s))) for s in SENTENCE.findall(text.as_py() or "")]
                rows.append({"n": len(sentences), "words": [s for s in sentences if s]})
            yield pa.array(rows, kind)

    rows = (sample.select("doc_id", "toxic", featurize("text").alias("x")).select("doc_id", "toxic", "x.n", "x.words")
            .toArrow().sort_by([("doc_id", "ascending"), ("toxic", "ascending"), ("n", "ascending")]).combine_chunks())
    start = np.array([r.lean for r in sorted(found, key=lambda r: r.word)])
    bias, weights = fit(rows["toxic"].to_numpy(), rows["n"].to_numpy(), rows["words"].combine_chunks(), start)
    return Model(bias, {w: float(weights[i]) for w, i in index.items() if abs(weights[i]) > 0.01})


def fit(labels: np.ndarray, sizes: np.ndarray, words: pa.ListArray, start: np.ndarray) -> tuple[float, np.ndarray]:
    """Bias and word weights of least noisy-or log loss, by Adam from ``start``.

    ``words`` holds the word numbers of each document's sentences that have
    any; the rest of its ``sizes`` sentences have none.
    """
    lengths = lambda lists: lists.value_lengths().to_numpy(zero_copy_only=False)
    y, sentences = labels.astype(float), words.flatten()
    plain = sizes - lengths(words)
    doc = np.repeat(np.arange(len(y)), lengths(words))
    sentence = np.repeat(np.arange(len(sentences)), lengths(sentences))
    word = sentences.flatten().to_numpy(zero_copy_only=False)
    weight = np.where(y == 1, 1 / y.sum(), 1 / (1 - y).sum()) / 2  # both labels count alike
    x = np.concatenate([[-8.0], np.clip(start, 0, 4)])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, STEPS + 1):
        z = x[0] + np.bincount(sentence, x[1:][word], len(doc))
        hazard = np.bincount(doc, np.logaddexp(0, z), len(y)) + plain * np.logaddexp(0, x[0]) + 1e-9
        # The loss is the hazard of a clean document, and -log(1 - exp(-hazard)) of a toxic one.
        slope = np.where(y == 1, -1 / np.expm1(np.minimum(hazard, 500)), 1.0) * weight
        each = slope[doc] / (1 + np.exp(-z))
        grad = np.concatenate([[each.sum() + (slope * plain).sum() / (1 + np.exp(-x[0]))],
                               np.bincount(word, each[sentence], len(start)) + 1e-5 * x[1:]])
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        x = x - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return float(x[0]), x[1:]


def scorer(spark: SparkSession, model: Model):
    """A column function from text to ``score`` and ``sentences`` (start, end, score)."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(SCORED)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shared.value.score(t.as_py()) for t in texts], SCORED_ARROW)

    return score


def held_out() -> Column:
    """Documents that no label is learnt from: a fifth, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them.

    Null and empty texts score near zero. ``sentences`` locates what offends.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    score = scorer(spark, train(docs, labels))
    return (docs.select("doc_id", held_out().alias("held_out"), score("text").alias("t"))
            .select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "t.score",
                    (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.sentences"))
