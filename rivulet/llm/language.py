"""Language of a text: known words first, character n-grams for the words nobody has seen.

Each language's model holds the log frequency of its common words and of the
character n-grams of its words. A word known to any language is scored by its
frequencies. An unseen word is scored by its longest n-grams; if none of them
is known, by shorter ones, down to single letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root

MAX_DOCS = 2_000  # training documents of a language, about
MAX_WORDS = 20_000  # most frequent words kept of a language
MAX_GRAMS = 20_000  # most frequent n-grams kept of a language, for each length
LONGEST = 5  # letters of the longest n-gram, word ends included
REMEMBERED = 150_000  # unseen words a worker remembers; all are forgotten when full
UNKNOWN = "und"

WORD = re.compile(r"[^\W\d_]+")
FOUND = pa.struct({"lang": pa.string(), "score": pa.float64()})


class Model(dict):
    """Row numbers of words in a table of log frequencies; words not yet in it are added as they come."""

    def __init__(self, langs: list[str], words: list[tuple[str, str, int]], grams: list[tuple[str, str, int]]):
        """``words`` and ``grams`` are (text, language, count)."""
        self.langs = langs
        column = {lang: i for i, lang in enumerate(langs)}

        def logs(counts: list[tuple[str, str, int]], before: int = 0) -> tuple[dict[str, int], np.ndarray]:
            rows: dict[str, int] = {}
            for text, _, _ in counts:
                rows.setdefault(text, before + len(rows))
            table = np.zeros((len(rows), len(langs)))
            for text, lang, n in counts:
                table[rows[text] - before, column[lang]] = n
            # Half a count for a language without the entry.
            return rows, np.log((table + 0.5) / (table.sum(0) + 0.5 * max(len(rows), 1)))

        self.known, self.known_logs = logs(words)
        self.grams: dict[str, int] = {}
        tables = []
        for size in range(1, LONGEST + 1):
            rows, table = logs([g for g in grams if len(g[0]) == size], len(self.grams))
            self.grams |= rows
            tables.append(table)
        self.gram_logs = np.concatenate(tables)
        self.reset()

    def __reduce__(self):
        return _restored, ({k: v for k, v in self.__dict__.items() if k != "table"},)

    def reset(self) -> None:
        self.clear()
        self.table = np.zeros((REMEMBERED + len(self.known), len(self.langs)))
        self.table[:len(self.known)] = self.known_logs
        self.update(self.known)

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        self.table[row] = self.back_off(word)
        return row

    def back_off(self, word: str) -> np.ndarray:
        """Mean log frequency of the longest known n-grams of a word; no preference if there is none."""
        padded = f" {word} "
        for size in range(min(LONGEST, len(padded)), 0, -1):
            found = [self.grams[g] for i in range(len(padded) - size + 1) if (g := padded[i:i + size]) in self.grams]
            if found and (size > 1 or len(found) > 2):
                return self.gram_logs[found].mean(0)
        return np.zeros(len(self.langs))

    def predict(self, text: str | None) -> dict:
        """The likeliest language and its share of the probability."""
        words = WORD.findall((text or "").lower())
        if not self.langs or not any(c.isalpha() for w in words for c in w):
            return {"lang": UNKNOWN, "score": 0.0}
        total = np.zeros(len(self.langs))
        for start in range(0, len(words), REMEMBERED // 4):
            part = words[start:start + REMEMBERED // 4]
            if len(self) + len(part) > len(self.table):
                self.reset()
            total += self.table[list(map(self.__getitem__, part))].sum(0)
        best = int(total.argmax())
        return {"lang": self.langs[best], "score": float(1 / np.exp(total - total[best]).sum())}


def _restored(state: dict) -> Model:
    model = Model.__new__(Model)
    model.__dict__ = state
    model.reset()
    return model


def train(docs: DataFrame, most_docs: int = MAX_DOCS, most_words: int | None = MAX_WORDS,
          most_grams: int | None = MAX_GRAMS) -> Model:
    """Learn the languages named in ``lang`` from ``text``.

    Rows with a null in ``doc_id``, ``lang`` or ``text`` teach nothing. Of a
    language with more than ``most_docs`` documents about that many are used,
    chosen by a hash of their id. Its ``most_words`` most frequent words and, of
    each length, ``most_grams`` n-grams are kept; None keeps all.
    """
    checkpoint_root(docs.sparkSession)
    usable = docs.where("doc_id is not null and lang is not null and text is not null").select("doc_id", "lang", "text")
    # One row for each language, as many as the model has columns.
    sizes = F.broadcast(usable.groupBy("lang").agg(F.count("*").alias("docs")))
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    words = (usable.join(sizes, "lang").where(drawn < most_docs / F.col("docs"))
             .select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word != ''")
             .groupBy("lang", "word").agg(F.count("*").alias("n")).checkpoint())
    letters = F.regexp_extract_all(F.concat(F.lit(" "), "word", F.lit(" ")), F.lit("."), F.lit(0))
    gram = F.explode(F.flatten(F.transform(F.sequence(F.lit(1), F.lit(LONGEST)), lambda size: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("letters") - size + 1, F.lit(1))),
        lambda i: F.array_join(F.slice("letters", i, size), "")))))
    grams = (words.select("lang", letters.alias("letters"), "n").select("lang", gram.alias("word"), "n")
             .groupBy("lang", "word").agg(F.sum("n").alias("n")))

    def top(counts: DataFrame, keep: int | None, *by: str) -> list[tuple[str, str, int]]:
        if keep is not None:
            rank = F.row_number().over(Window.partitionBy("lang", *by).orderBy(F.desc("n"), "word"))
            counts = counts.withColumn("rank", rank).where(F.col("rank") <= keep)
        return [tuple(r) for r in counts.select("word", "lang", "n").collect()]

    frequent = top(words.where("n > 1"), most_words)
    pieces = top(grams.withColumn("size", F.length("word")), most_grams, "size")
    return Model(sorted({lang for _, lang, _ in pieces}), frequent, pieces)


def predictor(spark: SparkSession, model: Model):
    """A column function from text to ``lang`` and ``score``."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shared.value.predict(t.as_py()) for t in texts], FOUND)

    return predict


def held_out() -> Column:
    """Documents that no language is learnt from: a third, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of them.

    A null text and one without a letter are ``und`` with score 0.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    predict = predictor(spark, train(docs.where(~held_out())))
    return (docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), predict("text").alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))
