"""How filters overlap: what each removes, repeats or wrongly takes, in every order of applying them.

Each part of the corpus keeps, for every filter, the sorted list of documents
that fail it, cut into ranges of ids. Within a range, merging the lists gives
the size of the union for every choice of filters; sums of these sizes answer
all orders at once. No document is touched again, whatever the order.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root

RANGE = 1 << 16  # ids in one range of posting lists
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"


def merge(long: np.ndarray, short: np.ndarray) -> np.ndarray:
    """Union of two sorted lists without repeats; each item of the shorter gallops to its place in the longer."""
    if len(long) < len(short):
        long, short = short, long
    at = np.searchsorted(long, short)
    known = np.zeros(len(short), bool)
    inside = at < len(long)
    known[inside] = long[at[inside]] == short[inside]
    return np.insert(long, at[~known], short[~known])


def union_sizes(lists: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Weight of the union of every choice of lists; bit ``i`` of a row's number chooses list ``i``.

    Items are row numbers of ``weights``, whose columns are summed apart.
    """
    unions, sizes = [np.empty(0, np.int64)], [weights[:0].sum(0)]
    for choice in range(1, 1 << len(lists)):
        top = choice.bit_length() - 1
        unions.append(merge(unions[choice - (1 << top)], lists[top]))
        sizes.append(weights[unions[-1]].sum(0))
    return np.stack(sizes)


def audit(docs: DataFrame, part: Column, failures: dict[str, Column], marks: dict[str, Column],
          width: int = RANGE) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step``, for all orders of the filters.

    ``failures`` maps one-letter names of filters to their conditions on
    ``docs``; ``marks`` names documents to count apart when removed. Null
    conditions count as false, null parts as empty text. Counts of documents:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter, but
    removed before), ``unique_fails`` (failing no other filter), one ``<mark>_lost``
    for each mark, and ``shapley``: what the filter removes, summed over all orders.
    Repeated rows count as often as they occur; ``doc_id`` may be null.
    """
    names, bits = list(failures), len(failures)
    flags = [F.coalesce(c, F.lit(False)).cast("int") for c in (*failures.values(), *marks.values())]
    verdict = sum((f * (1 << i) for i, f in enumerate(flags)), F.lit(0))
    # Rows alike in id and verdict become one entry, so a range holds a bounded number of them.
    entries = (docs.select(F.coalesce(part, F.lit("")).alias("part"), F.coalesce("doc_id", F.lit(-1)).alias("id"),
                           verdict.alias("verdict"))
               .groupBy("part", "id", "verdict").count()
               .withColumn("range", F.expr(f"id div {int(width)}")))
    totals = ["total", *marks]  # the user function below may refer to names, but not to columns

    def sizes(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("verdict", "ascending")])
        verdicts, count = table["verdict"].to_numpy(), table["count"].to_numpy()
        has = lambda i: (verdicts >> i) & 1
        weights = np.stack([count, *(count * has(bits + i) for i in range(len(totals) - 1))], 1)
        # The entries' places in the order of ids stand for them in the lists.
        found = union_sizes([np.flatnonzero(has(i)) for i in range(bits)], weights)
        columns = [np.arange(len(found)), np.full(len(found), count.sum()), *found.T]
        return pa.table([table["part"].combine_chunks().take(pa.array(np.zeros(len(found), np.int64))), *map(pa.array, columns)],
                        names=["part", "choice", "documents", *totals])

    schema = "part string, choice bigint, documents bigint, " + ", ".join(f"`{t}` bigint" for t in totals)
    ranges = entries.groupBy("part", "range").applyInArrow(sizes, schema)
    unions = ranges.groupBy("part", "choice").agg(*[F.sum(c).alias(c) for c in ("documents", *totals)])
    unions = unions.groupBy("part").agg(
        F.sort_array(F.collect_list(F.struct("choice", "documents", *totals))).alias("unions"))
    return _orders(unions, names, list(marks))


def _orders(unions: DataFrame, names: Sequence[str], marks: Sequence[str]) -> DataFrame:
    """Read every step of every order from the sizes of unions."""
    everything = (1 << len(names)) - 1
    steps = []
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append({"filter_order": "".join(names[j] for j in order), "step": step, "own": 1 << i, "before": before,
                          "after": before | 1 << i, "others": everything - (1 << i), "all": everything})
            before |= 1 << i
    schema = "array<struct<filter_order:string,step:int,own:int,before:int,after:int,others:int,`all`:int>>"
    rows = unions.select("part", "unions", F.explode(F.from_json(F.lit(json.dumps(steps)), schema)).alias("at"))
    size = lambda choice, what="total": F.get("unions", F.col(f"at.{choice}"))[what]
    grown = lambda what: size("after", what) - size("before", what)
    rows = rows.select("part", "at.filter_order", "at.step", "at.own", (size("own", "documents") - size("after")).alias("kept"),
                       grown("total").alias("removed"), (size("own") - grown("total")).alias("redundant"),
                       (size("all") - size("others")).alias("unique_fails"), *[grown(m).alias(f"{m}_lost") for m in marks])
    shapley = F.sum("removed").over(Window.partitionBy("part", "own"))
    return rows.withColumn("shapley", shapley).drop("own")


def measures():
    """A column function from text to its words, distinct words, letters A-Z, markup symbols and code points."""

    @F.arrow_udf("struct<words:bigint,distinct:bigint,capitals:bigint,symbols:bigint,chars:bigint>")
    def counts(texts: pa.Array) -> pa.Array:
        rows = np.zeros((5, len(texts)), np.int64)
        for i, text in enumerate(texts):
            text = text.as_py()
            data = text.encode()
            words = data.split()
            rows[:, i] = (len(words), len(set(words)), len(data) - len(data.translate(None, CAPITALS)),
                          len(data) - len(data.translate(None, SYMBOLS)), len(text))
        return pa.StructArray.from_arrays(list(map(pa.array, rows)), ["words", "distinct", "capitals", "symbols", "chars"])

    return counts


def audit_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit of five filters on whole texts in each language, with the good and the toxic documents they take.

    A: short texts; B: many repeated words; C: much in capitals; D: markup
    symbols; E: the same text as a document of smaller id. Null texts count as
    empty. ``labels`` holds ``quality`` and ``toxic`` for some ids; where rows
    repeat an id, any 1 counts.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    measured = docs.select("doc_id", "lang", measures()(text).alias("m"), F.sha2(text.cast("binary"), 256).alias("digest"))
    measured = measured.checkpoint()  # narrow rows, so the texts are read once
    first = measured.groupBy("digest").agg(F.min("doc_id").alias("first"))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1)).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = measured.join(first, "digest").join(marks, "doc_id", "left")
    m = lambda name: F.col(f"m.{name}")
    failures = {"A": m("words") < 100, "B": 100 * m("distinct") < 80 * m("words"), "C": 100 * m("capitals") > 10 * m("chars"),
                "D": m("symbols") > 0, "E": F.col("first") < F.col("doc_id")}
    return audit(rows, F.col("lang"), failures, {"good": F.col("good"), "toxic": F.col("toxic")})


def audit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents with their labels."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return audit_texts(read("documents"), read("labels"))
