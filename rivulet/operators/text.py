"""Word and line operators over text lines.

All of them are built-in expressions plus one aggregation, so partial
aggregation combines counts map-side and only one row per distinct word
(or line) per task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import starts_with, strip_cr, words


def clean_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Drop one trailing carriage return from every line."""
    return df.withColumn(line, strip_cr(line))


def tokenize(df: DataFrame, line: str = "line", out: str = "token",
             position: str | None = "position") -> DataFrame:
    """One row per non-empty single-space-separated piece of each line.

    With ``position`` set, the 0-based index of the piece among the kept
    pieces of its line is returned as well.
    """
    others = [F.col(c) for c in df.columns if c != line]
    if position:
        return df.select(*others, F.posexplode(words(line)).alias(position, out)) \
                 .withColumn(position, F.col(position).cast("int"))
    return df.select(*others, F.explode(words(line)).alias(out))


def word_count(df: DataFrame, line: str = "line") -> DataFrame:
    """``word, count`` over every word occurrence of every line."""
    return (df.select(F.explode(words(line)).alias("word"))
            .groupBy("word").agg(F.count("*").alias("count")))


def prefix_lines(df: DataFrame, prefix: str = "N", line: str = "line") -> DataFrame:
    """Rows whose line starts with ``prefix`` (case-sensitive, untrimmed)."""
    return df.filter(starts_with(line, prefix))


def line_count(df: DataFrame, line: str = "line") -> DataFrame:
    """``line, count``: how many rows carry each distinct line text."""
    return df.groupBy(line).agg(F.count("*").alias("count"))


def top_k(counts: DataFrame, k: int, item: str = "word", count: str = "count") -> DataFrame:
    """The ``k`` largest counts, ties broken by item in code point order.

    ``orderBy().limit()`` plans a per-task top-k and a single merge of at
    most ``k`` rows per task, so no full sort happens.
    """
    top = counts.orderBy(F.col(count).desc(), F.col(item).asc()).limit(k)
    # The rank is numbered over the k surviving rows only.
    w = Window.orderBy(F.col(count).desc(), F.col(item).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), item, count)


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct values, one row."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias("distinct"))


def heavy_hitters(df: DataFrame, col: str, support: float) -> DataFrame:
    """Items making up at least ``support`` of all rows, with their counts.

    A frequent-items sketch (``DataFrame.stat.freqItems``, bounded to about
    ``1/support`` counters per task) proposes candidates with a support
    margin of one half; the candidate list therefore has a proven bound of
    ``2/support`` entries and is broadcast to count them exactly in one
    more pass. Items under ``support`` are removed by the exact counts.
    """
    cands = df.stat.freqItems([col], support / 2)
    cand = cands.select(F.explode(F.col(f"{col}_freqItems")).alias(col))
    total = df.count()
    counted = (df.join(F.broadcast(cand), col, "left_semi")
               .groupBy(col).agg(F.count("*").alias("_n")))
    return (counted.filter(F.col("_n") >= F.lit(total * support))
            .select(col, F.col("_n").cast("double").alias("est_count")))
