"""Chunked keyed state: emit every ``size`` consecutive values of a key.

A keyed function that counts values, emits at the ``size``-th and then
clears its state cuts each key's sequence into disjoint chunks; an
incomplete last chunk never emits. On a DataFrame: number each key's rows
in order with the parallel running count of ``rivulet.operators.rolling``,
set ``chunk = (number - 1) div size`` and aggregate each ``(key, chunk)``,
keeping only complete chunks. Each chunk holds ``size`` rows, so a hot key
spreads over many small groups instead of one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.rolling import Count, running


def number_chunks(df: DataFrame, key: str, order_by: str, size: int = 10, **kw) -> DataFrame:
    """Add ``chunk``: the 0-based chunk of ``size`` rows each row falls in."""
    r = running(df, key, order_by, [Count("_rn")], **kw)
    return r.withColumn("chunk", F.expr(f"(_rn - 1) div {int(size)}").cast("long")).drop("_rn")


def complete_chunks(numbered: DataFrame, key: str, aggs: list[Column],
                    size: int = 10) -> DataFrame:
    """Aggregate each ``(key, chunk)`` of numbered rows, keeping full chunks."""
    return (numbered.groupBy(key, "chunk")
            .agg(F.count("*").alias("_n"), *aggs)
            .filter(F.col("_n") == size).drop("_n"))


def sum_aggs(value: str) -> list[Column]:
    return [F.sum(F.col(value).cast("long")).alias("sum")]


def list_aggs(order_by: str, value: str) -> list[Column]:
    return [F.sort_array(F.collect_list(F.struct(F.col(order_by), F.col(value))))
            .alias("_items"), F.sum(F.col(value).cast("long")).alias("sum")]


def list_finish(agg: DataFrame, key: str, value: str) -> DataFrame:
    """Chunk items as ``values`` (array) and ``text`` (each value after a space)."""
    values = F.transform(F.col("_items"), lambda s: s[value])
    return agg.select(
        key, "chunk", values.alias("values"),
        F.array_join(F.transform(values, lambda v: F.concat(F.lit(" "), v.cast("string"))),
                     "").alias("text"),
        "sum")


def reduce_aggs(value: str) -> list[Column]:
    return [F.sum(F.col(value).cast("long")).alias("reduced"), F.count("*").alias("n")]


def chunk_sum(df: DataFrame, key: str, order_by: str, value: str, size: int = 10,
              **kw) -> DataFrame:
    """Sum of each complete chunk (64 bits): ``key, chunk, sum``."""
    return complete_chunks(number_chunks(df, key, order_by, size, **kw), key,
                           sum_aggs(value), size)


def chunk_list(df: DataFrame, key: str, order_by: str, value: str, size: int = 10,
               **kw) -> DataFrame:
    """Values of each complete chunk in order, as an array and as text.

    ``text`` is each value in decimal preceded by one space, concatenated.
    """
    agg = complete_chunks(number_chunks(df, key, order_by, size, **kw), key,
                          list_aggs(order_by, value), size)
    return list_finish(agg, key, value)


def chunk_reduce(df: DataFrame, key: str, order_by: str, value: str, size: int = 10,
                 **kw) -> DataFrame:
    """Reducing state by addition, emitted per chunk: ``reduced`` and ``n``."""
    return complete_chunks(number_chunks(df, key, order_by, size, **kw), key,
                           reduce_aggs(value), size)
