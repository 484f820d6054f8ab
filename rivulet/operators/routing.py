"""Routing rows to several outputs.

A function with tagged outputs becomes one shared parent DataFrame and one
``filter().select()`` per tag. Every output reads the same parent plan, so
Spark prunes each branch's columns independently; when several outputs are
written, persist the parent (or write from one ``foreachBatch``) so the
input is read once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def side_outputs(df: DataFrame, routes: Mapping[str, tuple[Column, list[Column]]]
                 ) -> dict[str, DataFrame]:
    """``{tag: df.filter(cond).select(cols)}`` for each ``tag: (cond, cols)``."""
    return {tag: df.filter(cond).select(*cols) for tag, (cond, cols) in routes.items()}


def label(df: DataFrame, labels: Mapping[str, Column], out: str = "labels") -> DataFrame:
    """Attach an array of every label whose condition holds (in the given order)."""
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in labels.items()])
    return df.withColumn(out, F.array_compact(arr))


def select_label(df: DataFrame, name: str, labels: str = "labels") -> DataFrame:
    """Rows carrying label ``name``."""
    return df.filter(F.array_contains(F.col(labels), name))


def drop_redeliveries(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` where repeated rows are copies of one delivery.

    The de-duplication aggregates map-side before the shuffle, so even a
    delivery repeated across a large share of the input reaches the shuffle
    as one row per task, never as one hot group.
    """
    return df.dropDuplicates([key])
