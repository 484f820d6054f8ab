"""Joins of time ranges that overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIN_MS = 1 << 16


def overlapping(left: DataFrame, right: DataFrame, condition: Column | None = None, width: int = BIN_MS) -> DataFrame:
    """Pairs of rows whose ranges have something in common, as structs ``a`` and ``b``.

    Both inputs have ``lo`` and ``hi`` (``lo`` < ``hi``, which is not part of the range);
    ``condition`` may refer to ``a`` and ``b``. Ranges are cut into bins of ``width``,
    so the join is one on equal bins, with no cross product; a pair that shares
    several bins counts in the first. Choose a width near the usual length of a range: wider
    bins bring together ranges that only come close, narrower ones repeat rows.
    """
    def binned(df: DataFrame, name: str) -> DataFrame:
        row = df.select(F.struct("*").alias(name))
        first, last = (F.floor(F.col(f"{name}.{c}") / width) for c in ("lo", "hi"))
        end = last - (F.pmod(F.col(f"{name}.hi"), F.lit(width)) == 0).cast("long")
        return row.select(name, F.explode(F.sequence(first, end)).alias("bin"))

    start = F.greatest("a.lo", "b.lo")
    pairs = binned(left, "a").join(binned(right, "b"), "bin").where(
        (start < F.least("a.hi", "b.hi")) & (F.floor(start / width) == F.col("bin")))
    return (pairs if condition is None else pairs.where(condition)).select("a", "b")
