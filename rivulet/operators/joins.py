"""Equi-joins on one key, with join-strategy hints and missing-side fill.

Joins are plain DataFrame joins; Catalyst and adaptive execution pick the
strategy. The hinted forms make the choice explicit:

* ``strategy="merge"`` shuffles both sides by the key and merges sorted
  runs (sort-merge join) - the form that scales when both sides are large.
* ``strategy="broadcast"`` sends the *first* input to every task. It is
  applied only after a parallel count has proven it to be at most
  ``max_broadcast_bytes`` large; over the bound the join falls back to sort-merge and returns the same
  rows.

The fill value for a missing side is applied by testing a marker column of
the side, never the value itself, so a matched row whose field is null stays
null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size a broadcast side may have in each task's memory.
MAX_BROADCAST_BYTES = 200_000_000
BYTES_PER_ROW = 64  # of a row in a broadcast table, beside its text


def size_in_memory(df: DataFrame) -> int:
    """Bytes of ``df`` as a broadcast table: its text and a fixed part for each row."""
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind == "string"]
    row = sum(texts, F.lit(BYTES_PER_ROW)).cast("long")
    return df.agg(F.sum(row)).first()[0] or 0


def _hinted(left: DataFrame, right: DataFrame, strategy: str | None,
            max_broadcast_bytes: int) -> tuple[DataFrame, DataFrame]:
    if strategy == "merge":
        return left.hint("merge"), right.hint("merge")
    if strategy == "broadcast":
        if size_in_memory(left) <= max_broadcast_bytes:
            return left.hint("broadcast"), right
        return left.hint("merge"), right.hint("merge")
    if strategy is not None:
        raise ValueError(f"unknown join strategy {strategy!r}")
    return left, right


def join(left: DataFrame, right: DataFrame, key: str, how: str = "inner",
         left_cols: list[str] | None = None, right_cols: list[str] | None = None,
         fill: str | None = None, strategy: str | None = None,
         max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Join on ``key`` and return ``key`` plus the chosen columns of each side.

    ``how`` is ``inner``, ``left``, ``right`` or ``full``. The key comes from
    whichever side exists. Columns of a side that has no matching row take
    ``fill`` (SQL null by default). Null keys never match.
    """
    left_cols = left_cols if left_cols is not None else [c for c in left.columns if c != key]
    right_cols = right_cols if right_cols is not None else [c for c in right.columns if c != key]
    lf = left.select(F.col(key).alias("_lk"), *left_cols, F.lit(True).alias("_lm"))
    rt = right.select(F.col(key).alias("_rk"), *right_cols, F.lit(True).alias("_rm"))
    lf, rt = _hinted(lf, rt, strategy, max_broadcast_bytes)
    how_map = {"inner": "inner", "left": "left", "right": "right", "full": "full_outer"}
    if how == "full":
        # Rows without a key match nothing: they go around the join, not all to one task.
        alone = (lf.where("_lk is null").unionByName(rt.where("_rk is null"), allowMissingColumns=True))
        j = (lf.where("_lk is not null").join(rt.where("_rk is not null"), F.col("_lk") == F.col("_rk"), "full_outer")
             .unionByName(alone))
    else:
        j = lf.join(rt, F.col("_lk") == F.col("_rk"), how_map[how])

    def side(cols: list[str], marker: str) -> list[Column]:
        if fill is None or how == "inner":
            return [F.col(c) for c in cols]
        return [F.when(F.col(marker).isNull(), F.lit(fill)).otherwise(F.col(c)).alias(c)
                for c in cols]

    key_col = {"inner": F.col("_lk"), "left": F.col("_lk"), "right": F.col("_rk"),
               "full": F.when(F.col("_lm").isNotNull(), F.col("_lk")).otherwise(F.col("_rk"))}[how]
    return j.select(key_col.alias(key), *side(left_cols, "_lm"), *side(right_cols, "_rm"))


def join_with(left: DataFrame, right: DataFrame, key: str,
              fn: Callable[[Column, Column], list[Column]], how: str = "left") -> DataFrame:
    """Build each output row from the whole left row and the whole right row.

    Each side is packed into one struct; for an outer join the struct of a
    missing side is null, so ``fn(left_row, right_row)`` sees exactly
    whether a partner exists. ``fn`` returns the output Columns and runs as
    a Column expression, not as Python per row.
    """
    lf = left.select(F.col(key).alias("_lk"), F.struct(*left.columns).alias("_l"))
    rt = right.select(F.col(key).alias("_rk"), F.struct(*right.columns).alias("_r"))
    how_map = {"inner": "inner", "left": "left", "right": "right", "full": "full_outer"}
    j = lf.join(rt, F.col("_lk") == F.col("_rk"), how_map[how])
    return j.select(*fn(F.col("_l"), F.col("_r")))


def without_partner(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left rows whose key matches no right row (null keys never match)."""
    return left.join(right.select(F.col(key)).filter(F.col(key).isNotNull()), key, "left_anti")
