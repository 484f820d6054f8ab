"""As-of joins: each row meets what was known last before it.

Both inputs are merged into one sequence, and a "last known value" is carried
along it by the parallel prefix scan of ``rivulet.operators.rolling``. No row
looks for its partner, and neither a hot key nor the whole timeline is one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.rolling import Last, running

_ROW, _SIDE, _KNOWN = "_rv_row", "_rv_side", "_rv_known"


def as_of(left: DataFrame, right: DataFrame, order_by: str | Sequence[str], key: str | Sequence[str] | None = None,
          out: str = "latest", with_state: bool = False, **kw):
    """Add to each row of ``left`` the last row of ``right`` before it, as the struct ``out``.

    Both inputs have the order columns (the first of them numeric) and the
    ``key`` columns, if rows only meet rows of their own key. A right row with
    the same order as a left one comes after it. ``out`` is null where nothing
    came before. On a stream, ``initial`` and ``with_state`` carry the last right row of
    each key over micro-batches, as in :func:`rivulet.operators.rolling.running`.
    """
    orders = [order_by] if isinstance(order_by, str) else list(order_by)
    keys = [] if key is None else [key] if isinstance(key, str) else list(key)
    places = list(dict.fromkeys([*keys, *orders]))
    rows = left.select(*places, F.struct("*").alias(_ROW), F.lit(0).alias(_SIDE))
    known = right.select(*places, F.lit(1).alias(_SIDE), F.struct("*").alias(_KNOWN))
    merged = rows.unionByName(known, allowMissingColumns=True)
    found = running(merged, keys or None, [*orders, _SIDE], [Last(out, _KNOWN)], with_state=with_state, **kw)
    joined, state = found if with_state else (found, None)
    joined = joined.where(F.col(_ROW).isNotNull()).select(f"{_ROW}.*", out)
    return (joined, state) if with_state else joined


def last_of_others(df: DataFrame, group: str, order_by: str | Sequence[str], columns: Sequence[str],
                   out: str = "other", **kw) -> DataFrame:
    """Add to each row the last row before it that belongs to another ``group``, as the struct ``out``.

    That row stands right before the current run of the row's own group, so it
    is found where the run starts and carried along. ``group`` holds no nulls.
    """
    before = running(df, None, order_by, [Last("_rv_before", F.struct(group, *columns), exclusive=True)], **kw)
    other = F.when(F.col(f"_rv_before.{group}") != F.col(group), F.col("_rv_before"))
    turns = before.withColumn("_rv_turn", other).drop("_rv_before")
    return running(turns, None, order_by, [Last(out, "_rv_turn")], **kw).drop("_rv_turn")
