"""Iteration with a feedback edge: step rows until they finish.

Each round applies a step to every unfinished row and then tests it (the
step runs before the test, as in a do-while loop); rows that pass leave the
loop, the rest are fed back. A round limit is required, because a row that
never passes would otherwise loop forever.

Spark plans are acyclic, so the rounds are not chained as plan nodes.
Within a pass, ``rounds_per_pass`` rounds run inside one expression: the
built-in ``aggregate`` higher-order function folds the step over a sequence
of round numbers with the row as a struct accumulator, and a finished row
is carried through unchanged. Between passes the loop splits finished rows
off, cuts the lineage with a reliable ``checkpoint()`` into the session's
checkpoint folder and feeds only the unfinished rows back; it stops as soon
as none are left.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root

Row = Mapping[str, Column]
StepFn = Callable[[Row], Mapping[str, Column]]
DoneFn = Callable[[Row], Column]


def _fields(struct: Column, cols: list[str]) -> dict[str, Column]:
    return {c: struct[c] for c in cols}


def iterate(df: DataFrame, step: StepFn, until: DoneFn, max_rounds: int,
            rounds_per_pass: int = 100, finished: str = "finished") -> DataFrame:
    """Apply ``step`` round by round until ``until`` holds or the limit is hit.

    ``step(row)`` gets the row's columns as ``{name: Column}`` and returns
    the new values of the columns it changes (all updated at once);
    ``until(row)`` is the exit test on the stepped row. Both must be built
    from built-in Column functions. The result has every input row once with
    a boolean ``finished``; rows with ``finished = false`` hit ``max_rounds``.
    """
    if max_rounds < 1:
        raise ValueError("max_rounds must be at least 1")
    checkpoint_root(df.sparkSession)
    cols = df.columns

    def one_round(acc: Column, _i: Column) -> Column:
        row = _fields(acc, cols)
        upd = step(row)
        stepped = {c: upd[c] if c in upd else row[c] for c in cols}
        done = F.coalesce(until(stepped), F.lit(False))
        nxt = F.struct(*[stepped[c].alias(c) for c in cols], done.alias("_done"))
        return F.when(acc["_done"], acc).otherwise(nxt)

    active = df.select(F.struct(*[F.col(c) for c in cols],
                                F.lit(False).alias("_done")).alias("_s"))
    done_parts: list[DataFrame] = []
    rounds = 0
    while rounds < max_rounds:
        n = min(rounds_per_pass, max_rounds - rounds)
        cur = active.select(F.aggregate(F.sequence(F.lit(1), F.lit(n)), F.col("_s"),
                                        one_round).alias("_s"))
        rounds += n
        cur = cur.checkpoint(eager=True)
        done_parts.append(cur.filter(F.col("_s._done")))
        active = cur.filter(~F.col("_s._done"))
        if active.isEmpty():
            break
    out = active
    for part in done_parts:
        out = out.unionByName(part)
    return out.select(*[F.col("_s")[c].alias(c) for c in cols],
                      F.col("_s._done").alias(finished))
