"""Aggregates over the last rows of a key, and exact ranks over all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.rolling import Count, Last, Max, Sum, running
from rivulet.session import checkpoint_root

ROWS_PER_TASK = 1 << 18


def over_last(df: DataFrame, key: str, order_by: str, rows: int, aggregates: dict[str, Column],
              width: int = ROWS_PER_TASK) -> DataFrame:
    """Add ``aggregates`` over each row and the ``rows`` - 1 rows of its key before it.

    A sliding minimum or median cannot be put together from those of earlier
    stretches, as a running one can. So each stretch of ``width`` rows borrows the
    last rows of the stretch before it, and a hot key is still spread over tasks.
    """
    if width < rows:
        raise ValueError("a stretch must hold at least as many rows as a window")
    at = F.col("_rv_at") - 1
    own = F.expr(f"(_rv_at - 1) div {int(width)}")
    numbered = running(df, key, order_by, [Count("_rv_at")]).withColumn("_rv_own", own)
    lent = F.pmod(at, F.lit(width)) > width - rows
    places = F.when(lent, F.array("_rv_own", F.col("_rv_own") + 1)).otherwise(F.array("_rv_own"))
    window = Window.partitionBy(key, "_rv_place").orderBy(order_by).rowsBetween(1 - rows, 0)
    return (numbered.withColumn("_rv_place", F.explode(places))
            .select("*", *[a.over(window).alias(name) for name, a in aggregates.items()])
            .where("_rv_place = _rv_own").drop("_rv_at", "_rv_own", "_rv_place"))


def ranked(df: DataFrame, value: str, tie: str, rows: int = ROWS_PER_TASK) -> DataFrame:
    """Add ``rank``, ``position`` and ``running_total`` over all rows, greatest ``value`` first.

    Equal values share a rank; among them ``position`` follows ``tie``, which is unique.
    ``value`` is a whole number, never null. Rows are dealt by range of both columns,
    so a value that fills a third of the table is split too, and each range starts from
    the sums of those before it. Keep only the columns you need: the rows
    are written to the checkpoint folder once, since ranges drawn twice may differ.
    """
    checkpoint_root(df.sparkSession)
    ranges = max(1, -(-df.count() // rows))
    dealt = (df.withColumn("_rv_down", -F.col(value).cast("long")).repartitionByRange(ranges, "_rv_down", tie)
             .withColumn("_rv_range", F.spark_partition_id().cast("long")).checkpoint())
    order, place = ["_rv_down", tie], {"bucket": "_rv_range"}
    placed = running(dealt, None, order, [Count("position"), Sum("running_total", value),
                                          Last("_rv_before", "_rv_down", exclusive=True)], **place)
    first = F.when(F.col("_rv_before").isNull() | (F.col("_rv_before") != F.col("_rv_down")), F.col("position"))
    return (running(placed.withColumn("_rv_first", first), None, order, [Max("rank", "_rv_first")], **place)
            .drop("_rv_down", "_rv_range", "_rv_before", "_rv_first"))
