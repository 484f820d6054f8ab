"""Which item of a key has the greatest total so far, and every change of that leader."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.streaming.batches import BatchJob, read_batches, write_batch

STRETCH = 1 << 18  # rows that one task follows one by one
CHANGE = "seq bigint, key string, leader string, leader_total bigint, previous_leader string"


def follow(totals: dict[str, int], rows: Iterator[tuple[int, str, int]]) -> Iterator[tuple]:
    """Add ``(seq, item, value)`` rows to ``totals``; yields ``(seq, leader, its total, leader before)`` at each change.

    The leader has the greatest total, the first by code point among equals.
    """
    heap = [(-total, item) for item, total in totals.items()]  # may hold outdated totals
    heapq.heapify(heap)
    leader = heap[0][1] if heap else None
    for seq, item, value in rows:
        totals[item] = totals.get(item, 0) + value
        heapq.heappush(heap, (-totals[item], item))
        while -heap[0][0] != totals[heap[0][1]]:
            heapq.heappop(heap)
        if heap[0][1] != leader:
            yield seq, heap[0][1], totals[heap[0][1]], leader
            leader = heap[0][1]


def _changes(started: pa.Table, rows: pa.Table) -> pa.Table:
    """The changes of leader within one stretch of a key, from its totals at the start."""
    totals = dict(zip(started["item"].to_pylist(), started["total"].to_pylist()))
    rows = rows.sort_by("seq")
    found = list(follow(totals, zip(*(rows[c].to_pylist() for c in ("seq", "item", "value")))))
    key = rows["key"][0].as_py() if len(rows) else None
    columns = list(zip(*found)) or [(), (), (), ()]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string()]
    seq, leader, total, before = (pa.array(c, t) for c, t in zip(columns, types))
    return pa.table([seq, pa.array([key] * len(found), pa.string()), leader, total, before],
                    ["seq", "key", "leader", "leader_total", "previous_leader"])


def leader_process(width: int = STRETCH):
    """A micro-batch step for rows of ``seq, key, item, value``.

    Totals can fall, so the leader must be followed row by row. A micro-batch is
    cut into stretches of about ``width`` rows, which run in parallel. Each
    starts from the earlier totals, added up beforehand, of the items with
    rows in it, and of the best other item: the rest cannot lead there. The
    state has one row per key and item.
    """
    def process(batch: DataFrame, batch_id: int, job: BatchJob) -> None:
        parts = -(-batch.count() // width)
        if not parts:
            return
        cuts = batch.agg(F.percentile_approx("seq", [i / parts for i in range(1, parts)], 10_000)).first()[0] if parts > 1 else []
        rows = batch.withColumn("stretch", sum(((F.col("seq") > cut).cast("int") for cut in cuts), F.lit(0)))
        sums = rows.groupBy("key", "item", "stretch").agg(F.sum("value").alias("total"))
        before = job.state.read("totals", batch_id)
        if before is not None:
            sums = sums.unionByName(before.withColumn("stretch", F.lit(-1)))
        sums = sums.persist(StorageLevel.MEMORY_AND_DISK)
        each = Window.partitionBy("key", "item").orderBy("stretch")
        known = sums.select("key", "item", F.sum("total").over(each).alias("total"), F.col("stretch").alias("since"),
                            F.lead("stretch").over(each).alias("next"))
        busy = known.where("next is not null").select("key", "next", "item", "total")
        idle = known.withColumn("until", F.coalesce("next", F.lit(parts)) - 1).where("since < until").select(
            "key", "item", "total", F.explode(F.sequence(F.col("since") + 1, F.col("until"))).alias("next"))
        best = idle.groupBy("key", "next").agg(F.min(F.struct((-F.col("total")).alias("less"), "item")).alias("best")).select(
            "key", "next", "best.item", (-F.col("best.less")).alias("total"))
        started = busy.unionByName(best).withColumnRenamed("next", "stretch")
        found = started.groupBy("key", "stretch").cogroup(rows.groupBy("key", "stretch")).applyInArrow(_changes, CHANGE)
        write_batch(found, job.output("changes"), batch_id)
        job.state.write("totals", batch_id, sums.groupBy("key", "item").agg(F.sum("total").alias("total")))
        sums.unpersist()

    return process


def leader_changes(spark: SparkSession, sales: DataFrame, folder: str | None = None, width: int = STRETCH) -> DataFrame:
    """Every change of leader committed so far, for a stream of ``seq, key, item, value`` (no nulls, ``value`` 64-bit).

    Started again in the same ``folder``, the job goes on from its totals.
    """
    job = BatchJob(spark, "leaders", folder)
    job.run_to_end(sales, leader_process(width))
    return read_batches(spark, job.output("changes"), CHANGE)
