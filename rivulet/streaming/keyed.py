"""Keyed stream operators: rolling aggregates, running counts and chunks.

Each operator here is the batch operator of ``rivulet.operators`` applied
to one micro-batch at a time, seeded with the per-key state the previous
micro-batch left behind (see ``rivulet.streaming.batches``). Every arriving
row emits its output row in the batch it arrives in, and the concatenated
output equals the batch result whatever the batch boundaries, provided each
key's rows arrive in order across micro-batches (within a micro-batch the
rows are ordered by the order column).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from rivulet.operators.rolling import DEFAULT_BUCKET_WIDTH, Agg, running
from rivulet.streaming.batches import BatchJob, committed_versions, write_batch


def running_process(key, order_by: str, aggs: Sequence[Agg],
                    finish: Callable[[DataFrame], DataFrame], out: str = "rows",
                    prepare: Callable[[DataFrame], DataFrame] | None = None,
                    texts: Callable[[DataFrame], dict[str, DataFrame]] | None = None,
                    max_records_per_file: int | None = None,
                    **kw) -> Callable[[DataFrame, int, BatchJob], None]:
    """A micro-batch step computing running aggregates with carried state.

    ``prepare`` may derive the rows from the micro-batch (it runs once and
    is persisted for the batch); ``finish`` turns the rows with aggregate
    columns into the output written for the batch. ``texts`` may add text
    outputs (``{name: DataFrame with a line column}``); they are written by
    one job as UTF-8 part files per batch under ``text``, one
    ``output=<name>`` folder each.
    """

    def process(batch: DataFrame, batch_id: int, job: BatchJob) -> None:
        rows = prepare(batch).persist(StorageLevel.MEMORY_AND_DISK) if prepare else batch
        result = None
        try:
            initial = job.state.read("acc", batch_id)
            result, state = running(rows, key, order_by, aggs, initial=initial,
                                    with_state=True, **kw)
            if texts is not None:
                result = result.persist(StorageLevel.MEMORY_AND_DISK)
            write_batch(finish(result), job.output(out), batch_id)
            if texts is not None:
                opts = {"lineSep": "\n"}
                if max_records_per_file:
                    opts["maxRecordsPerFile"] = max_records_per_file
                outputs = [lines.select(F.col("line").cast("string"), F.lit(name).alias("output"))
                           for name, lines in texts(result).items()]
                union = outputs[0]
                for more in outputs[1:]:
                    union = union.unionByName(more)
                write_batch(union, job.output("text"), batch_id, fmt="text",
                            partition_by=["output"], **opts)
            job.state.write("acc", batch_id, state)
        finally:
            if prepare:
                rows.unpersist()
            if texts is not None and result is not None:
                result.unpersist()

    return process


def with_arrival_id(df: DataFrame, col: str = "_arrival") -> DataFrame:
    """Number rows of one (persisted) micro-batch with a unique long id.

    Used as the order among rows whose arrival order carries no meaning,
    such as word occurrences counted per word.
    """
    return df.withColumn(col, F.monotonically_increasing_id())


def passed_before(batch: DataFrame, batch_id: int, job: BatchJob, order_by: str) -> DataFrame | None:
    """The ``order_by`` values of earlier micro-batches that may come again in this one; ``None`` if there are none.

    The values of every micro-batch are kept in a file set of their own, which is
    never written again. Its statistics tell which of them can hold a value
    of a later micro-batch, so a stream in order reads none back, and a
    copy is found however late it comes.
    """
    spark, folder = batch.sparkSession, f"{job.state.folder}/passed"
    earlier = [f"{folder}/batch_id={v}" for v in committed_versions(spark, folder) if v < batch_id]
    own, value, ends = batch.select(order_by), F.col(order_by), Observation()
    # The least and greatest value are noted while the values are written, which saves reading them again.
    write_batch(own.observe(ends, F.min(value).alias("lo"), F.max(value).alias("hi")), folder, batch_id)
    if not earlier:
        return None
    passed = (spark.read.schema(own.schema).parquet(*earlier)
              .where(value.between(ends.get["lo"], ends.get["hi"]) | value.isNull()))
    return None if passed.isEmpty() else passed


def new_deliveries(batch: DataFrame, batch_id: int, job: BatchJob, order_by: str,
                   prepare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The prepared rows of a micro-batch whose ``order_by`` value has not come in an earlier one."""
    passed = passed_before(batch, batch_id, job, order_by)
    rows = prepare(batch)
    return rows if passed is None else rows.join(passed, order_by, "left_anti")


def once_process(order_by: str, out: str) -> Callable[[DataFrame, int, BatchJob], None]:
    """A micro-batch step that writes each delivery once, known by its ``order_by`` value; a null is a value like any other."""

    def process(batch: DataFrame, batch_id: int, job: BatchJob) -> None:
        passed = passed_before(batch, batch_id, job, order_by)
        if passed is None:
            fresh = batch.dropDuplicates([order_by])
        else:
            # Grouped, not joined: rows are shuffled once, and a delivery repeated many times is combined before that.
            both = batch.withColumn("_passed", F.lit(False)).unionByName(
                passed.withColumn("_passed", F.lit(True)), allowMissingColumns=True)
            fresh = (both.groupBy(order_by)
                     .agg(F.bool_or("_passed").alias("_passed"), *(F.first(c).alias(c) for c in batch.columns if c != order_by))
                     .where(~F.col("_passed")).select(*batch.columns))
        write_batch(fresh, job.output(out), batch_id)

    return process


def chunk_process(key: str, order_by: str, value: str, size: int,
                  finish: Callable[[DataFrame], DataFrame], out: str = "chunks",
                  prepare: Callable[[DataFrame], DataFrame] | None = None
                  ) -> Callable[[DataFrame, int, BatchJob], None]:
    """A micro-batch step emitting every complete chunk of ``size`` values per key.

    State is two tables: per key, how many rows already went out in
    complete chunks (``_rn``), and the rows of each key's incomplete chunk
    (at most ``size - 1`` per key). A micro-batch numbers its rows after the
    carried ones, emits the chunks it completes and carries the new tails.
    Given ``prepare``, which parses the rows, redelivered ones are dropped.

    Rows are shuffled once, by key and range of the order, and numbered there.
    Copies of a delivery meet in the same place, next to each other. What
    each range begins with is worked out once for all that is written.
    """

    def process(batch: DataFrame, batch_id: int, job: BatchJob) -> None:
        rows = new_deliveries(batch, batch_id, job, order_by, prepare) if prepare else batch
        rows = rows.select(key, order_by, value)
        tail, emitted = job.state.read("tail", batch_id), job.state.read("count", batch_id)
        if tail is not None:
            rows = rows.unionByName(tail.select(key, order_by, value))
        # Structs with null fields compare equal in joins, so a null key is a key like any other.
        group = F.struct(key).alias("_key")
        rows = rows.select(group, F.expr(f"`{order_by}` div {DEFAULT_BUCKET_WIDTH}").alias("_range"), order_by, value)
        in_range = Window.partitionBy("_key", "_range").orderBy(order_by)
        if prepare:
            rows = (rows.select("*", F.dense_rank().over(in_range).alias("_n"), F.lag(order_by).over(in_range).alias("_last"))
                    .where(F.col("_last").isNull() | (F.col("_last") != F.col(order_by))).drop("_last"))
        else:
            rows = rows.withColumn("_n", F.row_number().over(in_range))
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        counts = rows.groupBy("_key", "_range").agg(F.max("_n").cast("long").alias("_rn"))
        if emitted is not None:
            counts = counts.unionByName(emitted.select(group, F.lit(-1 << 63).alias("_range"), "_rn"))
        of_key = Window.partitionBy("_key").orderBy("_range")
        earlier = F.sum("_rn").over(of_key.rowsBetween(Window.unboundedPreceding, -1))
        total = F.sum("_rn").over(of_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        ranges = counts.select("_key", "_range", F.coalesce(earlier, F.lit(0)).alias("_earlier"), total.alias("_total"))
        ranges = ranges.persist(StorageLevel.MEMORY_AND_DISK)
        chunked = rows.join(ranges, ["_key", "_range"]).select(
            f"_key.{key}", order_by, value, F.expr(f"(_earlier + _n - 1) div {int(size)}").alias("chunk"), "_total")
        full = F.col("chunk") < F.expr(f"_total div {int(size)}")
        try:
            write_batch(finish(chunked.where(full).drop("_total")), job.output(out), batch_id)
            job.state.write("tail", batch_id, chunked.where(~full).select(key, order_by, value))
            done = ranges.groupBy("_key").agg(F.expr(f"max(_total) div {int(size)} * {int(size)}").alias("_rn"))
            job.state.write("count", batch_id, done.where("_rn > 0").select(f"_key.{key}", "_rn"))
        finally:
            ranges.unpersist()
            rows.unpersist()

    return process
