"""Live sensor readings: pairs of two streams that coincide, and readings above a limit that can change.

Both jobs take two streams. Each stream's rows arrive in order of ``seq``;
what is given out does not depend on how they are cut into micro-batches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.asof import as_of
from rivulet.operators.ranges import overlapping
from rivulet.operators.rolling import Max, running
from rivulet.plans.readings import DELAY_MS
from rivulet.streaming.batches import BatchJob, read_batches, write_batch

READING = "seq bigint, sensor_id bigint, ts_ms bigint, value int"
COLUMNS = ("seq", "sensor_id", "ts_ms", "value")
PAIR = "a struct<{0}>, b struct<{0}>".format(READING)
ALERT = f"{READING}, limit_value int, limit_seq bigint"


def _tagged(first: DataFrame, second: DataFrame) -> DataFrame:
    side = lambda df, n: df.select(F.lit(n).alias("side"), *COLUMNS)
    return side(first, 0).unionAll(side(second, 1))


def coincidence_process(within_ms: int, delay_ms: int = DELAY_MS):
    """A micro-batch step that pairs rows of side 0 and 1 whose times are at most ``within_ms`` apart.

    Each side has its own watermark before each row: the greatest time of its
    earlier rows minus the delay. Rows at or behind it are late: they go to the
    output ``late`` and pair with nothing. The others wait until the other side's
    watermark has passed every time at which they could find a partner.
    """
    def process(batch: DataFrame, batch_id: int, job: BatchJob) -> None:
        rows, tops = running(batch, "side", "seq", [Max("top", "ts_ms", exclusive=True)],
                             initial=job.state.read("top", batch_id), with_state=True)
        job.state.write("top", batch_id, tops)
        after = {r["side"]: r["top"] - delay_ms for r in job.state.read("top", batch_id + 1).collect()}  # two rows at most
        rows = rows.withColumn("late", F.coalesce(F.col("ts_ms") <= F.col("top") - delay_ms, F.lit(False)))
        rows = rows.drop("top").persist(StorageLevel.MEMORY_AND_DISK)
        write_batch(rows.where("late").drop("late"), job.output("late"), batch_id)
        known = rows.where("not late").drop("late").withColumn("fresh", F.lit(True))
        before = job.state.read("waiting", batch_id)
        if before is not None:
            known = known.unionByName(before.withColumn("fresh", F.lit(False)))
        ranges = lambda side, reach: known.where(F.col("side") == side).withColumns(
            {"lo": F.col("ts_ms") - reach, "hi": F.col("ts_ms") + reach + 1})
        pairs = overlapping(ranges(0, 0), ranges(1, within_ms), F.col("a.fresh") | F.col("b.fresh"), 4 * within_ms + 1)
        row = lambda name: F.struct(*[F.col(f"{name}.{c}") for c in COLUMNS]).alias(name)
        write_batch(pairs.select(row("a"), row("b")), job.output("pairs"), batch_id)
        other = F.when(F.col("side") == 0, F.lit(after.get(1))).otherwise(F.lit(after.get(0))).cast("long")
        job.state.write("waiting", batch_id,
                        known.where(F.coalesce(F.col("ts_ms") + within_ms > other, F.lit(True))).drop("fresh"))
        rows.unpersist()

    return process


def coincidences(spark: SparkSession, first: DataFrame, second: DataFrame, within_ms: int,
                 folder: str | None = None) -> BatchJob:
    """Pair two streams of readings (``seq, sensor_id, ts_ms, value``, no nulls) to the end of their input.

    Started again in the same ``folder``, the job goes on with the rows that still wait.
    """
    job = BatchJob(spark, "coincidences", folder)
    job.run_to_end(_tagged(first, second), coincidence_process(within_ms))
    return job


def coincident_pairs(job: BatchJob) -> DataFrame:
    """All pairs given out so far, as structs ``a`` (first stream) and ``b`` (second)."""
    return read_batches(job.spark, job.output("pairs"), PAIR)


def limit_process(batch: DataFrame, batch_id: int, job: BatchJob) -> None:
    """Compare each reading (side 0) with the last limit (side 1) before it; a null value lifts the limit."""
    limits = batch.where("side = 1").select("seq", "value")
    found, state = as_of(batch.where("side = 0").select(*COLUMNS), limits, "seq", out="limit",
                         initial=job.state.read("limit", batch_id), with_state=True)
    above = found.where(F.col("value") > F.col("limit.value")).where("sensor_id is not null")
    write_batch(above.select(*COLUMNS, F.col("limit.value").alias("limit_value"), F.col("limit.seq").alias("limit_seq")),
                job.output("alerts"), batch_id)
    job.state.write("limit", batch_id, state)


def limit_alerts(spark: SparkSession, readings: DataFrame, limits: DataFrame, folder: str | None = None) -> DataFrame:
    """Readings above the limit in force, with that limit, committed so far.

    ``limits`` is a stream of its own with the columns of ``readings``: ``value`` is the new limit
    from ``seq`` on. A change must land no later than the readings after it; one
    that lands later applies to readings that have not been taken yet. The limit in
    force is kept in ``folder`` when the job stops.
    """
    job = BatchJob(spark, "limit-alerts", folder)
    job.run_to_end(_tagged(readings, limits), limit_process)
    return read_batches(spark, job.output("alerts"), ALERT)
