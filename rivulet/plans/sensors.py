"""Streams of readings from many sensors: totals of sliding windows, and sessions that late rows can still join.

Both follow one watermark over all sensors; windows and sessions are given out
once it has passed their end.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.asof import last_of_others
from rivulet.operators.ranges import overlapping
from rivulet.operators.sessions import BUCKET_MS, as_points, event_time, merge_intervals
from rivulet.plans.readings import GAP_MS
from rivulet.sources.tables import read_table, replay_table
from rivulet.streaming.batches import BatchJob, write_batch
from rivulet.streaming.sessions import INTERVAL, finished, session_process, with_watermark

WINDOW_MS = 60_000
SLIDE_MS = 10_000

USED = "sensor_id IS NOT NULL AND value IS NOT NULL"
WINDOW_STATE = "sensor_id bigint, start bigint, total bigint, n bigint, max_value int"


def sliding_process(batch: DataFrame, batch_id: int, job: BatchJob) -> None:
    """Count each row in those of its windows that are still open, and give out the windows that close.

    Rows are first combined per sensor, slide and number of windows that were
    closed to them, so a busy sensor sends a few rows per task.
    """
    rows, after = with_watermark(batch, batch_id, job)
    pane = F.col("ts_ms") - F.pmod("ts_ms", F.lit(SLIDE_MS))
    each = WINDOW_MS // SLIDE_MS
    # The window that ends first ends one slide after the pane's start.
    ended = F.coalesce(F.floor((F.col("w") + 1 - pane) / SLIDE_MS), F.lit(0))
    rows = (rows.withColumn("pane", pane).withColumn("closed", F.greatest(F.lit(0), F.least(F.lit(each), ended)).cast("int"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    write_batch(rows.where(F.col("closed") == each).select("seq", "sensor_id", "ts_ms", "value"), job.output("late"), batch_id)
    panes = (rows.where(F.col("closed") < each).groupBy("sensor_id", "pane", "closed")
             .agg(F.sum(F.col("value").cast("long")).alias("total"), F.count("*").alias("n"), F.max("value").alias("max_value")))
    first = F.col("pane") + SLIDE_MS - WINDOW_MS
    windows = panes.select("sensor_id", F.explode(F.sequence(first + F.col("closed") * SLIDE_MS, F.col("pane"), F.lit(SLIDE_MS)))
                           .alias("start"), "total", "n", "max_value")
    before = job.state.read("open", batch_id)
    if before is not None:
        windows = windows.unionByName(before)
    merged = (windows.groupBy("sensor_id", "start")
              .agg(F.sum("total").alias("total"), F.sum("n").alias("n"), F.max("max_value").alias("max_value"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    done = F.coalesce(F.col("start") + WINDOW_MS - 1 <= F.lit(after).cast("long"), F.lit(False))
    write_batch(merged.where(done), job.output("windows"), batch_id)
    job.state.write("open", batch_id, merged.where(~done))
    merged.unpersist()
    rows.unpersist()


def sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the total, number and greatest of the last minute's values, every ten seconds."""
    job = BatchJob(spark, "sensor-sliding-totals")
    job.run_to_end(replay_table(spark, data_dir, "sensor_readings").where(USED), sliding_process)
    return finished(job, "windows", WINDOW_STATE).select(
        "sensor_id", event_time("start").alias("window_start"),
        event_time(F.col("start") + WINDOW_MS).alias("window_end"), "total", "n", "max_value")


def session_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the sum and number of values in each session, ended by ten seconds of silence."""
    job = BatchJob(spark, "keyed-session-sum")
    job.run_to_end(replay_table(spark, data_dir, "sensor_readings").where(USED), session_process(["sensor_id"]))
    return finished(job, "sessions", f"sensor_id bigint, {INTERVAL}").select(
        "sensor_id", event_time("lo").alias("session_start"), event_time(F.col("hi") + GAP_MS).alias("session_end"),
        "total", "n")


def last_other_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beside each reading, what any other sensor had reported last at that time."""
    rows = read_table(spark, data_dir, "sensor_readings").where(USED)
    found = last_of_others(rows, "sensor_id", ["ts_ms", "seq"], ["seq", "value", "ts_ms"], bucket_width=BUCKET_MS)
    return found.select("seq", "sensor_id", "ts_ms", "value", F.col("other.seq").alias("other_seq"),
                        F.col("other.sensor_id").alias("other_sensor"), F.col("other.value").alias("other_value"),
                        (F.col("ts_ms") - F.col("other.ts_ms")).alias("age_ms"))


def overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and for how long any two sensors were active at the same time."""
    rows = read_table(spark, data_dir, "sensor_readings").where(USED)
    active = merge_intervals(as_points(rows, "ts_ms", "value", ["sensor_id"]), GAP_MS, key=["sensor_id"])
    active = active.select("sensor_id", "lo", (F.col("hi") + GAP_MS).alias("hi"))
    common = F.least("a.hi", "b.hi") - F.greatest("a.lo", "b.lo")
    return (overlapping(active, active, F.col("a.sensor_id") < F.col("b.sensor_id"))
            .groupBy(F.col("a.sensor_id").alias("sensor_a"), F.col("b.sensor_id").alias("sensor_b"))
            .agg(F.count("*").alias("overlaps"), F.sum(common).alias("overlap_ms")))


LAST_OTHER_READING_SQL = """
WITH timeline AS (
  SELECT *, row_number() OVER (ORDER BY ts_ms, seq) AS place FROM sensor_readings WHERE sensor_id IS NOT NULL AND value IS NOT NULL
), turns AS (
  SELECT *, CASE WHEN lag(sensor_id) OVER (ORDER BY place) != sensor_id THEN place - 1 END AS turn FROM timeline
), known AS (
  SELECT *, max(turn) OVER (ORDER BY place) AS other FROM turns
)
SELECT k.seq, k.sensor_id, k.ts_ms, k.value, o.seq AS other_seq, o.sensor_id AS other_sensor, o.value AS other_value,
       k.ts_ms - o.ts_ms AS age_ms
FROM known k LEFT JOIN timeline o ON o.place = k.other
"""

OVERLAPS_SQL = """
WITH marked AS (
  SELECT sensor_id, ts_ms, ts_ms - lag(ts_ms) OVER w > 10000 AS fresh FROM sensor_readings
  WHERE sensor_id IS NOT NULL AND value IS NOT NULL WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_ms)
), numbered AS (
  SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY sensor_id ORDER BY ts_ms) AS session FROM marked
), active AS (
  SELECT sensor_id, min(ts_ms) AS lo, max(ts_ms) + 10000 AS hi FROM numbered GROUP BY sensor_id, session
)
SELECT a.sensor_id AS sensor_a, b.sensor_id AS sensor_b, count(*) AS overlaps,
       CAST(sum(least(a.hi, b.hi) - greatest(a.lo, b.lo)) AS BIGINT) AS overlap_ms
FROM active a JOIN active b ON a.sensor_id < b.sensor_id AND a.lo < b.hi AND b.lo < a.hi GROUP BY ALL
"""

SLIDING_TOTALS_SQL = """
SELECT sensor_id, epoch_ms(s) AS window_start, epoch_ms(s + 60000) AS window_end,
       CAST(sum(value) AS BIGINT) AS total, count(*) AS n, max(value) AS max_value
FROM (SELECT *, unnest([ts_ms - ts_ms % 10000 - 10000 * k FOR k IN range(6)]) AS s
      FROM (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3500 AS w
            FROM sensor_readings WHERE sensor_id IS NOT NULL AND value IS NOT NULL))
WHERE w IS NULL OR w < s + 59999
GROUP BY sensor_id, s
"""
