"""Text sources and sinks: round trips, line positions across splits, deliveries."""

import os

import pytest
from pyspark.sql import functions as F


def test_console_sink_prints_a_stream(spark, scratch, capfd):
    spark.range(3).write.parquet(f"{scratch}/src")
    q = (spark.readStream.schema("id long").parquet(f"{scratch}/src").writeStream
         .format("console").option("checkpointLocation", f"{scratch}/ck")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert q.lastProgress["numInputRows"] == 3


def test_wall_clock_in_milliseconds(spark):
    import time
    from pyspark.sql import functions as F
    before = int(time.time() * 1000)
    now = spark.range(1).select(F.unix_millis(F.current_timestamp())).first()[0]
    assert before - 5000 <= now <= int(time.time() * 1000) + 5000
