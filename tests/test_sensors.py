"""Sensor windows and sessions against row-by-row versions, over one and several micro-batches."""

import random

import pytest

from rivulet.plans import sensors, streams
from rivulet.sources import tables

GAP, DELAY = 10_000, 3_500


def readings(n, seed):
    """Made-up readings: bursts and silences, some rows seconds or minutes late, nulls, one busy sensor."""
    rng, now, out = random.Random(seed), 1_735_700_000_000, []
    for seq in range(n):
        now += rng.choice([0, 700, 2_000, 9_999, 10_000, 10_001, 30_000] if rng.random() < 0.3 else [300])
        ts = now - rng.choice([0, 0, 0, 2_000, 4_000, 13_499, 13_500, 20_000, 90_000])
        out.append((seq, rng.choice([1, 1, 1, 2, 3, None]), ts, rng.choice([-3, 0, 5, 8, None])))
    return out


def expected(data):
    """Sessions, and the seq of late rows, by the rules for one row after another."""
    greatest, open_, closed, late = None, {}, [], []
    for seq, sensor, ts, value in data:
        if sensor is None or value is None:
            continue
        w = float("-inf") if greatest is None else greatest - DELAY
        for s, sessions in open_.items():
            closed += [(s, *x) for x in sessions if w >= x[1] + GAP - 1]
            open_[s] = [x for x in sessions if w < x[1] + GAP - 1]
        mine = open_.setdefault(sensor, [])
        near = [x for x in mine if x[0] - GAP <= ts <= x[1] + GAP]
        if not near and ts + GAP - 1 <= w:
            late.append(seq)
        else:
            parts = [*near, (ts, ts, value, 1)]
            open_[sensor] = [x for x in mine if x not in near] + [
                (min(p[0] for p in parts), max(p[1] for p in parts), sum(p[2] for p in parts), sum(p[3] for p in parts))]
        greatest = ts if greatest is None else max(greatest, ts)
    return sorted(closed + [(s, *x) for s, sessions in open_.items() for x in sessions]), late


@pytest.fixture(params=[1 << 20, 150], ids=["one batch", "several batches"])
def folder(request, spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_FILE", request.param)
    monkeypatch.setattr(tables, "FILES_PER_BATCH", 2)
    spark.createDataFrame(readings(600, 5), tables.SCHEMAS["sensor_readings"]).orderBy("value").write.parquet(
        f"{scratch}/sensor_readings.parquet")
    return scratch


def test_sessions_take_late_rows_while_open(spark, folder):
    sessions, late = expected(readings(600, 5))
    got = sensors.session_sum(spark, folder).selectExpr(
        "sensor_id", "unix_millis(session_start)", f"unix_millis(session_end) - {GAP}", "total", "n").collect()
    assert sorted(map(tuple, got)) == sessions and late


def test_sliding_totals_count_open_windows_only(spark, folder):
    greatest, windows = None, {}
    for _, sensor, ts, value in readings(600, 5):
        if sensor is None or value is None:
            continue
        for start in range(ts - ts % 10_000 - 50_000, ts + 1, 10_000):
            if greatest is None or greatest - DELAY < start + 59_999:
                windows.setdefault((sensor, start), []).append(value)
        greatest = ts if greatest is None else max(greatest, ts)
    got = sensors.sliding_totals(spark, folder).selectExpr(
        "sensor_id", "unix_millis(window_start)", "total", "n", "max_value").collect()
    assert sorted(map(tuple, got)) == sorted((*k, sum(v), len(v), max(v)) for k, v in windows.items())


def test_replay_holds_the_arrival_order(spark, folder):
    seen = []
    stream = tables.replay_table(spark, folder, "sensor_readings")
    stream.writeStream.foreachBatch(lambda df, _: seen.append(sorted(r.seq for r in df.select("seq").collect()))).trigger(
        availableNow=True).start().awaitTermination()
    assert [seq for batch in seen for seq in batch] == list(range(600))
    assert len(seen) == (1 if tables.ROWS_PER_FILE > 600 else 2)


def test_sessions_without_a_key(spark, folder):
    one = [(seq, 1, ts, value) for seq, _, ts, value in readings(600, 5)]
    spark.createDataFrame([(seq, ts, value) for seq, _, ts, value in one], tables.SCHEMAS["readings"]).write.parquet(
        f"{folder}/readings.parquet")
    got = streams.stream_session_sum(spark, folder).selectExpr(
        "unix_millis(session_start)", f"unix_millis(session_end) - {GAP}", "total", "n").collect()
    assert sorted(map(tuple, got)) == [x[1:] for x in expected(one)[0]]
