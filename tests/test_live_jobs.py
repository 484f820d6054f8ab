"""Jobs on live streams: files land one after another, the job stops and starts again between them."""

import datetime as dt
import random

import pytest

from rivulet.streaming.leaders import leader_changes
from rivulet.streaming.sensors import READING, coincidences, coincident_pairs, limit_alerts


class Landing:
    """Made-up rows that land in a folder, one file at a time, and the stream that takes one file per micro-batch."""

    def __init__(self, spark, folder, schema):
        self.spark, self.folder, self.schema = spark, folder, schema

    def land(self, rows):
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.mode("append").parquet(self.folder)

    def stream(self):
        return self.spark.readStream.schema(self.schema).option("maxFilesPerTrigger", 1).parquet(self.folder)


def parts(rows, n):
    return [rows[i * len(rows) // n:(i + 1) * len(rows) // n] for i in range(n)]


@pytest.fixture(params=[1, 4], ids=["one file", "four files"])
def files(request):
    return request.param


def readings(seed, n):
    rng, now = random.Random(seed), 1_735_700_000_000
    rows = []
    for seq in range(n):
        now += rng.choice([0, 100, 400, 1000, 3000])
        rows.append((seq, rng.randrange(4), now - rng.choice([0, 0, 500, 3500, 3600, 9000]), rng.randrange(50)))
    return rows


def test_readings_of_two_streams_that_coincide(spark, scratch, files):
    sides = [readings(seed, 160) for seed in (1, 2)]
    timely = []
    for rows in sides:
        greatest = float("-inf")
        timely.append([])
        for r in rows:
            if r[2] > greatest - 3500:
                timely[-1].append(r)
            greatest = max(greatest, r[2])
    expected = sorted((a, b) for a in timely[0] for b in timely[1] if abs(a[2] - b[2]) <= 1000)
    landings = [Landing(spark, f"{scratch}/{i}", READING) for i in (0, 1)]
    for i, (first, second) in enumerate(zip(*(parts(rows, files) for rows in sides))):
        landings[0].land(first)
        landings[1].land(second)
        if i % 2 or i + 1 == files:  # stopped and started again after two files
            job = coincidences(spark, landings[0].stream(), landings[1].stream(), 1000, f"{scratch}/job")
    assert sorted((tuple(r.a), tuple(r.b)) for r in coincident_pairs(job).collect()) == expected and expected
    late = spark.read.parquet(f"{job.output('late')}/*").count()
    assert late == sum(len(rows) for rows in sides) - sum(map(len, timely)) > 0
    if files > 1:
        assert job.state.latest("waiting").count() < 30  # the others can find no partner any more


def test_limits_change_while_the_job_runs(spark, scratch, files):
    rng = random.Random(3)
    rows = [(seq, rng.choice([1, 2, None]), 0, rng.choice([None, *range(20)])) for seq in range(400)]
    is_limit = lambda seq: seq in (17, 130, 131, 250, 251, 390)
    rows = [(s, sensor, t, None if s == 250 else v) for s, sensor, t, v in rows]
    limit, expected = (None, None), []
    for seq, sensor, ts, value in rows:
        if is_limit(seq):
            limit = (value, seq)
        elif None not in (sensor, value, limit[0]) and value > limit[0]:
            expected.append((seq, sensor, ts, value, *limit))
    taken, limits = Landing(spark, f"{scratch}/readings", READING), Landing(spark, f"{scratch}/limits", READING)
    for part in parts(rows, files):
        limits.land([r for r in part if is_limit(r[0])])
        taken.land([r for r in part if not is_limit(r[0])])
        found = limit_alerts(spark, taken.stream(), limits.stream(), f"{scratch}/job")
    assert sorted(map(tuple, found.collect())) == expected and expected


def test_every_change_of_leader(spark, scratch, files):
    rng = random.Random(4)
    rows = [(seq, rng.choice("mn"), rng.choice(["b", "a", "é", "Z"]), rng.choice([-9, -3, 0, 1, 3, 5])) for seq in range(500)]
    totals, leaders, expected = {"m": {}, "n": {}}, {"m": None, "n": None}, []
    for seq, key, item, value in rows:
        totals[key][item] = totals[key].get(item, 0) + value
        total, leader = min((-t, i) for i, t in totals[key].items())
        if leader != leaders[key]:
            expected.append((seq, key, leader, -total, leaders[key]))
            leaders[key] = leader
    landing = Landing(spark, f"{scratch}/sales", "seq long, key string, item string, value long")
    for part in parts(rows, files):
        landing.land(part)
        found = leader_changes(spark, landing.stream(), f"{scratch}/job", width=37)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 20


def test_leaders_with_far_gaps_between_positions(spark, scratch):
    sales = [(0, "m", "a", 5), (1, "m", "b", 3), (1 << 50, "m", "b", 4), ((1 << 50) + 1, "m", "b", -9), (1 << 60, "m", "c", 5)]
    spark.createDataFrame(sales, "seq long, key string, item string, value long").write.parquet(f"{scratch}/sales")
    stream = spark.readStream.schema("seq long, key string, item string, value long").parquet(f"{scratch}/sales")
    found = leader_changes(spark, stream, f"{scratch}/job", width=2)
    assert sorted(map(tuple, found.collect())) == [
        (0, "m", "a", 5, None), (1 << 50, "m", "b", 7, "a"), ((1 << 50) + 1, "m", "a", 5, "b")]
