"""As-of joins, overlapping ranges, recent rows, ranks and landings against plain loops, cut into many small pieces."""

import datetime as dt
import random
from collections import Counter
from statistics import median

import pytest
from pyspark.sql import functions as F

from rivulet.operators.asof import as_of, last_of_others
from rivulet.operators.landings import changes, count_changes
from rivulet.operators.ranges import overlapping
from rivulet.operators.recent import over_last, ranked
from rivulet.plans import sales


def test_as_of_meets_the_last_row_before(spark):
    rng = random.Random(1)
    left = [(i, rng.choice(["a", "b", None]), rng.randrange(300)) for i in range(200)]
    right = [(t, rng.choice(["a", "b", None]), rng.choice([None, 1, 2])) for t in rng.sample(range(300), 60)]
    found = as_of(spark.createDataFrame(left, "id int, k string, t long"), spark.createDataFrame(right, "t long, k string, v int"),
                  ["t"], key="k", bucket_width=17).collect()
    assert len(found) == len(left)
    for r in found:
        before = [x for x in right if x[1] == r.k and x[0] < r.t]
        assert (r.latest and (r.latest.t, r.latest.k, r.latest.v)) == (max(before)[:3] if before else None)


def test_last_row_of_another_group(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([1, 1, 1, 2, 3]) if i < 150 else 1, rng.randrange(100)) for i in range(300)]
    found = last_of_others(spark.createDataFrame(rows, "seq long, g int, t long"), "g", ["t", "seq"], ["seq"], bucket_width=5)
    line = sorted(rows, key=lambda r: (r[2], r[0]))
    expected = {r[0]: next((o[0] for o in reversed(line[:i]) if o[1] != r[1]), None) for i, r in enumerate(line)}
    assert {r.seq: r.other and r.other.seq for r in found.collect()} == expected


def test_overlapping_ranges_are_paired_once(spark):
    rng = random.Random(3)
    rows = [(i, lo, lo + rng.choice([1, 5, 10, 200])) for i in range(120) for lo in [rng.randrange(-300, 300)]]
    df = spark.createDataFrame(rows, "id int, lo long, hi long").withColumn("bin", F.lit("of that name"))
    found = overlapping(df, df, F.col("a.id") < F.col("b.id"), width=10).select("a.id", F.col("b.id").alias("other")).collect()
    expected = [(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and a[1] < b[2] and b[1] < a[2]]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert overlapping(df.limit(0), df).count() == 0


def test_figures_over_the_last_rows(spark):
    rng = random.Random(4)
    rows = [(i * 3, rng.choice(["x", "x", "x", "y", None]), rng.randrange(9)) for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    found = over_last(df, "k", "seq", 7, {"least": F.min("v"), "all": F.collect_list("v")}, width=10).collect()
    assert len(found) == len(rows)
    for r in found:
        window = [v for s, k, v in rows if k == r.k and s <= r.seq][-7:]
        assert (r.least, sorted(r["all"])) == (min(window), sorted(window))
    with pytest.raises(ValueError):
        over_last(df, "k", "seq", 20, {}, width=10)


def test_ranks_of_a_value_that_fills_several_ranges(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([0, 0, 0, 5, -7, 2**31 - 1, -(2**31), i])) for i in range(500)]
    found = ranked(spark.createDataFrame(rows, "seq long, v int"), "v", "seq", rows=40).collect()
    line, total = sorted(rows, key=lambda r: (-r[1], r[0])), 0
    assert len(found) == len(rows)
    for position, (r, (seq, v)) in enumerate(zip(sorted(found, key=lambda r: r.position), line), 1):
        total += v
        assert (r.seq, r.v, r.position, r.running_total) == (seq, v, position, total)
        assert r["rank"] == 1 + sum(o[1] > v for o in rows)
    assert ranked(spark.createDataFrame([], "seq long, v int"), "v", "seq").count() == 0


def test_changes_between_landings(spark):
    old = [(1, "a"), (1, "a"), (2, "b"), (3, None), (4, "x"), (None, "n"), (5, "z"), (5, "é")]
    new = [(1, "a"), (2, "b"), (3, None), (6, "new"), (6, None), (None, "m"), (5, "é"), (5, "z")]
    df = lambda rows: spark.createDataFrame(rows, "id long, name string")
    found = changes(df(old), df(new), "id", "name")
    assert {tuple(map(lambda x: tuple(x) if isinstance(x, list) else x, r)) for r in found.collect()} == {
        (1, "changed", ("a", "a"), ("a",)), (4, "removed", ("x",), ()), (6, "added", (), (None, "new")), (None, "changed", ("n",), ("m",))}
    assert {tuple(r) for r in count_changes(found).collect()} == {("changed", 2), ("removed", 1), ("added", 1)}
    assert changes(df(old), df(old[::-1]), "id", "name").count() == 0


SALES = "seq long, date string, month string, category string, product string, profit int"


def test_cleaning_sets_records_aside(spark, scratch):
    cases = [("31-01-2024", " January ", 1, dt.date(2024, 1, 31), None), ("2024-02-29", "FEBRUARY", 1, dt.date(2024, 2, 29), None),
             ("1/3/2023", "March", 1, dt.date(2023, 3, 1), None), ("29-02-2023", "February", 1, None, "date"),
             ("01-00-2023", "May", 1, None, "date"), ("01-01-0000", "May", 1, None, "date"), ("01-05-2023", "Mai", 1, dt.date(2023, 5, 1), "month"),
             ("01-05-2023", "June", 1, dt.date(2023, 5, 1), "conflict"), (None, None, None, None, "profit"), ("", "May", 1, None, "date"),
             ("1-5-2023", "May", 1, None, "date"), ("٠1-05-2023", "May", 1, None, "date")]
    df = spark.createDataFrame([(i, d, m, "c", "p", v) for i, (d, m, v, *_) in enumerate(cases)], SALES)
    assert [(r.sale_date, r.problem) for r in sales.checked(df).orderBy("seq").collect()] == [c[3:] for c in cases]
    counts = {r.problem: r.n for r in sales.clean_into(df, scratch).collect()}
    assert counts == Counter(c[4] for c in cases)
    assert spark.read.parquet(f"{scratch}/quarantine").columns == [*df.columns, "problem"]


def test_cube_tells_null_values_from_totals(spark):
    rows = [(1, "01-02-2024", "m", None, "p", 5), (2, "01-02-2023", "m", None, "p", -2), (3, "02-02-2024", None, "c", "p", 1),
            (4, None, "m", "c", "q", None), (5, "2024-02-02", "m", "c", "q", 2**31 - 1)]
    found = {tuple(r)[:4]: tuple(r)[4:] for r in sales.cube_of(spark.createDataFrame(rows, SALES), ["month", "category", "product"]).collect()}
    assert found["", None, None, None] == (2**31 + 3, 4, 2)
    assert found["month", None, None, None] == (1, 1, 1) and found["category", None, None, None] == (3, 2, 1)
    assert found["month,category,product", "m", "c", "q"] == (2**31 - 1, 1, 0)
    assert sales.cube_of(spark.createDataFrame([], SALES), ["month", "category"]).count() == 0


def test_recent_profit_of_a_month(spark, scratch):
    rng = random.Random(6)
    rows = [(i, None, rng.choice(["May", "may", None]), None, None, rng.choice([None, 1, 1, 2, 9, -4])) for i in range(500)]
    spark.createDataFrame(rows, SALES).write.parquet(f"{scratch}/profit_records.parquet")
    used = [r for r in rows if r[2] and r[5] is not None]
    found = {r.seq: tuple(r)[1:] for r in sales.recent_profit(spark, scratch).collect()}
    assert found.keys() == {r[0] for r in used}
    for seq, _, month, *_ in used:
        last = [r[5] for r in used if r[2] == month and r[0] <= seq][-100:]
        assert found[seq] == (month, len(last), sum(last), min(last), max(last), median(last))
