"""Rolling keyed aggregates: first-row labels, ties, buckets and carried state."""

import pytest
from pyspark.sql import functions as F

from rivulet.operators import rolling as R

# seq, key, label, v: two keys, a tie at each extreme (rows 4/5 at 10, rows 2/6 at 3)
CASE = [(1, "A", "p", 5), (2, "A", "q", 3), (3, "B", "r", 7),
        (4, "A", "s", 10), (5, "A", "t", 10), (6, "A", "u", 3)]


@pytest.fixture()
def case(spark):
    return spark.createDataFrame(CASE, "seq long, key string, label string, v int")


def by_seq(df, *cols):
    return [tuple(r) for r in df.orderBy("seq").select(*cols).collect()]


@pytest.mark.parametrize("width", [1 << 20, 1, 2, 3])
def test_running_aggregates_match_hand_results(case, width):
    r = R.running(case, "key", "seq", [
        R.Sum("sum", "v"), R.Min("min", "v"), R.Max("max", "v"), R.First("first", "label"),
        R.MinBy("min_by", "v", "label"), R.MaxBy("max_by", "v", "label"), R.Count("n")],
        bucket_width=width)
    got = by_seq(r, "seq", "sum", "min", "max", "first.label", "min_by.label",
                 "max_by.label", "min_by.order", "max_by.order", "n")
    assert got == [
        (1, 5, 5, 5, "p", "p", "p", 1, 1, 1),
        (2, 8, 3, 5, "p", "q", "p", 2, 1, 2),
        (3, 7, 7, 7, "r", "r", "r", 3, 3, 1),
        (4, 18, 3, 10, "p", "q", "s", 2, 4, 3),
        (5, 28, 3, 10, "p", "q", "s", 2, 4, 4),
        (6, 31, 3, 10, "p", "q", "s", 2, 4, 5),
    ]


def test_running_average_is_exact_division(case):
    r = R.running_average(case, "key", "seq", "v", out="avg")
    assert by_seq(r, "seq", "avg") == [(1, 5.0), (2, 4.0), (3, 7.0), (4, 6.0), (5, 7.0),
                                       (6, 6.2)]


def test_null_keys_form_their_own_group(spark):
    df = spark.createDataFrame([(1, None, 1), (2, "a", 2), (3, None, 4)],
                               "seq long, k string, v int")
    r = R.running(df, "k", "seq", [R.Sum("s", "v")], bucket_width=1)
    assert by_seq(r, "seq", "s") == [(1, 1), (2, 2), (3, 5)]


def test_null_values_never_win_arg_extremes(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "a", 4), (3, "a", None)],
                               "seq long, k string, v int")
    r = R.running(df, "k", "seq", [R.MinBy("w", "v"), R.Sum("s", "v")], bucket_width=2)
    assert by_seq(r, "seq", "w.order", "s") == [(1, None, None), (2, 2, 4), (3, 2, 4)]


def test_sums_widen_to_64_bits(spark):
    big = 2_000_000_000
    df = spark.createDataFrame([(1, "a", big), (2, "a", big)], "seq long, k string, v int")
    r = R.running(df, "k", "seq", [R.Sum("s", F.col("v").cast("long"))])
    assert by_seq(r, "seq", "s") == [(1, big), (2, 2 * big)]


def test_carried_state_continues_the_scan(case):
    first = case.filter("seq <= 3")
    rest = case.filter("seq > 3")
    aggs = [R.Sum("sum", "v"), R.First("first", "label"), R.MaxBy("max_by", "v", "label")]
    _, state = R.running(first, "key", "seq", aggs, with_state=True)
    r = R.running(rest, "key", "seq", aggs, initial=state)
    whole = R.running(case, "key", "seq", aggs).filter("seq > 3")
    cols = ["seq", "sum", "first.label", "max_by.label"]
    assert by_seq(r, *cols) == by_seq(whole, *cols)


def test_global_scan_without_key(spark):
    df = spark.createDataFrame([(i, (i * 7) % 5) for i in range(1, 11)], "seq long, v int")
    r = R.running(df, None, "seq", [R.Max("m", "v", exclusive=True), R.Max("mi", "v")],
                  bucket_width=3)
    got = by_seq(r, "seq", "m", "mi")
    vals = [(i * 7) % 5 for i in range(1, 11)]
    assert got == [(i + 1, max(vals[:i]) if i else None, max(vals[:i + 1]))
                   for i in range(10)]


def test_one_shuffle_of_the_rows(spark, case):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        r = R.running(case, "key", "seq", [R.Sum("s", "v"), R.First("f", "label")])
        plan = r._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Without a broadcast the summaries are merge-joined to the window output
    # directly: the rows are exchanged once, by (key, bucket), and not again.
    smj = next(i for i, line in enumerate(plan) if "SortMergeJoin" in line)
    win = next(i for i in range(smj, len(plan)) if "Window" in plan[i])
    assert win <= smj + 3
    assert not any("Exchange" in line or "Sort " in line for line in plan[smj + 1:win])
    row_side = [line for line in plan if "Exchange" in line or "Scan" in line]
    assert sum("Exchange hashpartitioning(_rv_key" in line for line in row_side) >= 1
    assert not any("PythonUDF" in line or "ArrowEval" in line for line in plan)


def test_key_selector_expression(spark):
    df = spark.createDataFrame([(1, "June", 1), (2, "june ", 2), (3, "July", 4), (4, "JUNE", 8)],
                               "seq long, month string, v int")
    sel = R.running(df, F.upper(F.trim("month")), "seq", [R.Sum("s", "v")], bucket_width=2)
    assert by_seq(sel, "seq", "s") == [(1, 1), (2, 3), (3, 4), (4, 11)]
    assert sel.columns == ["seq", "month", "v", "s"]
