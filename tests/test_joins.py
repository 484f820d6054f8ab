"""Joins with fill on a missing side, duplicates, null keys and strategy hints."""

import pytest
from pyspark.sql import functions as F

from conftest import rows
from rivulet.operators import joins as J

PEOPLE = [(1, "Ann"), (2, "Bo"), (3, "Cy"), (4, "Di"), (5, "Ed")]
PLACES = [(1, "Oslo"), (2, "Rome"), (4, "Lima"), (6, "Kyiv"), (7, "Pune"), (8, "Baku")]


@pytest.fixture()
def sides(spark):
    return (spark.createDataFrame(PEOPLE, "id long, name string"),
            spark.createDataFrame(PLACES, "id long, location string"))


def test_inner_left_right_full_sizes(sides):
    p, l = sides
    assert len(rows(J.join(p, l, "id", "inner"))) == 3
    left = rows(J.join(p, l, "id", "left", fill="NULL"))
    assert len(left) == 5 and (3, "Cy", "NULL") in left
    right = rows(J.join(p, l, "id", "right", fill="NULL"))
    assert len(right) == 6 and (6, "NULL", "Kyiv") in right
    full = rows(J.join(p, l, "id", "full", fill="NULL"))
    assert len(full) == 8 and (5, "Ed", "NULL") in full and (8, "NULL", "Baku") in full


def test_fill_only_for_a_missing_side(spark):
    p = spark.createDataFrame([(1, None), (None, "Nul"), (2, "Bo"), (2, "Bo")],
                              "id long, name string")
    l = spark.createDataFrame([(1, None), (2, "X"), (2, "Y"), (None, "Z")],
                              "id long, location string")
    assert rows(J.join(p, l, "id", "inner")) == [(1, None, None), (2, "Bo", "X"),
                                                 (2, "Bo", "X"), (2, "Bo", "Y"), (2, "Bo", "Y")]
    full = rows(J.join(p, l, "id", "full", fill="NULL"))
    assert (None, "Nul", "NULL") in full and (None, "NULL", "Z") in full
    assert (1, None, None) in full and len(full) == 7


def test_empty_side(spark, sides):
    p, _ = sides
    empty = spark.createDataFrame([], "id long, location string")
    assert len(rows(J.join(p, empty, "id", "left", fill="NULL"))) == 5
    assert rows(J.join(p, empty, "id", "inner")) == []


def test_without_partner_keeps_null_ids(spark, sides):
    p = spark.createDataFrame(PEOPLE + [(None, "Nul"), (3, "Cy")], "id long, name string")
    _, l = sides
    assert rows(J.without_partner(p, l, "id")) == [(3, "Cy"), (3, "Cy"), (5, "Ed"),
                                                   (None, "Nul")]


def test_join_with_sees_a_missing_partner(sides):
    p, l = sides

    def build(a, b):
        return [a["id"].alias("id"), F.when(b.isNull(), "none").otherwise(b["location"])
                .alias("loc"), b.isNotNull().alias("matched")]

    got = rows(J.join_with(p, l, "id", build))
    assert (3, "none", False) in got and (1, "Oslo", True) in got


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_hint_plans_sort_merge(sides):
    p, l = sides
    plan = _plan(J.join(p, l, "id", strategy="merge"))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_broadcast_hint_sends_the_first_side(sides):
    p, l = sides
    plan = _plan(J.join(p, l, "id", strategy="broadcast"))
    assert "BroadcastHashJoin" in plan and "BuildLeft" in plan


def test_broadcast_falls_back_over_the_size_limit(sides):
    p, l = sides
    df = J.join(p, l, "id", strategy="broadcast", max_broadcast_bytes=4 * 64)
    assert "SortMergeJoin" in _plan(df)
    assert len(rows(df)) == 3
