"""Chunked keyed state and iteration with a round limit."""

import pytest
from pyspark.sql import functions as F

from conftest import rows
from rivulet.operators import chunks as C
from rivulet.plans import seeds as SD


@pytest.fixture()
def one_key(spark):
    return spark.createDataFrame([(i, 7, i) for i in range(1, 26)],
                                 "seq long, key long, value long")


@pytest.mark.parametrize("width", [1 << 20, 4])
def test_chunks_reset_and_drop_the_tail(one_key, width):
    assert rows(C.chunk_sum(one_key, "key", "seq", "value", bucket_width=width)) == \
        [(7, 0, 55), (7, 1, 155)]
    assert rows(C.chunk_reduce(one_key, "key", "seq", "value", bucket_width=width)) == \
        [(7, 0, 55, 10), (7, 1, 155, 10)]


def test_chunk_list_text_starts_with_a_space(one_key):
    got = C.chunk_list(one_key, "key", "seq", "value").orderBy("chunk").collect()
    assert got[0]["text"] == " 1 2 3 4 5 6 7 8 9 10"
    assert got[1]["values"] == list(range(11, 21)) and got[1]["sum"] == 155


def test_chunks_follow_order_not_input_position(spark):
    df = spark.createDataFrame([(10 - i, 1, i) for i in range(10)] + [(11, 2, 5)],
                               "seq long, key long, value long")
    got = C.chunk_list(df, "key", "seq", "value").collect()
    assert len(got) == 1 and got[0]["values"] == list(range(9, -1, -1))


def test_iteration_is_do_while_with_a_limit(spark):
    seeds = spark.createDataFrame([(i, v) for i, v in enumerate([0, 1, 2, 3, 4, 5, 10, 11, -3])]
                                  + [(99, None)], "seed_id long, value long")
    got = rows(SD.iterate_seeds(seeds, max_rounds=20))
    assert got == [(0, 10, 10, True), (1, 10, 9, True), (2, 10, 8, True), (3, 10, 7, True),
                   (4, 10, 6, True), (5, 10, 5, True), (6, 10, 0, True), (7, 31, 20, False),
                   (8, 10, 13, True)]


def test_iteration_passes_and_limit_boundary(spark):
    from rivulet.operators.iterate import iterate
    df = spark.range(5).select(F.col("id").alias("v"))
    out = iterate(df, lambda r: {"v": r["v"] + 1}, lambda r: r["v"] >= 4, max_rounds=3,
                  rounds_per_pass=2)
    # every row steps at least once; rows needing more than 3 rounds stop unfinished
    assert rows(out) == [(3, False), (4, True), (4, True), (4, True), (5, True)]
