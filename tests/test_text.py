"""Words, prefixes and line text, including carriage returns and blank lines."""

from pyspark.sql import functions as F

from conftest import rows
from rivulet.functions.parse import strip_cr
from rivulet.operators import text as X

LINES = ["Nora  Ben", "Nora", "nora", "", "Nora"]


def lines_df(spark, lines):
    return spark.createDataFrame([(f"f{i}", i + 1, v) for i, v in enumerate(lines)],
                                 "file string, line_no long, line string")


def test_word_count_splits_on_single_spaces(spark):
    assert rows(X.word_count(lines_df(spark, LINES))) == [("Ben", 1), ("Nora", 3), ("nora", 1)]


def test_prefix_lines_are_counted_whole(spark):
    kept = X.prefix_lines(lines_df(spark, LINES), "N")
    assert rows(X.line_count(kept)) == [("Nora", 2), ("Nora  Ben", 1)]


def test_tokenize_positions_skip_empty_pieces(spark):
    df = lines_df(spark, [" a  b\tc ", "   ", "x"])
    got = rows(X.tokenize(df).select("line_no", "position", "token"))
    assert got == [(1, 0, "a"), (1, 1, "b\tc"), (3, 0, "x")]


def test_strip_cr_drops_exactly_one(spark):
    df = spark.createDataFrame([("a\r",), ("a\r\r",), ("\r",), ("a\rb",), (None,)], "line string")
    got = [r[0] for r in df.select(strip_cr("line")).collect()]
    assert got == ["a", "a\r", "", "a\rb", None]


def test_unicode_forms_are_different_words(spark):
    # composed and decomposed forms of the same accented name
    df = lines_df(spark, ["Renée Renée"])
    assert rows(X.word_count(df)) == [("Renée", 1), ("Renée", 1)]
    assert df.select(F.char_length("line")).first()[0] == 12


def test_top_k_breaks_ties_by_code_point(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("Z", 2)],
                                   "word string, count long")
    got = [tuple(r) for r in X.top_k(counts, 3).orderBy("rank").collect()]
    assert got == [(1, "c", 5), (2, "Z", 2), (3, "a", 2)]


def test_heavy_hitters_are_exactly_counted(spark):
    words = ["hot"] * 300 + ["warm"] * 40 + [f"w{i}" for i in range(660)]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    got = rows(X.heavy_hitters(df, "word", 0.03))
    assert got == [("hot", 300.0), ("warm", 40.0)]


def test_approx_distinct_is_close(spark):
    df = spark.range(20000).select((F.col("id") % 5000).cast("string").alias("w"))
    est = X.approx_distinct(df, "w", 0.01).first()[0]
    assert abs(est - 5000) / 5000 < 0.05


def test_top_k_with_fewer_items(spark):
    counts = spark.createDataFrame([("b", 1), ("a", 1)], "word string, count long")
    assert [tuple(r) for r in X.top_k(counts, 20).orderBy("rank").collect()] == [
        (1, "a", 1), (2, "b", 1)]
