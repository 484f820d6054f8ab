"""Jobs over lines of name files (``name_lines``).

Every job first drops one trailing carriage return from each line (some
files end their lines with CR LF). Words are the non-empty pieces of a line
split on the single space character, compared as exact strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import first_field, starts_with
from rivulet.operators import text as X
from rivulet.sources.tables import read_table

# Share of all word occurrences that makes a word a heavy hitter.
HEAVY_HITTER_SUPPORT = 0.005


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.clean_lines(read_table(spark, data_dir, "name_lines"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of every word over all lines; no prefix filter applies."""
    return X.word_count(lines(spark, data_dir).select("line"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word with its line and 0-based position in the line."""
    return X.tokenize(lines(spark, data_dir), out="token").select(
        "file", "line_no", "position", "token")


def filter_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose first character is a capital N."""
    return X.prefix_lines(lines(spark, data_dir), "N").select("file", "line_no", "line")


def prefix_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each distinct whole line that starts with N (no tokenizing)."""
    return X.line_count(X.prefix_lines(lines(spark, data_dir).select("line"), "N"))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent words with their rank and count."""
    return X.top_k(word_count(spark, data_dir), 20)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words (1% rsd)."""
    w = lines(spark, data_dir).select(F.explode(F.filter(
        F.split("line", " ", -1), lambda s: F.length(s) > 0)).alias("word"))
    return X.approx_distinct(w, "word", 0.01).withColumnRenamed("distinct", "distinct_words")


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words making up at least half a percent of all occurrences."""
    w = X.tokenize(lines(spark, data_dir).select("line"), out="word", position=None)
    return X.heavy_hitters(w, "word", HEAVY_HITTER_SUPPORT)


def scalar_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix test, length, first field and a concatenation per line."""
    return lines(spark, data_dir).select(
        "file", "line_no",
        starts_with("line", "N").alias("starts_n"),
        F.char_length("line").cast("int").alias("n_chars"),
        first_field("line").alias("first_field"),
        F.concat(F.col("line"), F.lit(" "), F.col("line_no").cast("string")).alias("labelled"))


# --- The same results stated as plain SQL -------------------------------------

_CLEAN = ("(SELECT file, line_no, regexp_replace(line, '\\r$', '') AS line "
          "FROM name_lines)")
_WORDS = (f"(SELECT w AS word FROM (SELECT unnest(string_split(line, ' ')) AS w "
          f"FROM {_CLEAN}) WHERE length(w) > 0)")

WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM {_WORDS} GROUP BY word"

TOKENIZE_SQL = f"""
SELECT file, line_no, CAST(row_number() OVER (PARTITION BY file, line_no ORDER BY i) - 1
                           AS INTEGER) AS position, w AS token
FROM (SELECT file, line_no, unnest(string_split(line, ' ')) AS w,
             unnest(range(length(string_split(line, ' ')))) AS i FROM {_CLEAN})
WHERE length(w) > 0
"""

FILTER_PREFIX_SQL = f"SELECT file, line_no, line FROM {_CLEAN} WHERE starts_with(line, 'N')"

PREFIX_LINE_COUNT_SQL = (f"SELECT line, count(*) AS count FROM {_CLEAN} "
                         "WHERE starts_with(line, 'N') GROUP BY line")

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 20
"""

SCALAR_STRINGS_SQL = f"""
SELECT file, line_no, starts_with(line, 'N') AS starts_n,
       CAST(length(line) AS INTEGER) AS n_chars,
       split_part(line, ' ', 1) AS first_field,
       line || ' ' || CAST(line_no AS VARCHAR) AS labelled
FROM {_CLEAN}
"""

RUNNING_WORD_COUNT_SQL = f"""
SELECT word, row_number() OVER (PARTITION BY word ORDER BY word) AS running_count
FROM {_WORDS}
"""

RUNNING_PREFIX_COUNT_SQL = f"""
SELECT line, row_number() OVER (PARTITION BY line ORDER BY line) AS running_count
FROM {_CLEAN} WHERE starts_with(line, 'N')
"""
