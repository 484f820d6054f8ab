"""Jobs over raw ``key,value`` lines received from a stream (``keyed_lines``).

A row whose ``seq`` occurred before is a redelivery (an exact copy) and
counts once. A line is valid when, after one trailing carriage return is
dropped and it is split on commas, it has exactly two fields, each an
optional minus and ASCII digits within 64 bits once spaces and tabs around
it are trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.parse import valid_key_values, with_key_value
from rivulet.operators import chunks as C
from rivulet.operators.routing import drop_redeliveries
from rivulet.sources.tables import read_table

CHUNK = 10


def parse_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row, redeliveries included: ``seq, key, value`` (null if invalid)."""
    raw = read_table(spark, data_dir, "keyed_lines").select("seq", "line")
    return with_key_value(raw).select("seq", "key", "value")


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct ``seq`` (redeliveries removed)."""
    return drop_redeliveries(read_table(spark, data_dir, "keyed_lines"), "seq")


def validated(df: DataFrame) -> DataFrame:
    parsed = with_key_value(df.select("seq", "received_at", "line"))
    return parsed.withColumn("valid", F.col("key").isNotNull())


def keyed_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivery with its parsed key and value and a validity flag."""
    return validated(deliveries(spark, data_dir)).select(
        "seq", "received_at", "key", "value", "valid")


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose line does not parse, with their raw text."""
    return (validated(deliveries(spark, data_dir)).filter(~F.col("valid"))
            .select("seq", "received_at", F.col("line").alias("raw")))


def valid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid deliveries as ``seq, key, value``.

    Redeliveries are removed first; the raw line is about as wide as the
    parsed pair, and parsing after the shuffle spreads it over all shuffle
    partitions whatever the input's file layout.
    """
    raw = read_table(spark, data_dir, "keyed_lines").select("seq", "line")
    return valid_key_values(drop_redeliveries(raw, "seq")).select("seq", "key", "value")


def chunk_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the sum of every complete run of ten values."""
    return C.chunk_sum(valid_values(spark, data_dir), "key", "seq", "value", CHUNK)


def chunk_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, every complete run of ten values in order, as text, with its sum."""
    return C.chunk_list(valid_values(spark, data_dir), "key", "seq", "value", CHUNK)


def chunk_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, every ten values combined by addition as they are added."""
    return C.chunk_reduce(valid_values(spark, data_dir), "key", "seq", "value", CHUNK)


def redeliveries_removed(spark: SparkSession, data_dir: str) -> int:
    """How many redelivered rows the validation dropped."""
    return read_table(spark, data_dir, "keyed_lines").count() - deliveries(spark, data_dir).count()


# --- The same results stated as plain SQL -------------------------------------

_FIELDS = """(SELECT seq, received_at, line,
        string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM keyed_lines)"""
_TRIM = "trim({x}, ' ' || chr(9))"
_OK = ("(len(f) = 2 AND regexp_full_match(" + _TRIM.format(x="f[1]") + ", '-?[0-9]+') "
       "AND regexp_full_match(" + _TRIM.format(x="f[2]") + ", '-?[0-9]+') "
       "AND TRY_CAST(" + _TRIM.format(x="f[1]") + " AS BIGINT) IS NOT NULL "
       "AND TRY_CAST(" + _TRIM.format(x="f[2]") + " AS BIGINT) IS NOT NULL)")
_PARSED = (f"(SELECT seq, received_at, line, {_OK} AS valid, "
           f"CASE WHEN {_OK} THEN CAST({_TRIM.format(x='f[1]')} AS BIGINT) END AS key, "
           f"CASE WHEN {_OK} THEN CAST({_TRIM.format(x='f[2]')} AS BIGINT) END AS value "
           f"FROM {_FIELDS})")
_DISTINCT = f"(SELECT DISTINCT ON (seq) * FROM {_PARSED})"
_NUMBERED = (f"(SELECT key, value, seq, (row_number() OVER (PARTITION BY key ORDER BY seq) - 1)"
             f" // 10 AS chunk FROM {_DISTINCT} WHERE valid)")

PARSE_DELIMITED_SQL = f"SELECT seq, key, value FROM {_PARSED}"

KEYED_LINE_VALIDATION_SQL = f"SELECT seq, received_at, key, value, valid FROM {_DISTINCT}"

CHUNK_SUM_SQL = f"""
SELECT key, chunk, CAST(sum(value) AS BIGINT) AS sum FROM {_NUMBERED}
GROUP BY key, chunk HAVING count(*) = 10
"""

CHUNK_LIST_SQL = f"""
SELECT key, chunk, list(value ORDER BY seq) AS values,
       string_agg(' ' || CAST(value AS VARCHAR), '' ORDER BY seq) AS text,
       CAST(sum(value) AS BIGINT) AS sum
FROM {_NUMBERED} GROUP BY key, chunk HAVING count(*) = 10
"""

CHUNK_REDUCE_SQL = f"""
SELECT key, chunk, CAST(sum(value) AS BIGINT) AS reduced, count(*) AS n FROM {_NUMBERED}
GROUP BY key, chunk HAVING count(*) = 10
"""

DEDUP_LINES_SQL = "SELECT DISTINCT ON (seq) seq, received_at, line FROM keyed_lines"

QUARANTINE_SQL = f"SELECT seq, received_at, line AS raw FROM {_DISTINCT} WHERE NOT valid"

TIMED_BATCHES_SQL = f"""
WITH used AS (
  SELECT seq, received_at, key, value, received_at - lag(received_at) OVER w > INTERVAL 3600 SECOND AS fresh
  FROM {_DISTINCT} WHERE valid WINDOW w AS (PARTITION BY key ORDER BY seq)
), runs AS (
  SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY key ORDER BY seq) AS run FROM used
), tens AS (
  SELECT *, (row_number() OVER (PARTITION BY key, run ORDER BY seq) - 1) // 10 AS ten FROM runs
)
SELECT key, row_number() OVER (PARTITION BY key ORDER BY run, ten) - 1 AS batch, list(value ORDER BY seq) AS values,
       CAST(count(*) AS INTEGER) AS n, max(received_at) AS last_received_at
FROM tens GROUP BY key, run, ten
"""
