"""Jobs over integer text lines (``number_lines``): strict parsing and routing.

A value is a valid 32-bit integer when it is an optional ``+`` or ``-``
followed by ASCII digits and nothing else, in range. Valid values go to the
main output and also to an ``even`` output (as canonical text) or an ``odd``
output (as int); invalid or null lines go to quarantine with their raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.parse import canonical_text, strict_int
from rivulet.operators import routing as RT
from rivulet.sources.tables import read_table


def parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "number_lines").select(
        "seq", "value", strict_int("value").alias("n"))


def scalar_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed(spark, data_dir).select(
        "seq", F.col("n").alias("as_int"), canonical_text("n").alias("back_text"))


def outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Main, even, odd and quarantine outputs of the parity router."""
    p = parsed(spark, data_dir)
    even = F.col("n") % 2 == 0
    return RT.side_outputs(p, {
        "main": (F.col("n").isNotNull(), [F.col("seq"), F.col("n").alias("value")]),
        "even": (F.col("n").isNotNull() & even,
                 [F.col("seq"), canonical_text("n").alias("text")]),
        "odd": (F.col("n").isNotNull() & ~even, [F.col("seq"), F.col("n").alias("value")]),
        "quarantine": (F.col("n").isNull(), [F.col("seq"), F.col("value").alias("raw")]),
    })


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not a valid 32-bit integer (nulls included), with raw text."""
    return outputs(spark, data_dir)["quarantine"]


def odd_even_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid integer with its parity and canonical text."""
    p = parsed(spark, data_dir).filter(F.col("n").isNotNull())
    return p.select("seq", F.col("n").alias("value"),
                    F.when(F.col("n") % 2 == 0, "even").otherwise("odd").alias("parity"),
                    canonical_text("n").alias("text"))


def split_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each valid integer even or odd, then select the even ones."""
    p = parsed(spark, data_dir).filter(F.col("n").isNotNull()).select(
        "seq", F.col("n").alias("value"))
    labelled = RT.label(p, {"even": F.col("value") % 2 == 0, "odd": F.col("value") % 2 != 0})
    return RT.select_label(labelled, "even")


# --- The same results stated as plain SQL -------------------------------------

_PARSED = """(SELECT seq, value, CASE WHEN regexp_full_match(value, '[+-]?[0-9]+')
        THEN TRY_CAST(regexp_replace(value, '^\\+', '') AS INTEGER) END AS n
   FROM number_lines)"""

SCALAR_CASTS_SQL = f"SELECT seq, n AS as_int, CAST(n AS VARCHAR) AS back_text FROM {_PARSED}"

ODD_EVEN_SPLIT_SQL = f"""
SELECT seq, n AS value, CASE WHEN n % 2 = 0 THEN 'even' ELSE 'odd' END AS parity,
       CAST(n AS VARCHAR) AS text
FROM {_PARSED} WHERE n IS NOT NULL
"""

SPLIT_SELECT_SQL = f"""
SELECT seq, n AS value, ['even'] AS labels FROM {_PARSED} WHERE n IS NOT NULL AND n % 2 = 0
"""

QUARANTINE_SQL = f"SELECT seq, value AS raw FROM {_PARSED} WHERE n IS NULL"
