"""Iteration over seed values (``seeds``): add one until the value is ten.

The step leaves a value that is already ten unchanged and otherwise adds
one to the value and to the step count; a row finishes once its value is
ten. Seeds above ten never finish and stop at the round limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.iterate import iterate
from rivulet.sources.tables import read_table

TARGET = 10
MAX_ROUNDS = 500


def add_one_step(row):
    """A value already at the target stays; otherwise value and steps grow by one."""
    at_target = row["value"] == TARGET
    return {"value": F.when(at_target, row["value"]).otherwise(row["value"] + 1),
            "steps": F.when(at_target, row["steps"]).otherwise(row["steps"] + 1)}


def reached_target(row):
    return row["value"] == TARGET


def start(df: DataFrame) -> DataFrame:
    """Seeds with a value, each starting at zero steps."""
    return (df.filter(F.col("value").isNotNull())
            .select("seed_id", "value", F.lit(0).cast("int").alias("steps")))


def iterate_seeds(df: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    return iterate(start(df), add_one_step, reached_target, max_rounds)


def iterate_until(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every seed's end state: ``seed_id, value, steps, finished``."""
    return iterate_seeds(read_table(spark, data_dir, "seeds"))


def round_limit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeds that hit the round limit without finishing, reported apart."""
    return iterate_until(spark, data_dir).filter(~F.col("finished")).drop("finished")


# --- The same results stated as plain SQL -------------------------------------

ITERATE_UNTIL_SQL = """
SELECT seed_id,
       CASE WHEN value <= 10 THEN 10 ELSE value + 500 END AS value,
       CAST(CASE WHEN value <= 10 THEN 10 - value ELSE 500 END AS INTEGER) AS steps,
       value <= 10 AS finished
FROM seeds WHERE value IS NOT NULL
"""

ROUND_LIMIT_REPORT_SQL = """
SELECT seed_id, value + 500 AS value, CAST(500 AS INTEGER) AS steps
FROM seeds WHERE value IS NOT NULL AND value > 10
"""
