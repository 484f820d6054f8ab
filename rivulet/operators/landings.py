"""What changed between two landings of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changes(old: DataFrame, new: DataFrame, key: str, value: str) -> DataFrame:
    """One row per ``key`` whose values differ: ``change``, ``old_values`` and ``new_values``.

    A key agrees if both landings give it the same values equally often, nulls
    included; the null key is one like any other. ``change`` is ``added`` (not in the old
    landing), ``removed`` or ``changed``. Values are listed with repeats, nulls first,
    then ascending. Rows are counted per key and value before they are shuffled,
    and lists are made only for keys that differ.
    """
    side = lambda df, n, m: df.select(F.struct(key).alias("k"), F.struct(value).alias("v"), F.lit(n).alias("old"), F.lit(m).alias("new"))
    counts = (side(old, 1, 0).unionAll(side(new, 0, 1)).groupBy("k", "v")
              .agg(F.sum("old").cast("int").alias("old"), F.sum("new").cast("int").alias("new")))
    differing = counts.where("old != new").select("k").distinct()
    listed = lambda n: F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("v", n))), lambda x: F.array_repeat(x["v"][value], x[n])))
    found = counts.join(differing, "k", "left_semi").groupBy("k").agg(
        F.sum("old").alias("n_old"), F.sum("new").alias("n_new"), listed("old").alias("old_values"), listed("new").alias("new_values"))
    change = F.when(F.col("n_old") == 0, "added").when(F.col("n_new") == 0, "removed").otherwise("changed")
    return found.select(F.col(f"k.{key}").alias(key), change.alias("change"), "old_values", "new_values")


def count_changes(found: DataFrame) -> DataFrame:
    """How many keys were added, removed and changed; kinds without any are left out."""
    return found.groupBy("change").agg(F.count("*").alias("n"))
