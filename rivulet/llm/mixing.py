"""Mixing sources to target weights along a training curriculum.

Every source has a weight that changes linearly over the run. Its integral is
the source's cumulative demand for words; inverting it gives each document the
position at which training reaches it. Documents sorted by position are the
training order. A source asked for more words than it has is read again, up to
a limit; what it still lacks goes to the others by weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)  # of the sources by name, repeating
DRIFTS = (-0.5, 0.0, 0.5)  # part of its mean weight that a source gains from the middle to the end of the run
MOST_READS = 3
SHARE_BITS = 12  # a source's documents are dealt into this power of 2 of parts, so that no task holds it all


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, drifts: Sequence[float] = DRIFTS,
                   most: int = MOST_READS) -> DataFrame:
    """``target`` words and ``drift`` of each ``source`` with ``source_size`` words (one row a source).

    Targets share the sum of all sizes by weight; none is above ``most`` times
    its source. Sources are numbered by name, null last.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("number") % len(values) + 1)
    sources = (sizes.withColumn("number", (F.row_number().over(by_name) - 1).cast("int"))
               .withColumn("weight", pick(weights).cast("double")).withColumn("drift", pick(drifts).cast("double"))
               .withColumn("cap", most * F.col("source_size")))
    # Sources reach their caps in the order of cap to weight. `level` is the words per weight that are
    # left for a source and those after it; it peaks where the caps end, and that peak holds for the rest.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    everything = Window.partitionBy()
    before = lambda c: F.sum(c).over(order) - F.col(c)
    level = ((F.sum("source_size").over(everything) - before("cap"))
             / (F.sum("weight").over(everything) - before("weight")))
    return (sources.withColumn("level", level)
            .withColumn("target", F.least(F.col("cap").cast("double"),
                                          F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "target", "drift"))


def mix(docs: DataFrame, size: Column | None = None, **how) -> DataFrame:
    """Plan the use of every document; one row each with its whole ``row``.

    Returns ``row`` (all columns of ``docs``), ``size``, ``source_size``,
    ``target`` and ``positions``: where in the run (0 to 1) the document is
    read, once for each time, never more often than the limit. ``size`` is the
    number of words in ``text`` unless given. A document is read as long as its
    middle lies before the end of its source's demand, so a source misses its
    target by half a document at most. The order within a source is that of a
    hash, the same on every run. A null ``source`` is a source of its own;
    texts without words take no room. ``how`` goes to :func:`source_targets`.
    """
    checkpoint_root(docs.sparkSession)
    # A struct around the source makes null equal to null in groups and joins alike.
    rows = docs.select(F.struct("*").alias("row"), F.struct("source").alias("key"),
                       (count_words(F.col("text")) if size is None else size).alias("size"))
    rows = rows.withColumn("order", F.xxhash64("row.doc_id", "size"))
    rows = rows.withColumn("share", F.shiftrightunsigned("order", 64 - SHARE_BITS))
    shares = rows.groupBy("key", "share").agg(F.sum("size").alias("words")).checkpoint()
    sizes = shares.groupBy("key").agg(F.sum("words").alias("source_size")).select("key.source", "source_size")
    targets = source_targets(sizes, **how).withColumn("key", F.struct("source")).drop("source")
    in_source = Window.partitionBy("key").orderBy("share")
    shares = shares.withColumn("start", F.sum("words").over(in_source) - F.col("words")).join(targets, "key").drop("words")
    in_share = Window.partitionBy("key", "share").orderBy("order", "row.doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    placed = rows.withColumn("within", F.sum("size").over(in_share) - F.col("size") / 2).join(shares, ["key", "share"])
    reads = F.transform(F.sequence(F.lit(0), F.lit(how.get("most", MOST_READS) - 1)),
                        lambda n: (n * F.col("source_size") + F.col("start") + F.col("within")) / F.col("target"))
    # Demand at time t is t + drift * (t * t - t) of the target; this is its inverse.
    steady = 1 - F.col("drift")
    when = lambda u: 2 * u / (steady + F.sqrt(steady * steady + 4 * F.col("drift") * u))
    positions = F.when(F.col("target") > 0, F.transform(F.filter(reads, lambda u: u < 1), when))
    return placed.select("row", "size", "source_size", "target",
                         F.coalesce(positions, F.array().cast("array<double>")).alias("positions"))


def training_order(docs: DataFrame, **how) -> DataFrame:
    """The documents in training order, each as often as the mix reads it, with the columns of ``docs``.

    Part files written from the result hold consecutive ranges of the run.
    """
    read = mix(docs, **how).select("row", F.explode("positions").alias("position"))
    return read.orderBy("position", "row.doc_id").select("row.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, sorted by the position of its first use."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("words"))
    checkpoint_root(spark)
    sized = sized.checkpoint()  # three narrow columns, so the texts are read once
    return (mix(sized, F.col("words"))
            .select("row.doc_id", "size", "source_size", "target",
                    (F.col("size") * F.size("positions")).alias("taken"), "positions")
            .orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "doc_id"))
