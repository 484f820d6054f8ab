"""Fill-in-the-middle training texts: a document's middle moves behind its end.

A text is cut at two token boundaries. Boundaries are found through a learned
index: straight segments predict the character offset of the k-th boundary
within a fixed error, and one stored byte for each boundary corrects it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "<[PSM]>"  # before the prefix, the suffix and the middle
MOST_OFF = 127  # characters by which a segment may miss a boundary, so that one byte corrects it


class BoundaryIndex:
    """Character offsets of token boundaries, given in ascending order."""

    def __init__(self, offsets: np.ndarray, most_off: int = MOST_OFF):
        numbers = np.arange(len(offsets))
        self.knots = np.unique([0, len(offsets) - 1])
        while True:  # halve every segment that misses a boundary by too much
            self.heights = offsets[self.knots]
            off = offsets - self._predict(numbers)
            bad = np.flatnonzero(np.maximum.reduceat(np.abs(off), self.knots)[:-1] > most_off)
            if not len(bad):
                break
            self.knots = np.sort(np.append(self.knots, (self.knots[bad] + self.knots[bad + 1]) // 2))
        self.off = off.astype(np.int8 if most_off < 128 else np.int64)

    def _predict(self, k: np.ndarray) -> np.ndarray:
        if len(self.knots) == 1:
            return self.heights[np.zeros_like(k)]
        segment = np.minimum(np.searchsorted(self.knots, k, "right") - 1, len(self.knots) - 2)
        start, height = self.knots[segment], self.heights[segment]
        return height + (k - start) * (self.heights[segment + 1] - height) // (self.knots[segment + 1] - start)

    def __getitem__(self, k: np.ndarray) -> np.ndarray:
        return self._predict(k) + self.off[k]


def token_boundaries(text: str) -> np.ndarray:
    """Offsets at which tokens start, and the text's end; runs of A-Z and a-z are tokens, as is any other character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    letter = ((codes | 32) >= ord("a")) & ((codes | 32) <= ord("z"))
    inside = np.zeros(len(codes) + 1, bool)
    inside[1:-1] = letter[1:] & letter[:-1]
    return np.flatnonzero(~inside)


def cutter():
    """A column function from text and two numbers to its tokens ``n`` and two cuts, as character offsets."""

    @F.arrow_udf("struct<n:bigint,start:bigint,end:bigint>")
    def cut(texts: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        found = np.zeros((3, len(texts)), np.int64)
        for i, text in enumerate(texts):
            offsets = token_boundaries(text.as_py())
            draws = np.array([a[i].as_py(), b[i].as_py()]) % len(offsets)
            found[:, i] = len(offsets) - 1, *BoundaryIndex(offsets)[np.sort(draws)]
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["n", "start", "end"])

    return cut


def rearrange(docs: DataFrame, seed: int = 1, changed: int = 90, suffix_first: int = 20) -> DataFrame:
    """``doc_id``, ``n`` tokens, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every document.

    ``changed`` percent of the texts become ``psm`` (prefix, suffix, middle)
    or, ``suffix_first`` percent of these, ``spm``; the rest stay ``plain``, as do
    empty texts and those that hold a marker. Null texts count as empty. Cuts
    and forms are drawn from ``seed`` and ``doc_id`` alone, so reruns agree and
    rows with one id are drawn alike, those without an id too. Other columns
    are not read.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *draws)
    rows = rows.withColumn("cut", cutter()("text", "draw0", "draw1"))
    plain = (F.col("text") == "") | F.col("text").rlike(MARKER) | (F.col("draw2") % 100 >= changed)
    form = F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first, "spm").otherwise("psm")
    start, end = F.col("cut.start").cast("int"), F.col("cut.end").cast("int")
    prefix = F.substr("text", F.lit(1), start)
    middle = F.substr("text", start + 1, end - start)
    suffix = F.substr("text", end + 1)
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(F.lit("<P>"), prefix, F.lit("<S>"), suffix, F.lit("<M>"), middle))
              .otherwise(F.concat(F.lit("<S>"), suffix, F.lit("<P>"), prefix, F.lit("<M>"), middle)))
    moved = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        "doc_id", F.col("cut.n").alias("n"), "form", F.when(moved, F.col("cut.start")).alias("prefix_chars"),
        F.when(moved, F.col("cut.end") - F.col("cut.start")).alias("middle_chars"), output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The original text of an output of :func:`rearrange`."""
    part = F.split(output, MARKER, -1)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(part[1], part[3], part[2]))
            .otherwise(F.concat(part[2], part[3], part[1])))


def rearrange_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of the rearranged and the restored text of every document."""
    rows = rearrange(spark.read.parquet(f"{data_dir}/documents.parquet"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       digest(F.col("output")).alias("output_sha256"),
                       digest(restore(F.col("output"), F.col("form"))).alias("restored_sha256"))
