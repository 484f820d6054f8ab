"""Quality rules by distribution: does a text use characters and common words as its language does?

Each document gives two histograms: of character classes, and of the most
common words of the corpus. Those of a language's documents together are its
reference. Junk, tables and lists of keywords lie far from every reference by
Jensen-Shannon distance. A few words have no distribution to speak of, so short
texts are not judged that way.

All of it is column expressions: texts are cut and counted within their row,
and only their histograms are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
MIN_WORDS = 50  # fewer words fail, and have no histogram worth comparing
MAX_REPEATED = 50  # percent of words that may lie in windows of three found twice
MAX_DISTANCE = {"characters": 0.25, "words": 0.45}  # Jensen-Shannon distance, 0 to 1, from the nearest reference
WITHOUT_COMMON = 0.95  # times the distance of a text without common words: what lies farther fails as a list of keywords
MIN_COMMON = 0.1  # share of common words in a reference from which on their absence tells anything
COMMON = 12  # common words of each language
# Classes of characters, by what is removed to count them; the last class is everything else.
CLASSES = (SPACE, SYMBOLS, r"[\p{Lu}]+", r"[\p{N}]+", r"[.,;:!?'\"()-]+")


def words_of(text: Column) -> Column:
    """The words of a text in order."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE)).otherwise(F.array().cast("array<string>"))


def windows_of(words: Column) -> Column:
    """Hash and place of every window of three words, sorted, so that equal ones are neighbours."""
    return F.sort_array(F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))))


def repeated_words(windows: Column) -> Column:
    """Number of words that lie in windows found twice or more."""
    same = lambda x, i: F.coalesce(x["hash"] == F.get(windows, i)["hash"], F.lit(False))
    twice = F.filter(windows, lambda x, i: same(x, i - 1) | same(x, i + 1))
    return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))


def common_words(docs: DataFrame) -> list[str]:
    """The most common words of each language, counted over all documents."""
    counts = docs.select("lang", F.explode(words_of(F.col("text"))).alias("word")).groupBy("lang", "word").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    rows = counts.withColumn("rank", rank).where(F.col("rank") <= COMMON).select("word").distinct().collect()
    return sorted(r.word for r in rows)


def measure(docs: DataFrame, common: list[str]) -> DataFrame:
    """``doc_id``, ``lang``, the counts that the base rules use, and both histograms of every document.

    ``characters`` counts each class, ``words`` first all other words and then
    each common one.
    """
    vocabulary = F.array(*map(F.lit, common)).cast("array<string>")
    docs = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select("*", words_of(F.col("text")).alias("cut"))
    removed = lambda pattern: F.length("text") - F.length(F.regexp_replace("text", pattern, ""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\x0c\r"))) > 0)
    docs = docs.select(
        "doc_id", "lang", F.size("cut").alias("n_words"), F.length("text").alias("length"),
        F.array(*map(removed, CLASSES)).alias("classes"), lines.alias("lines"), windows_of(F.col("cut")).alias("windows"),
        F.sort_array(F.transform("cut", lambda w: F.array_position(vocabulary, w).cast("int"))).alias("codes"))
    # In sorted codes, the first place of a code and that of the next one give its number.
    docs = docs.select("*", F.array_distinct("codes").alias("found"))
    docs = docs.select("*", F.concat(F.transform("found", lambda c: F.array_position("codes", c).cast("int")),
                                     F.array(F.col("n_words") + 1)).alias("starts"))
    count = lambda at: F.when(at > 0, F.get("starts", at) - F.get("starts", at - 1)).otherwise(0)
    histogram = F.transform(F.sequence(F.lit(0), F.lit(len(common))),
                            lambda c: count(F.array_position("found", c).cast("int")))
    rest = F.col("length") - F.aggregate("classes", F.lit(0), lambda a, b: a + b)
    return docs.select(
        "doc_id", "lang", F.col("n_words").cast("long").alias("n_words"),
        (F.col("length") - F.get("classes", F.lit(0))).cast("long").alias("word_chars"),
        F.get("classes", F.lit(1)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
        F.concat("classes", F.array(rest)).alias("characters"), histogram.alias("words"))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms: 0 if alike, 1 if they share nothing."""
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda x, y: x + y)
    share = lambda a: F.transform(a, lambda x: x / F.greatest(total(a), F.lit(1e-9)))
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    parts = F.zip_with(share(p), share(q), lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(total(parts) / 2, F.lit(0.0)))


def most_word_distance(reference: Column, n: int) -> Column:
    """How far a text's ``n`` word counts may lie from its language's reference.

    This is less than the distance of a text that has none of the common words.
    """
    without = F.array(F.lit(1.0), *[F.lit(0.0)] * (n - 1))
    common = 1 - F.get(reference, F.lit(0)) / F.aggregate(reference, F.lit(0.0), lambda a, b: a + b)
    most = F.lit(MAX_DISTANCE["words"])
    return F.when(common >= MIN_COMMON, F.least(most, WITHOUT_COMMON * distance(without, reference))).otherwise(most)


def judge(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Measures and verdict of every document.

    Returns ``doc_id``, the measures of :func:`measure`, ``base_failed``, the
    distances ``characters`` and ``words`` from the reference of the document's
    language (documents without one have a reference of their own), and
    ``kept``. Null and empty texts have no words and fail.
    """
    checkpoint_root(docs.sparkSession)
    measured = measure(docs, common_words(docs)).withColumn("key", F.struct("lang")).checkpoint()
    sizes = {c: len(measured.select(c).first()[0]) if not measured.isEmpty() else 0 for c in MAX_DISTANCE}
    references = measured.where(F.col("n_words") >= min_words).groupBy("key").agg(
        *(F.array(*(F.sum(F.get(c, F.lit(i))) for i in range(n))).cast("array<double>").alias(f"{c}_reference")
          for c, n in sizes.items()))
    references = references.withColumn("most", most_word_distance(F.col("words_reference"), sizes["words"]))
    compared = measured.join(F.broadcast(references), "key", "left")
    far = [distance(F.col(c), F.col(f"{c}_reference")).alias(c) for c in MAX_DISTANCE]
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    judged = compared.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                             failed.alias("base_failed"), *far, "most")
    fine = [F.coalesce(F.col(c) <= most, F.lit(True)) for c, most in
            (("characters", MAX_DISTANCE["characters"]), ("words", F.col("most")))]
    return judged.select("*", (~F.col("base_failed") & fine[0] & fine[1]).alias("kept")).drop("most")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
