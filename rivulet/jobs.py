"""Command-line jobs: read inputs, run an operator, write text outputs.

    python -m rivulet.jobs word-count --input names/ --output counts/
    python -m rivulet.jobs join --people people.txt --places places.txt \\
        --output joined/ --how left --strategy merge
    python -m rivulet.jobs rolling-report --input sales.txt --output report/
    python -m rivulet.jobs running-average --input sales.txt --output averages/
    python -m rivulet.jobs odd-even --input numbers.txt --output routed/
    python -m rivulet.jobs iterate --input seeds.parquet --output iterated/
    python -m rivulet.jobs validate-keyed --input keyed_lines.parquet --output checked/
    python -m rivulet.jobs chunk-sums --source landing/ --output sums/ --interval "1 second"
    python -m rivulet.jobs follow-prefix-counts --input landing/ --output counts/
    python -m rivulet.jobs follow-sessions --input landing/ --output sessions/
    python -m rivulet.jobs follow-count-triggers --input landing/ --output totals/

Text inputs are headerless lines; comma-separated records are parsed by
position with explicit types. A path ending in ``.parquet`` (or a folder of
Parquet files given with ``--format parquet``) is read as a table instead.
Every output is a folder of UTF-8 part files written in parallel. The
``follow-`` jobs take text files as they land until they are stopped; their
lines are under ``out/text`` in the output folder, where they also resume.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.parse import delimited_fields, plain_decimal, strict_int
from rivulet.operators import joins as J
from rivulet.operators import rolling as R
from rivulet.operators import routing as RT
from rivulet.operators import text as X
from rivulet.plans import text_jobs
from rivulet.sources import sinks as K
from rivulet.sources.tables import SCHEMAS
from rivulet.sources.text import read_lines, read_lines_ordered

SALE_FIELDS = [("date", 0, "string"), ("month", 1, "string"), ("category", 2, "string"),
               ("product", 3, "string"), ("profit", 4, "int")]


def _is_parquet(path: str, fmt: str | None) -> bool:
    return fmt == "parquet" or (fmt is None and path.rstrip("/").endswith(".parquet"))


def _records(spark: SparkSession, path: str, fields, fmt: str | None,
             ordered: bool = False) -> DataFrame:
    """Records from a Parquet table or from comma-separated text lines.

    Text records get ``seq``: their position in arrival order (file, then
    line), which the order-sensitive jobs follow.
    """
    if _is_parquet(path, fmt):
        order = "seq long, " if ordered else ""
        return spark.read.schema(order + ", ".join(f"{name} {kind}" for name, _, kind in fields)).parquet(path)
    lines = read_lines_ordered(spark, path) if ordered else read_lines(spark, path)
    parsed = lines.select(*([F.col("file"), F.col("line_no")] if ordered else []),
                          delimited_fields("line", fields).alias("r"))
    if not ordered:
        return parsed.select("r.*")
    # One long order key: file rank in the high bits, line number below.
    files = parsed.select("file").distinct().withColumn(
        "_f", F.dense_rank().over(Window.orderBy("file")))
    return (parsed.join(files, "file")
            .select((F.col("_f").cast("long") * F.lit(1 << 40) + F.col("line_no")).alias("seq"),
                    "r.*"))


def word_count(spark: SparkSession, args) -> None:
    lines = read_lines(spark, args.input)
    counts = X.word_count(lines)
    K.write_delimited(counts, args.output, ["word", "count"])


def prefix_line_count(spark: SparkSession, args) -> None:
    kept = X.prefix_lines(read_lines(spark, args.input), args.prefix)
    K.write_delimited(X.line_count(kept), args.output, ["line", "count"])


def join(spark: SparkSession, args) -> None:
    people = _records(spark, args.people, [("id", 0, "long"), ("name", 1, "string")], args.format)
    places = _records(spark, args.places, [("id", 0, "long"), ("location", 1, "string")],
                      args.format)
    fill = None if args.how == "inner" else "NULL"
    out = J.join(people.select("id", "name"), places.select("id", "location"), "id", args.how,
                 fill=fill, strategy=args.strategy)
    K.write_delimited(out, args.output, ["id", "name", "location"])


def _sales(spark: SparkSession, args) -> DataFrame:
    recs = _records(spark, args.input, SALE_FIELDS, args.format, ordered=True)
    return recs.filter(F.col("month").isNotNull() & F.col("profit").isNotNull()).select(
        "seq", "month", "category", "product", "profit")


def rolling_report(spark: SparkSession, args) -> None:
    from rivulet.plans.profit import report_aggs, report_lines
    r = R.running(_sales(spark, args), "month", "seq", report_aggs())
    r = r.persist()
    try:
        for name, lines in report_lines(r).items():
            K.write_lines(lines, f"{args.output}/{name}")
    finally:
        r.unpersist()


def running_average(spark: SparkSession, args) -> None:
    r = R.running_average(_sales(spark, args), "month", "seq", "profit", out="avg")
    K.write_tuple_text(r.withColumn("avg", plain_decimal("avg")), args.output, ["month", "avg"])


def odd_even(spark: SparkSession, args) -> None:
    if _is_parquet(args.input, args.format):
        raw = spark.read.schema(SCHEMAS["number_lines"]).parquet(args.input)
    else:
        raw = read_lines_ordered(spark, args.input).select(
            F.col("line_no").alias("seq"), F.col("line").alias("value"))
    p = raw.withColumn("n", strict_int("value")).persist()
    try:
        even = F.col("n") % 2 == 0
        outs = RT.side_outputs(p, {
            "main": (F.col("n").isNotNull(), [F.col("n").alias("line")]),
            "even": (F.col("n").isNotNull() & even, [F.col("n").cast("string").alias("line")]),
            "odd": (F.col("n").isNotNull() & ~even, [F.col("n").alias("line")]),
            "quarantine": (F.col("n").isNull(), [K.delimited_line(
                F.col("seq"), F.col("value"), sep=",").alias("line")]),
        })
        for name, df in outs.items():
            K.write_lines(df, f"{args.output}/{name}")
    finally:
        p.unpersist()


def iterate(spark: SparkSession, args) -> None:
    from rivulet.plans.seeds import iterate_seeds
    if _is_parquet(args.input, args.format):
        seeds = spark.read.schema(SCHEMAS["seeds"]).parquet(args.input)
    else:
        seeds = spark.range(args.start, args.end + 1).select(
            F.col("id").alias("seed_id"), F.col("id").alias("value"))
    out = iterate_seeds(seeds, args.max_rounds)
    K.write_tuple_text(out.filter("finished"), f"{args.output}/finished", ["value", "steps"])
    K.write_delimited(out.filter(~F.col("finished")), f"{args.output}/round_limit",
                      ["seed_id", "value", "steps"], sep=",")


def validate_keyed(spark: SparkSession, args) -> None:
    from rivulet.functions.parse import with_key_value
    raw = spark.read.schema(SCHEMAS["keyed_lines"]).parquet(args.input)
    checked = with_key_value(RT.drop_redeliveries(raw, "seq")).persist()
    try:
        checked.filter(F.col("key").isNotNull()).select("seq", "received_at", "key", "value") \
            .write.mode("overwrite").parquet(f"{args.output}/clean")
        checked.filter(F.col("key").isNull()).select("seq", "received_at", "line") \
            .write.mode("overwrite").parquet(f"{args.output}/quarantine")
        print(f"redeliveries removed: {raw.count() - checked.count()}")
    finally:
        checked.unpersist()


def chunk_sums(spark: SparkSession, args) -> None:
    """The checkpointed keyed job: sums of every ten values per key, to files.

    Runs until stopped, triggering every ``--interval``; restarting it with
    the same ``--output`` resumes from its checkpoint without losing or
    repeating output.
    """
    from rivulet.functions.parse import valid_key_values
    from rivulet.plans.streams import _chunk_sum_finish
    from rivulet.streaming.batches import BatchJob
    from rivulet.streaming.keyed import chunk_process
    stream = valid_key_values(
        spark.readStream.schema(SCHEMAS["keyed_lines"])
        .option("maxFilesPerTrigger", args.max_files).parquet(args.source)
        .dropDuplicates(["seq"]).select("seq", "line")).select("seq", "key", "value")
    job = BatchJob(spark, "chunk-sums", args.output)
    q = job.start(stream, chunk_process("key", "seq", "value", 10, _chunk_sum_finish),
                  {"processingTime": args.interval})
    q.awaitTermination()


def follow_prefix_counts(spark: SparkSession, args) -> None:
    text_jobs.prefix_counts(spark, args.input, args.output, args.interval, args.prefix)


def follow_sessions(spark: SparkSession, args) -> None:
    text_jobs.sessions(spark, args.input, args.output, args.interval, args.end)


def follow_count_triggers(spark: SparkSession, args) -> None:
    text_jobs.count_triggers(spark, args.input, args.output, args.interval)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m rivulet.jobs", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="job", required=True)

    def add(name, fn, *opts):
        s = sub.add_parser(name)
        s.set_defaults(run=fn)
        s.add_argument("--format", choices=["text", "parquet"], default=None)
        for o in opts:
            s.add_argument(*o[0], **o[1])
        return s

    io = [(("--input",), {"required": True}), (("--output",), {"required": True})]
    add("word-count", word_count, *io)
    add("prefix-line-count", prefix_line_count, *io, (("--prefix",), {"default": "N"}))
    add("join", join, (("--people",), {"required": True}), (("--places",), {"required": True}),
        (("--output",), {"required": True}),
        (("--how",), {"choices": ["inner", "left", "right", "full"], "default": "inner"}),
        (("--strategy",), {"choices": ["merge", "broadcast"], "default": None}))
    add("rolling-report", rolling_report, *io)
    add("running-average", running_average, *io)
    add("odd-even", odd_even, *io)
    add("iterate", iterate, (("--input",), {"default": ""}), (("--output",), {"required": True}),
        (("--start",), {"type": int, "default": 0}), (("--end",), {"type": int, "default": 5}),
        (("--max-rounds",), {"type": int, "default": 500}))
    add("validate-keyed", validate_keyed, *io)
    add("chunk-sums", chunk_sums, (("--source",), {"required": True}),
        (("--output",), {"required": True}), (("--interval",), {"default": "1 second"}),
        (("--max-files",), {"type": int, "default": 1}))
    follow = [*io, (("--interval",), {"default": "10 seconds"})]
    add("follow-prefix-counts", follow_prefix_counts, *follow, (("--prefix",), {"default": "N"}))
    add("follow-sessions", follow_sessions, *follow,
        (("--end",), {"action": "store_true", "help": "no more input comes: take what is there, write open sessions, stop"}))
    add("follow-count-triggers", follow_count_triggers, *follow)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    from rivulet.session import build_session
    spark = build_session()
    args.run(spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
