"""Stream forms of the jobs: each table read as a replayable stream.

Every function starts a streaming query over a table's files, runs it until
the input available now is processed (``availableNow``), and returns what
its sink committed, read back as a batch DataFrame. Each keeps its query
checkpoint and state in a fresh folder under the session's checkpoint
folder; with another trigger the same steps serve a continuously running
job.

Stateful steps carry per-key state between micro-batches in versioned tables
(``rivulet.streaming.batches``); aggregations Spark supports natively on
streams (grouped sums, distinct-count sketches, de-duplication) use Spark's
own state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.parse import plain_decimal, strip_cr, valid_key_values
from rivulet.functions.text import words
from rivulet.operators import chunks as C
from rivulet.operators import sessions as S
from rivulet.operators.rolling import Count, Max, running
from rivulet.plans import keyed as KL
from rivulet.plans import profit as P
from rivulet.plans import readings as RD
from rivulet.plans import seeds as SD
from rivulet.sources.sinks import tuple_line
from rivulet.sources.tables import SCHEMAS, read_table, replay_table, stream_table
from rivulet.streaming import timed
from rivulet.streaming.batches import (BatchJob, committed_versions, path_exists, read_batches,
                                       read_latest, write_batch)
from rivulet.streaming.keyed import chunk_process, once_process, running_process, with_arrival_id
from rivulet.streaming.leaders import leader_changes
from rivulet.streaming.sessions import INTERVAL, finished, session_process

# Part files roll per micro-batch and at this many lines.
MAX_LINES_PER_FILE = 100_000
# Micro-batches of a replay whose steps write every key's state each time.
STATE_BATCHES = 4

# --- Sale records -------------------------------------------------------------


def sale_stream(spark: SparkSession, data_dir: str, read=replay_table) -> DataFrame:
    """Sale records with month and profit, as a stream."""
    return (read(spark, data_dir, "profit_records")
            .filter(F.col("month").isNotNull() & F.col("profit").isNotNull())
            .select("seq", "month", "category", "product", "profit"))


def rolling_stream(spark: SparkSession, data_dir: str, name: str, texts=None,
                   folder: str | None = None) -> BatchJob:
    """Run the rolling job ``name`` over the sale records to the end of input.

    Given a ``folder``, the job resumes there and takes the files that have landed in ``data_dir`` since.
    """
    aggs, finish = P.ROLLING[name]
    job = BatchJob(spark, f"stream-{name}", folder)
    job.run_to_end(sale_stream(spark, data_dir, stream_table if folder else replay_table),
                   running_process(P.KEY, P.ORDER, aggs(), finish, texts=texts,
                                   max_records_per_file=MAX_LINES_PER_FILE))
    return job


def _rows(spark: SparkSession, data_dir: str, job: BatchJob, name: str) -> DataFrame:
    schema = P.rolling(P.sales(spark, data_dir), name).schema
    return read_batches(spark, job.output("rows"), schema)


def _rolling_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _rows(spark, data_dir, rolling_stream(spark, data_dir, name), name)


def stream_rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running profit sum per month, one row per arriving record."""
    return _rolling_rows(spark, data_dir, "rolling_sum")


def stream_rolling_min(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rolling_rows(spark, data_dir, "rolling_min")


def stream_rolling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rolling_rows(spark, data_dir, "rolling_max")


def stream_rolling_min_by(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rolling_rows(spark, data_dir, "rolling_min_by")


def stream_rolling_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rolling_rows(spark, data_dir, "rolling_max_by")


def stream_rolling_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rolling_rows(spark, data_dir, "rolling_reduce")


def stream_rolling_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rolling_rows(spark, data_dir, "rolling_fold")


def stream_running_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running average per month; also appended as ``(month,average)`` text lines."""
    def texts(r):
        avg = plain_decimal(F.col("_s").cast("double") / F.col("_n"))
        return {"average": r.select(tuple_line(F.col("month"), avg).alias("line"))}
    job = rolling_stream(spark, data_dir, "running_average", texts)
    return _rows(spark, data_dir, job, "running_average")


def totals_after(spark: SparkSession, history: DataFrame, live: DataFrame, folder: str | None = None) -> DataFrame:
    """Running profit totals of the stream ``live``, carried on from those of ``history``.

    History becomes the state before the first micro-batch and gives no rows.
    Started again in the same ``folder``, the job goes on from its own state.
    """
    job = BatchJob(spark, "totals-from-history", folder)
    aggs = P.ROLLING["rolling_fold"][0]()
    if job.state.latest("acc") is None:
        job.state.write("acc", -1, running(history, P.KEY, P.ORDER, aggs, with_state=True)[1])
    average = (F.col("profit_sum").cast("double") / F.col("n")).alias("avg_profit")
    job.run_to_end(live, running_process(P.KEY, P.ORDER, aggs,
                                         lambda r: r.select("seq", "month", "profit_sum", "n", average)))
    return read_batches(spark, job.output("rows"),
                        "seq bigint, month string, profit_sum bigint, n bigint, avg_profit double")


def stream_totals_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the later half of the sale records as a stream, the earlier half being stored history."""
    lo, hi = read_table(spark, data_dir, "profit_records").agg(F.min("seq"), F.max("seq")).first()
    half = ((lo or 0) + (hi or 0)) // 2
    return totals_after(spark, P.sales(spark, data_dir).where(F.col("seq") <= half),
                        sale_stream(spark, data_dir).where(F.col("seq") > half))


TOTALS_FROM_HISTORY_SQL = """
SELECT seq, month, profit_sum, n, profit_sum::DOUBLE / n AS avg_profit
FROM (SELECT seq, month, CAST(sum(profit::BIGINT) OVER w AS BIGINT) AS profit_sum, count(*) OVER w AS n
      FROM profit_records WHERE month IS NOT NULL AND profit IS NOT NULL
      WINDOW w AS (PARTITION BY month ORDER BY seq))
WHERE seq > (SELECT (min(seq) + max(seq)) // 2 FROM profit_records)
"""


def stream_rolling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rolling aggregates from one read of the stream, five text sinks."""
    job = rolling_stream(spark, data_dir, "rolling_report", P.report_lines)
    return _rows(spark, data_dir, job, "rolling_report")


def _count_trigger_lines(r: DataFrame) -> dict[str, DataFrame]:
    fired = r.filter(F.col("n") % P.TRIGGER_EVERY == 0)
    return {"fired": fired.select(tuple_line(
        F.col("month"), F.col("first.category"), F.col("first.product"),
        F.col("profit_sum"), F.col("n")).alias("line"))}


def stream_count_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fifth record of a month fires; rows also go to rolling text part files."""
    job = rolling_stream(spark, data_dir, "count_trigger", _count_trigger_lines)
    return _rows(spark, data_dir, job, "count_trigger")


def stream_file_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of every committed text part file of the count-trigger stream."""
    job = rolling_stream(spark, data_dir, "count_trigger", _count_trigger_lines)
    return committed_text(spark, job.output("text"), "fired")


def committed_text(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Lines of one text output in the committed batches of ``folder``; some batches have none."""
    paths = [f"{folder}/batch_id={v}/output={output}" for v in committed_versions(spark, folder)]
    paths = [path for path in paths if path_exists(spark, path)]
    if not paths:
        return spark.createDataFrame([], "line string")
    return spark.read.text(paths, lineSep="\n").withColumnRenamed("value", "line")


def stream_group_sum_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-month totals kept current by upserting the months each batch changes.

    Spark's streaming aggregation keeps the running totals in its state
    store and, in update mode, hands each micro-batch only the months it
    changed; those rows replace the target table's rows for the same months
    in a new table version per batch id, so a re-run batch writes the same
    version again instead of adding twice.
    """
    job = BatchJob(spark, "stream-group-sum-upsert")
    totals = (sale_stream(spark, data_dir).groupBy("month")
              .agg(F.sum(F.col("profit").cast("long")).alias("profit"),
                   F.count("*").alias("n")))
    job.run_to_end(totals, upsert_process("target", ["month"]), output_mode="update")
    return read_latest(spark, f"{job.state.folder}/target",
                       "month string, profit bigint, n bigint")


def upsert_process(table: str, keys: list[str]):
    """A micro-batch step merging changed rows into a versioned target table."""
    def process(changed: DataFrame, batch_id: int, job: BatchJob) -> None:
        old = job.state.read(table, batch_id)
        if old is None:
            new = changed
        else:
            # Grouped, not joined: a join would send a hash table to the driver and all tasks in each micro-batch.
            both = old.withColumn("_new", F.lit(0)).unionByName(changed.withColumn("_new", F.lit(1)))
            new = (both.groupBy(*keys).agg(F.max_by(F.struct(*changed.columns), "_new").alias("_row"))
                   .select("_row.*"))
        job.state.write(table, batch_id, new)
    return process


# --- Name lines ---------------------------------------------------------------


def _clean_name_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, data_dir, "name_lines").select(
        "file", "line_no", strip_cr("line").alias("line"))


def _running_count_stream(spark: SparkSession, stream: DataFrame, key: str, name: str,
                          prepare) -> DataFrame:
    job = BatchJob(spark, name)
    job.run_to_end(stream, running_process(
        key, "_arrival", [Count("running_count")],
        lambda r: r.select(key, "running_count"), prepare=prepare))
    return read_batches(spark, job.output("rows"), f"{key} string, running_count bigint")


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word occurrence emits the word and its running total so far."""
    def prepare(batch):
        return with_arrival_id(batch.select(F.explode(words("line")).alias("word")))
    return _running_count_stream(spark, _clean_name_stream(spark, data_dir), "word",
                                 "stream-word-count", prepare)


def stream_prefix_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arriving line starting with N emits its text and running count."""
    def prepare(batch):
        return with_arrival_id(batch.filter(F.col("line").startswith("N")).select("line"))
    return _running_count_stream(spark, _clean_name_stream(spark, data_dir), "line",
                                 "stream-prefix-count", prepare)


# --- Keyed lines --------------------------------------------------------------


def keyed_stream(spark: SparkSession, data_dir: str, read=replay_table) -> DataFrame:
    """Deliveries of the keyed line stream, redelivered copies among them."""
    return read(spark, data_dir, "keyed_lines")


def valid_keyed_stream(spark: SparkSession, data_dir: str, read=replay_table) -> DataFrame:
    """Parsed deliveries, redeliveries removed.

    ``dropDuplicates`` on a stream keeps every passed ``seq`` in the state
    store, so a copy is dropped however late it arrives.
    """
    return valid_key_values(keyed_stream(spark, data_dir, read).dropDuplicates(["seq"])
                            .select("seq", "received_at", "line")).drop("line")


def stream_dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery once. Passed ``seq`` values are kept in files, so memory does not grow with the stream."""
    job = BatchJob(spark, "stream-dedup-lines")
    job.run_to_end(keyed_stream(spark, data_dir), once_process("seq", "lines"), persist=False)
    return read_batches(spark, job.output("lines"), SCHEMAS["keyed_lines"])


def _chunk_stream(spark: SparkSession, data_dir: str, name: str, finish,
                  folder: str | None = None) -> BatchJob:
    job = BatchJob(spark, name, folder)
    def parse(lines: DataFrame) -> DataFrame:
        return valid_key_values(lines).select("seq", "key", "value")

    lines = (stream_table(spark, data_dir, "keyed_lines") if folder
             else replay_table(spark, data_dir, "keyed_lines", STATE_BATCHES))
    job.run_to_end(lines.select("seq", "line"),
                   chunk_process("key", "seq", "value", KL.CHUNK, finish, prepare=parse), persist=False)
    return job


def _chunk_sum_finish(done):
    return C.complete_chunks(done, "key", C.sum_aggs("value"), KL.CHUNK)


def _chunk_list_finish(done):
    return C.list_finish(C.complete_chunks(done, "key", C.list_aggs("seq", "value"), KL.CHUNK),
                         "key", "value")


def _chunk_reduce_finish(done):
    return C.complete_chunks(done, "key", C.reduce_aggs("value"), KL.CHUNK)


CHUNK_SUM_SCHEMA = "key bigint, chunk bigint, sum bigint"


def stream_chunk_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, every tenth value emits the sum of the last ten; then reset."""
    job = _chunk_stream(spark, data_dir, "stream-chunk-sum", _chunk_sum_finish)
    return read_batches(spark, job.output("chunks"), CHUNK_SUM_SCHEMA)


def stream_chunk_list(spark: SparkSession, data_dir: str) -> DataFrame:
    job = _chunk_stream(spark, data_dir, "stream-chunk-list", _chunk_list_finish)
    return read_batches(spark, job.output("chunks"),
                        "key bigint, chunk bigint, values array<bigint>, text string, sum bigint")


def stream_chunk_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    job = _chunk_stream(spark, data_dir, "stream-chunk-reduce", _chunk_reduce_finish)
    return read_batches(spark, job.output("chunks"),
                        "key bigint, chunk bigint, reduced bigint, n bigint")


def chunk_sum_job(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """The checkpointed chunk-sum job: (re)start it in ``folder`` and run it.

    Starting again in the same folder resumes from the query checkpoint and
    the last committed state version; committed batches are never redone.
    Returns everything committed so far.
    """
    job = _chunk_stream(spark, data_dir, "stream-resume", _chunk_sum_finish, folder)
    return read_batches(spark, job.output("chunks"), CHUNK_SUM_SCHEMA)


def utc_day(ts: str):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000))
                                 .cast("int"))


def stream_approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receive day, a HyperLogLog++ estimate of distinct keys (1% rsd).

    The per-day sketches live in Spark's state store; each micro-batch
    upserts the days it changed into the target table. Redelivered copies
    cannot change a distinct count, so they stay in.
    """
    job = BatchJob(spark, "stream-approx-distinct-keys")
    lines = replay_table(spark, data_dir, "keyed_lines")
    per_day = (valid_key_values(lines.select("received_at", "line"))
               .groupBy(utc_day("received_at").alias("day"))
               .agg(F.approx_count_distinct("key", 0.01).cast("double").alias("distinct_keys")))
    job.run_to_end(per_day, upsert_process("target", ["day"]), output_mode="update")
    return read_latest(spark, f"{job.state.folder}/target", "day date, distinct_keys double")


def timed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's values in tens, or fewer once the key has been silent for an hour."""
    return timed.timed_batches(spark, valid_keyed_stream(spark, data_dir))


def stream_keyed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-value keyed state function on the keyed line stream.

    The same function object as the batch job runs inside
    ``applyInPandasWithState``; Spark's state store keeps each key's count,
    buffered values and running sum across micro-batches and restarts.
    """
    from rivulet.functions.udf import keyed_state_stream
    from rivulet.plans.udfs import TenValueChunks
    job = BatchJob(spark, "stream-keyed-state")
    out = job.output("chunks")
    fn = TenValueChunks()
    (keyed_state_stream(valid_keyed_stream(spark, data_dir).select("seq", "key", "value"),
                        "key", "seq", fn)
     .writeStream.format("parquet").option("path", out)
     .option("checkpointLocation", job.checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(fn.output_schema).parquet(out)


def month_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of the product that has earned the most in its month."""
    sales = sale_stream(spark, data_dir).where("product is not null").select(
        "seq", F.col("month").alias("key"), F.col("product").alias("item"), F.col("profit").cast("long").alias("value"))
    return leader_changes(spark, sales).withColumnRenamed("key", "month")


# --- Readings -----------------------------------------------------------------


def reading_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, data_dir, "readings").filter(F.col("value").isNotNull())


def _max_state(job: BatchJob, batch_id: int):
    return job.state.read("max", batch_id)


def stream_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row, the watermark after it: greatest time so far minus 3.5 s."""
    def process(batch, batch_id, job):
        rows, state = running(batch.select("seq", "ts_ms"), None, "seq", [Max("_m", "ts_ms")],
                              initial=_max_state(job, batch_id), with_state=True)
        write_batch(rows.select("seq", "ts_ms", (F.col("_m") - RD.DELAY_MS)
                                .alias("watermark_ms")), job.output("rows"), batch_id)
        job.state.write("max", batch_id, state)

    job = BatchJob(spark, "stream-watermark")
    job.run_to_end(reading_stream(spark, data_dir), process)
    return read_batches(spark, job.output("rows"), "seq bigint, ts_ms bigint, watermark_ms bigint")


def _late_marked(batch: DataFrame, batch_id: int, job: BatchJob):
    rows, state = running(batch.select("seq", "ts_ms", "value"), None, "seq",
                          [Max("_m", "ts_ms")], initial=_max_state(job, batch_id),
                          with_state=True)
    wm = F.col("_m") - RD.DELAY_MS
    marked = rows.withColumn("late", F.col("ts_ms") <= wm).withColumn("watermark_ms", wm)
    return marked, state


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the 3.5 s watermark rejects, routed to a side table."""
    def process(batch, batch_id, job):
        marked, state = _late_marked(batch, batch_id, job)
        late = marked.filter("late").select(
            "seq", "ts_ms", "value", "watermark_ms",
            (F.col("watermark_ms") - F.col("ts_ms")).alias("behind_ms"))
        write_batch(late, job.output("late"), batch_id)
        job.state.write("max", batch_id, state)

    job = BatchJob(spark, "stream-late-data")
    job.run_to_end(reading_stream(spark, data_dir), process)
    return read_batches(spark, job.output("late"),
                        "seq bigint, ts_ms bigint, value int, watermark_ms bigint, "
                        "behind_ms bigint")


def stream_session_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unkeyed 10 s sessions behind a 3.5 s watermark; open ones are given out at the end of input."""
    job = BatchJob(spark, "stream-session-sum")
    job.run_to_end(reading_stream(spark, data_dir), session_process())
    return finished(job, "sessions", INTERVAL).select(
        S.event_time("lo").alias("session_start"), S.event_time(F.col("hi") + RD.GAP_MS).alias("session_end"), "total", "n")


# --- Seeds --------------------------------------------------------------------


def stream_iterate_until(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each micro-batch's seeds iterated to completion, results written once."""
    def process(batch, batch_id, job):
        write_batch(SD.iterate_seeds(batch), job.output("results"), batch_id)

    job = BatchJob(spark, "stream-iterate-until")
    job.run_to_end(replay_table(spark, data_dir, "seeds"), process)
    return read_batches(spark, job.output("results"),
                        "seed_id bigint, value bigint, steps int, finished boolean")


# --- Text files landing in a folder -------------------------------------------

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def stream_lines_to_end(spark: SparkSession, folder: str, job_folder: str,
                        partition_schema: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Pick up the files now in ``folder`` and return every line committed so far.

    The stream carries only the paths of newly landed files (the
    ``binaryFile`` source does not read contents that are not selected);
    each micro-batch reads its files with the split-aware batch reader, so
    a large file is numbered by many tasks, and writes the lines under its
    batch id. The query checkpoint records which files were taken, so
    starting again in ``job_folder`` adds only new files' lines.

    Spark lists many folders in one task each unless told otherwise. With a
    folder for each file that takes longer than reading them, so each task
    lists many folders here.
    """
    from rivulet.sources.text import read_lines_ordered
    job = BatchJob(spark, "stream-lines", job_folder)
    extra = [] if not partition_schema else [
        f.strip().split()[0] for f in partition_schema.split(",")]

    def process(batch: DataFrame, batch_id: int, job: BatchJob) -> None:
        # The new files of this micro-batch: a bounded list of names.
        paths = [r.path for r in batch.select("path").collect()]
        if paths:
            lines = read_lines_ordered(spark, paths, base_path=folder)
            write_batch(lines.select("file", "line_no", "line", *extra),
                        job.output("lines"), batch_id)

    reader = (spark.readStream.format("binaryFile")
              .schema("path string, modificationTime timestamp, length long, content binary")
              .option("recursiveFileLookup", "true"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        job.run_to_end(reader.load(folder).select("path"), process, persist=False)
    finally:
        spark.conf.set(LISTING_TASKS, before)
    schema = "file string, line_no bigint, line string" + (
        f", {partition_schema}" if partition_schema else "")
    return read_batches(spark, job.output("lines"), schema)
