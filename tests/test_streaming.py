"""Streams equal batches whatever the micro-batch boundaries, also across restarts."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from conftest import rows
from rivulet.operators import chunks as C
from rivulet.plans import keyed as KL
from rivulet.plans import profit as P
from rivulet.plans import streams as ST
from rivulet.sources import tables
from rivulet.streaming import keyed
from rivulet.streaming.batches import BatchJob, BatchState, committed_versions, read_batches
from rivulet.streaming.keyed import chunk_process, running_process

SALES = "seq long, month string, category string, product string, profit int"


def sales_rows(n):
    months = ["June", "July", "june", "June "]
    return [(i, months[(i * 7) % 4] if i % 11 else None, f"c{i % 3}", f"p{i % 5}",
             (i * 37) % 23 - 5) for i in range(n)]


def land(spark, folder, data, schema, parts):
    size = (len(data) + parts - 1) // parts
    for k in range(parts):
        spark.createDataFrame(data[k * size:(k + 1) * size], schema).coalesce(1) \
            .write.mode("append").parquet(folder)


@pytest.mark.parametrize("name", ["rolling_report", "rolling_min_by"])
def test_rolling_stream_equals_batch(spark, scratch, name):
    data = sales_rows(120)
    land(spark, f"{scratch}/src", data, SALES, 4)
    aggs, finish = P.ROLLING[name]
    stream = (spark.readStream.schema(SALES).option("maxFilesPerTrigger", 1)
              .parquet(f"{scratch}/src").filter("month is not null and profit is not null"))
    job = BatchJob(spark, "t", f"{scratch}/job")
    job.run_to_end(stream, running_process(P.KEY, P.ORDER, aggs(), finish))
    batch = P.rolling(spark.createDataFrame(data, SALES)
                      .filter("month is not null and profit is not null"), name)
    got = read_batches(spark, job.output("rows"), batch.schema)
    assert rows(got) == rows(batch)
    assert len(job.state.read("acc", 1 << 40).collect()) == 4


def test_chunk_stream_survives_restarts(spark, scratch):
    data = [(i, i % 3, i) for i in range(95)]
    schema = "seq long, key long, value long"
    finish = ST._chunk_sum_finish
    job_folder = f"{scratch}/job"
    for k in range(5):
        land(spark, f"{scratch}/src", data[k * 19:(k + 1) * 19], schema, 1)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
            .parquet(f"{scratch}/src")
        BatchJob(spark, "t", job_folder).run_to_end(
            stream, chunk_process("key", "seq", "value", 10, finish))
    # a start with nothing new adds nothing
    stream = spark.readStream.schema(schema).parquet(f"{scratch}/src")
    job = BatchJob(spark, "t", job_folder)
    job.run_to_end(stream, chunk_process("key", "seq", "value", 10, finish))
    got = read_batches(spark, job.output("chunks"), ST.CHUNK_SUM_SCHEMA)
    expect = C.chunk_sum(spark.createDataFrame(data, schema), "key", "seq", "value")
    assert rows(got) == rows(expect) and len(rows(got)) == 9


def test_chunk_step_works_out_its_ranges_once(spark, scratch, monkeypatch):
    job, inputs = BatchJob(spark, "t", f"{scratch}/job"), []
    step = chunk_process("key", "seq", "value", 10, ST._chunk_sum_finish)
    write = job.state.write
    monkeypatch.setattr(job.state, "write", lambda name, batch_id, df: (
        inputs.append(df._jdf.queryExecution().optimizedPlan().collectLeaves().size()), write(name, batch_id, df)))
    data = [(i, i % 3 or None, i) for i in range(95)]
    for k in range(2):
        step(spark.createDataFrame(data[k * 50:k * 50 + 50], "seq long, key long, value long"), k, job)
    assert inputs == [2, 1, 2, 1]  # open chunks: the rows and their ranges; counts: the ranges
    expect = C.chunk_sum(spark.createDataFrame(data, "seq long, key long, value long"), "key", "seq", "value")
    assert rows(read_batches(spark, job.output("chunks"), ST.CHUNK_SUM_SCHEMA)) == rows(expect)


def test_number_of_chunk_batches_does_not_grow_with_the_table(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_FILE", 20)
    monkeypatch.setattr(tables, "FILES_PER_BATCH", 1)
    # Made up: every seventh line comes three times, one copy much later, and one line in eleven is no pair.
    lines = [(i, None, f"{i % 3},{i}" if i % 11 else "x") for i in range(300)]
    lines += [line for line in lines[::7] for _ in range(2)]
    (spark.createDataFrame(lines, tables.SCHEMAS["keyed_lines"]).withColumn("received_at", F.timestamp_seconds("seq"))
     .write.parquet(f"{scratch}/keyed_lines.parquet"))
    job = ST._chunk_stream(spark, scratch, "t", ST._chunk_list_finish)
    assert len(committed_versions(spark, job.output("chunks"))) <= ST.STATE_BATCHES
    expect = KL.chunk_list(spark, scratch)
    assert rows(read_batches(spark, job.output("chunks"), expect.schema)) == rows(expect) and expect.count() == 27


def test_rerun_batch_overwrites_its_output(spark, scratch):
    from rivulet.streaming.batches import write_batch
    df = spark.range(3)
    write_batch(df, f"{scratch}/out", 0)
    write_batch(df, f"{scratch}/out", 0)
    assert read_batches(spark, f"{scratch}/out", "id long").count() == 3


def test_landing_lines_numbered_across_restarts_and_splits(spark, scratch):
    import os
    land = f"{scratch}/land"
    os.makedirs(land)
    big = [f"n{i}" + ("\r" if i % 4 == 0 else "") for i in range(1, 3001)]
    with open(f"{land}/a.txt", "w", newline="") as fh:
        fh.write("\n".join(big) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        ST.stream_lines_to_end(spark, land, f"{scratch}/job")
        with open(f"{land}/b.txt", "w", newline="") as fh:
            fh.write("x\n\ny\n")
        got = ST.stream_lines_to_end(spark, land, f"{scratch}/job")
        again = ST.stream_lines_to_end(spark, land, f"{scratch}/job")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    lines = {(os.path.basename(r.file), r.line_no): r.line for r in got.collect()}
    assert len(lines) == 3003 and got.count() == 3003 and again.count() == 3003
    assert lines[("a.txt", 4)] == "n4" and lines[("a.txt", 3000)] == "n3000"
    assert lines[("b.txt", 2)] == "" and lines[("b.txt", 3)] == "y"


def test_listing_tasks_do_not_grow_with_the_folders(spark, scratch):
    import os
    folders = 60
    for i in range(folders):
        os.makedirs(f"{scratch}/land/source=s{i}")
        with open(f"{scratch}/land/source=s{i}/a.txt", "w") as fh:
            fh.write(f"x{i}\ny\n")
    before = spark.conf.get(ST.LISTING_TASKS)
    spark.sparkContext.setJobGroup("listing", "listing")
    got = ST.stream_lines_to_end(spark, f"{scratch}/land", f"{scratch}/job", "source string")
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages and max(s.numTasks for s in stages if s) < folders
    assert got.count() == 2 * folders and spark.conf.get(ST.LISTING_TASKS) == before


def test_old_state_versions_of_this_run_are_pruned(spark, scratch):
    st = BatchState(spark, f"{scratch}/state")
    for b in range(5):
        st.write("acc", b, spark.range(b + 1))
    assert committed_versions(spark, f"{scratch}/state/acc") == [3, 4]
    assert st.read("acc", 4).count() == 4 and st.read("acc", 9).count() == 5
    # a later run keeps what the earlier run left
    st2 = BatchState(spark, f"{scratch}/state")
    st2.write("acc", 5, spark.range(6))
    assert committed_versions(spark, f"{scratch}/state/acc") == [3, 4, 5]


def test_report_outputs_once_across_a_restart(spark, scratch):
    data = sales_rows(60)
    aggs, finish = P.ROLLING["rolling_report"]
    for part in range(2):
        land(spark, f"{scratch}/src", data[part * 30:(part + 1) * 30], SALES, 1)
        stream = (spark.readStream.schema(SALES).parquet(f"{scratch}/src")
                  .filter("month is not null and profit is not null"))
        BatchJob(spark, "t", f"{scratch}/job").run_to_end(
            stream, running_process(P.KEY, P.ORDER, aggs(), finish, texts=P.report_lines))
    job = BatchJob(spark, "t", f"{scratch}/job")
    used = [r for r in data if r[1] is not None and r[4] is not None]
    for name in ["sum", "min", "min_by", "max", "max_by"]:
        got = ST.committed_text(spark, job.output("text"), name).count()
        assert got == len(used)
    batch = P.rolling(spark.createDataFrame(data, SALES)
                      .filter("month is not null and profit is not null"), "rolling_report")
    assert rows(read_batches(spark, job.output("rows"), batch.schema)) == rows(batch)


def test_failure_between_output_and_state_neither_loses_nor_repeats(spark, scratch, monkeypatch):
    data = sales_rows(90)
    land(spark, f"{scratch}/src", data, SALES, 3)
    aggs, finish = P.ROLLING["rolling_sum"]
    step = running_process(P.KEY, P.ORDER, aggs(), finish)

    def run():
        stream = (spark.readStream.schema(SALES).option("maxFilesPerTrigger", 1)
                  .parquet(f"{scratch}/src").filter("month is not null and profit is not null"))
        job = BatchJob(spark, "t", f"{scratch}/job")
        job.run_to_end(stream, step)
        return job

    write = BatchState.write

    def failing(state, name, batch_id, df):
        if batch_id == 1:
            raise OSError("made up for the test")
        write(state, name, batch_id, df)

    monkeypatch.setattr(BatchState, "write", failing)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.undo()
    assert committed_versions(spark, f"{scratch}/job/out/rows") == [0, 1]
    assert committed_versions(spark, f"{scratch}/job/state/acc") == [0]
    batch = P.rolling(spark.createDataFrame(data, SALES).filter("month is not null and profit is not null"), "rolling_sum")
    assert rows(read_batches(spark, run().output("rows"), batch.schema)) == rows(batch)


def test_chunks_count_a_copy_once_without_a_store_of_every_row(spark, scratch):
    lines = [(i, f"{i % 2},{i}") for i in range(60)]
    parts = [lines[:25], lines[25:45] + lines[3:6], lines[45:] + lines[:1] + lines[44:]]  # made-up redeliveries, near and far
    for part in parts:
        land(spark, f"{scratch}/keyed_lines.parquet", part, "seq long, line string", 1)
        got = ST.chunk_sum_job(spark, scratch, f"{scratch}/job")
    assert rows(got) == [(k, c, sum(range(k + 20 * c, k + 20 * c + 20, 2))) for k in range(2) for c in range(3)]
    assert not os.path.exists(f"{scratch}/job/checkpoint/state")


def test_values_of_a_micro_batch_are_not_read_back(spark, scratch, monkeypatch):
    job, write = BatchJob(spark, "t", f"{scratch}/job"), keyed.write_batch
    monkeypatch.setattr(keyed, "write_batch", lambda df, folder, n: write(df, f"{scratch}/elsewhere" if n else folder, n))
    def passed(n, values):
        found = keyed.passed_before(spark.createDataFrame([(v,) for v in values], "seq long"), n, job, "seq")
        return None if found is None else rows(found)
    assert passed(0, [1, 5, None, 9]) is None
    assert passed(1, [4, 6]) == [(5,), (None,)]
    assert passed(2, []) == [(None,)]


def test_deliveries_pass_once_without_a_store_of_every_row(spark, scratch, monkeypatch):
    lines = [(n, f"line {n}" if n else None) for n in (None, *range(30))]
    # Made-up copies in the same file, in the next one and much later, also of the delivery without a number.
    parts = [lines[:12] + lines[:3], lines[10:20], [], lines[20:] + lines[:1] + lines[4:5] * 50]
    def read(*_):
        return (spark.readStream.schema("seq long, line string").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/src")
                .withColumn("received_at", F.timestamp_seconds("seq")).select("seq", "received_at", "line"))
    monkeypatch.setattr(ST, "keyed_stream", read)
    monkeypatch.setattr(ST, "BatchJob", lambda spark, name: BatchJob(spark, name, f"{scratch}/job"))
    for part in parts:  # stopped and started again after each
        land(spark, f"{scratch}/src", part, "seq long, line string", 1)
        got = ST.stream_dedup_lines(spark, scratch)
    assert rows(got.select("seq", "line")) == rows(spark.createDataFrame(lines, "seq long, line string"))
    assert rows(ST.stream_dedup_lines(spark, scratch)) == rows(got)
    assert not os.path.exists(f"{scratch}/job/checkpoint/state")


def test_upsert_replaces_changed_rows_without_a_join(spark, scratch, monkeypatch):
    job, step, plans = BatchJob(spark, "t", f"{scratch}/job"), ST.upsert_process("totals", ["day"]), []
    write = job.state.write
    monkeypatch.setattr(job.state, "write", lambda name, batch_id, df: (
        plans.append(df._jdf.queryExecution().toString()), write(name, batch_id, df)))
    step(spark.createDataFrame([(1, 5.0), (2, 6.0)], "day int, n double"), 0, job)
    step(spark.createDataFrame([(2, 7.0), (3, None)], "day int, n double"), 1, job)
    assert rows(job.state.latest("totals")) == [(1, 5.0), (2, 7.0), (3, None)]
    assert not any("Join" in plan for plan in plans)
