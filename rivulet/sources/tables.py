"""Readers for the keyed record tables, with explicit schemas.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reading
with a declared schema means nothing is inferred and a column a job does
not select is never read (Parquet column pruning); filters on the result
are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rivulet.session import work_dir

# Column layout of each input table.
SCHEMAS: dict[str, T.StructType] = {
    "name_lines": T.StructType([
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "people": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "places": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("location", T.StringType()),
    ]),
    "profit_records": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("profit", T.IntegerType()),
    ]),
    "number_lines": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.StringType()),
    ]),
    "keyed_lines": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]),
    "readings": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("value", T.IntegerType()),
    ]),
    "sensor_readings": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("value", T.IntegerType()),
    ]),
    "seeds": T.StructType([
        T.StructField("seed_id", T.LongType()),
        T.StructField("value", T.LongType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


# What a stored table is ordered by when it is replayed; the others have `seq`, their arrival position.
ARRIVAL_ORDER = {"name_lines": ("file", "line_no"), "seeds": ("seed_id",)}
ROWS_PER_FILE = 1 << 20
FILES_PER_BATCH = 8


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Replayable stream over one table's Parquet files.

    The file source logs which files each micro-batch took, so a restarted
    query neither skips nor repeats input. A single-file table is streamed
    from its folder with a glob filter, since a stream cannot point at a
    lone file. ``max_files_per_trigger`` bounds each micro-batch; use it
    where files land in arrival order (each micro-batch's steps persist the
    batch while they work on it, so bounded batches bound that cost).
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        parent, _, base = path.rpartition("/")
        return reader.option("pathGlobFilter", base).parquet(parent)
    return reader.parquet(path)


def replay_table(spark: SparkSession, data_dir: str, name: str, max_batches: int | None = None) -> DataFrame:
    """A stored table as a stream of bounded micro-batches, in arrival order.

    A table that fits one micro-batch is streamed from where it lies. The files
    of a larger one need not follow its order, so it is copied once, dealt by
    range of the order into new files. The file source takes the oldest files
    first; the copies get rising times, and each micro-batch then holds the
    next ``FILES_PER_BATCH`` of them. A store that does not keep such times
    (most object stores) would mix the ranges up: that is an error, and the
    table must be landed part by part and read with ``stream_table``.

    Steps that write the state of all keys in each micro-batch can ask for at
    most ``max_batches``, which then hold more files each, so that this work
    grows no faster than the table.
    """
    rows = read_table(spark, data_dir, name)
    files = -(-rows.count() // ROWS_PER_FILE)
    if files <= FILES_PER_BATCH:
        return stream_table(spark, data_dir, name)
    folder = work_dir(spark, f"replay-{name}")
    path = table_path(folder, name)
    rows.repartitionByRange(files, *ARRIVAL_ORDER.get(name, ("seq",))).write.parquet(path)
    date_by_name(spark, path)
    return stream_table(spark, folder, name, max(FILES_PER_BATCH, -(-files // max_batches) if max_batches else 0))


def date_by_name(spark: SparkSession, folder: str) -> None:
    """Give the files of ``folder`` modification times that rise with their names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = sorted((f.getPath() for f in fs.listStatus(hpath) if f.getPath().getName().startswith("part-")),
                   key=lambda path: path.getName())
    first = max(fs.getFileStatus(f).getModificationTime() for f in files)
    for i, file in enumerate(files):
        fs.setTimes(file, first + 1000 * i, -1)
        if fs.getFileStatus(file).getModificationTime() != first + 1000 * i:
            raise RuntimeError(f"{folder} keeps no file times; land the table in parts instead")


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
