"""Micro-batch jobs with state carried in versioned tables.

Structured Streaming hands every micro-batch to ``foreachBatch`` as an
ordinary DataFrame, together with a batch id that is stable across restarts
(the source offsets of a batch are logged before it runs, so a batch that
is re-run after a failure sees the same rows). ``BatchJob`` builds on that:

* state is a set of small tables (one row per key, or one row in all),
  written as a new version for every batch id under the job's folder; a
  batch reads the newest version *older* than its own id, so re-running a
  batch recomputes it from the same starting state;
* outputs are written per batch id with overwrite, so a re-run replaces
  what an interrupted attempt may have left and nothing is duplicated;
* a batch is computed with the same parallel DataFrame operators as the
  batch jobs - keys, even hot ones, are never funnelled into one task.

The job folder lives under the session's shared checkpoint folder (see
``rivulet.session``) next to the query's own checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rivulet.session import work_dir

_VERSION = "batch_id="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def committed_versions(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids with a completely written version under ``folder``."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(_VERSION):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(_VERSION):]))
    return sorted(out)


class BatchState:
    """Versioned state tables of one job, one version per batch id.

    When batch ``n`` writes its version, batch ``n - 1`` has been committed
    (batches run one at a time), so only versions ``n - 1`` (the base of a
    re-run of ``n``) and ``n`` can still be read; older versions that this
    object wrote itself are removed then. Versions left by an earlier run of
    the job are kept.
    """

    def __init__(self, spark: SparkSession, folder: str, keep_history: bool = False):
        self.spark = spark
        self.folder = folder
        self.keep_history = keep_history
        self._written: dict[str, list[int]] = {}

    def read(self, name: str, batch_id: int) -> DataFrame | None:
        """The newest version of table ``name`` written before ``batch_id``."""
        folder = f"{self.folder}/{name}"
        older = [v for v in committed_versions(self.spark, folder) if v < batch_id]
        if not older:
            return None
        return self.spark.read.parquet(f"{folder}/{_VERSION}{older[-1]}")

    def latest(self, name: str) -> DataFrame | None:
        return self.read(name, 1 << 62)

    def write(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder}/{name}/{_VERSION}{batch_id}")
        mine = self._written.setdefault(name, [])
        if batch_id not in mine:
            mine.append(batch_id)
        if self.keep_history:
            return
        for old in [v for v in mine if v < batch_id - 1]:
            path, fs = _fs(self.spark, f"{self.folder}/{name}/{_VERSION}{old}")
            fs.delete(path, True)
            mine.remove(old)


def write_batch(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet",
                partition_by: list[str] | None = None, **options) -> None:
    """Write one batch's output; a re-run of the same batch replaces it."""
    w = df.write.mode("overwrite").format(fmt).options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(f"{folder}/{_VERSION}{batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Every committed batch of an output folder (without the batch id)."""
    versions = committed_versions(spark, folder)
    if not versions:
        return spark.createDataFrame([], schema)
    paths = [f"{folder}/{_VERSION}{v}" for v in versions]
    return spark.read.schema(schema).parquet(*paths)


def read_latest(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The newest committed version of a table kept as one version per batch."""
    versions = committed_versions(spark, folder)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/{_VERSION}{versions[-1]}")


class BatchJob:
    """A streaming query whose micro-batches run ``process(batch, id, job)``."""

    def __init__(self, spark: SparkSession, name: str, folder: str | None = None):
        self.spark = spark
        self.folder = folder or work_dir(spark, name)
        self.state = BatchState(spark, f"{self.folder}/state")
        self.checkpoint = f"{self.folder}/checkpoint"

    def output(self, name: str) -> str:
        return f"{self.folder}/out/{name}"

    def start(self, stream: DataFrame,
              process: Callable[[DataFrame, int, BatchJob], None],
              trigger: dict | None = None, persist: bool = True,
              output_mode: str = "append") -> StreamingQuery:
        def run(batch: DataFrame, batch_id: int) -> None:
            if persist:
                batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                process(batch, batch_id, self)
            finally:
                if persist:
                    batch.unpersist()

        return (stream.writeStream.foreachBatch(run).outputMode(output_mode)
                .option("checkpointLocation", self.checkpoint)
                .trigger(**(trigger or {"availableNow": True}))
                .start())

    def run_to_end(self, stream: DataFrame,
                   process: Callable[[DataFrame, int, BatchJob], None],
                   persist: bool = True, output_mode: str = "append") -> None:
        """Process everything the source has now, then stop."""
        q = self.start(stream, process, {"availableNow": True}, persist, output_mode)
        q.awaitTermination()
