"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import SparkContext
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "rivulet", extra: dict | None = None) -> SparkSession:
    """A session with the settings the operators assume.

    UTC session time (event times are UTC instants), adaptive execution on
    (runtime coalescing, skew-join splitting and size-checked broadcast
    conversion), Arrow for pandas exchange, and no web UI. The shuffle
    partition count is Spark's own unless given (adaptive execution merges
    small partitions; it never adds any, so do not set it low on a cluster).
    ``master`` is left to ``spark-submit`` when the job was launched by it;
    a plain Python process without a master runs locally on all cores.
    """
    builder = SparkSession.builder
    launched = "PYSPARK_GATEWAY_PORT" in os.environ or SparkContext._active_spark_context
    if master or not launched:
        builder = builder.master(master or "local[*]")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor and the driver
    can reach); it is never replaced by a machine-local path there. Only a
    local-mode session with nothing configured gets a fresh temporary
    folder, which is then registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        path = sc.getCheckpointDir()
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder (HDFS, S3, ...) "
            "before running stateful or iterative jobs on a cluster")
    path = tempfile.mkdtemp(prefix="rivulet-")
    sc.setCheckpointDir(path)
    return path


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
