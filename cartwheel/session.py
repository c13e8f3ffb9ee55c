"""Spark session construction and the shared storage locations jobs write to.

Jobs never invent machine-local folders.  Tables go under the session's warehouse
(``spark.sql.warehouse.dir``), lineage cuts under ``spark.checkpoint.dir``.  On a cluster
both name shared storage; when the checkpoint folder is unset (local runs and tests) a
folder inside the warehouse is used instead.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

LAKE_CONF = "cartwheel.lake.dir"


def local_session(app: str = "cartwheel", cores: int = 8, shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, ANSI, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else path


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def lake_root(spark: SparkSession) -> str:
    """Root folder of the tables and artifacts this library writes."""
    configured = spark.conf.get(LAKE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return warehouse_dir(spark) + "/cartwheel"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; set to a warehouse folder only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or (lake_root(spark) + "/_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir().rstrip("/")


def new_run_id() -> str:
    """A fresh 32-hex-digit identifier for a run or a table version."""
    return uuid.uuid4().hex


@contextmanager
def cleaning(spark: SparkSession, seconds: float = 15) -> Iterator[None]:
    """While a long job runs, have Spark remove the shuffle files and checkpoints that nothing refers to any more.

    Spark does so after a garbage collection of its driver.  A driver that only starts jobs may go
    without one until an iterative job has filled the disks.
    """
    done = threading.Event()

    def collect() -> None:
        while not done.wait(seconds):
            spark.sparkContext._jvm.System.gc()

    thread = threading.Thread(target=collect, daemon=True)
    thread.start()
    try:
        yield
    finally:
        done.set()
        thread.join()


def remove_own(spark: SparkSession, *folders: str) -> None:
    """Remove intermediate results.  Only for folders that the calling step has made itself in this run."""
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def settings(spark: SparkSession, **values: object) -> Iterator[None]:
    """Session settings for the time of one step; ``__`` in a name stands for a dot."""
    names = {k.replace("__", "."): str(v) for k, v in values.items()}
    before = {k: spark.conf.get(k, None) for k in names}
    try:
        for k, v in names.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def freeing_shuffles(spark: SparkSession):
    """Have Spark remove the shuffle files of each query planned and run in here as soon as its result is stored."""
    return settings(spark, spark__sql__classic__shuffleDependency__fileCleanup__enabled=True)


def materialize(df):
    """Cut ``df``'s lineage by a reliable checkpoint in the shared checkpoint folder.

    Used for intermediates that several actions of one job read, so they are computed
    once and survive the loss of an executor.  The shuffle files that led to it are removed.
    """
    checkpoint_root(df.sparkSession)
    with freeing_shuffles(df.sparkSession):
        return df.select("*").checkpoint(eager=True)
