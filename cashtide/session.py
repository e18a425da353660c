"""Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Joins rely on these AQE settings to split skewed keys across tasks. By default, Spark only splits partitions
# above 256 MB and five times the median size, which is far too high because rows sharing a key compress well.
SKEW_CONFIG = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
STARTUP_CONFIG = {
    # Capturing the Python call site of every column is more expensive than building the query plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full run generates several hundred classes, many of which are reused across outputs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 8
_BYTES_PER_CORE = 16 * 1024**2
_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If omitted, ``master`` comes from ``spark-submit``."""
    builder = SparkSession.builder.appName("cashtide")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_CONFIG, **(config or {})}).getOrCreate()
    apply_config_defaults(spark, SKEW_CONFIG)
    return spark


def apply_config_defaults(spark: SparkSession, config: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    unset_keys = [key for key in config if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, config[key])
    return unset_keys


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach and that outlives them: ``spark.checkpoint.dir``.

    Only a local session, where there is one machine, may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cashtide-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for any location that Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """List a folder's entry names, fetched from the JVM in one transfer. A missing folder gives an empty list."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        paths
    ).mkString("\n")
    return [line.rpartition("/")[2] for line in listing.splitlines()]


class ScratchTable:
    """A temporary Parquet copy of ``rows`` in the shared folder, read back with ``spark`` if given.

    The table survives executor loss, supports column pruning, and gives Spark accurate size statistics
    for choosing a join strategy. It is deleted on application exit unless removed earlier.
    """

    def __init__(self, rows: DataFrame, spark: SparkSession | None = None) -> None:
        spark = spark or rows.sparkSession
        folder = make_scratch_path(spark, "scratch")
        rows.write.parquet(folder)
        self._file_system, self._location = resolve_hadoop_path(spark, folder)
        self._file_system.deleteOnExit(self._location)
        self.rows = spark.read.schema(rows.schema).parquet(folder)
        if scope := _SCRATCH_SCOPE.get():
            scope.callback(self.remove)

    def remove(self) -> None:
        """Delete the table's files. Its rows cannot be read afterwards."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete every :class:`ScratchTable` created inside the ``with`` block when it exits."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a :class:`ScratchTable` and return a DataFrame that reads from it."""
    return ScratchTable(rows).rows


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` concurrently on independent DataFrames."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


@contextmanager
def materialized(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, reading them back with ``spark`` if given."""
    scratch_table = ScratchTable(rows, spark)
    try:
        yield scratch_table.rows
    finally:
        scratch_table.remove()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def spread(rows: DataFrame, sized_like: DataFrame | None = None) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    Spark sizes partitions by bytes, so a small input, or its skewed key, would run in a single task.
    Large inputs already have enough partitions and are not shuffled. Size estimates are unreliable
    after a join, so pass the join's input as ``sized_like`` to use its size instead.
    """
    if rows.isStreaming:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows if sized_like is None else sized_like)
    return (
        rows.repartition(num_cores)
        if size_bytes < num_cores * _BYTES_PER_CORE
        else rows
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
