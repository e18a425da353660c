"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager, suppress
from contextvars import copy_context
from functools import cache, partial
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtide.functions.expressions import derive
from cashtide.operators.joins import lookup
from cashtide.session import (
    ScratchTable,
    apply_config_defaults,
    resolve_hadoop_path,
    materialize,
    make_scratch_path,
    scratch_scope,
)

# Arrow rejects invalid UTF-8, so replace invalid bytes with U+FFFD before they reach Python.
TEXT_EXPR = "make_valid_utf8(string(text))"
TEXT_KEY_EXPR = "unhex(md5(coalesce(string(text), '')))"

_BLOOM_FILTER_WORDS = 2**21
_MERGE_FAN_IN = 64
# A task holds several off-heap copies of each batch while sending it to Python.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
_LOW_FOOTPRINT_CONF = {
    # Delete shuffle files when the job ends instead of waiting for the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **_SMALL_BATCH_CONF,
}
_TRIM_COMMAND = "systemTrimNativeHeap"


@cache
def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, even if it is only on the driver's path."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{make_scratch_path(spark, package_dir.name)}.zip"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(buffer.getvalue())
    file_system.deleteOnExit(hadoop_path)
    spark.sparkContext.addPyFile(file_system.makeQualified(hadoop_path).toString())


@contextmanager
def frugal_jobs(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults that reduce disk and memory usage, without overriding existing session settings.

    On exit, trim the JVM's native heap, if supported, to return freed off-heap memory to the OS. Otherwise a
    long series of jobs retains the combined peak memory of all its compiler and network threads.
    """
    applied_keys = apply_config_defaults(spark, _LOW_FOOTPRINT_CONF)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
    with suppress(Py4JError):
        _jvm_command(spark.sparkContext, _TRIM_COMMAND)()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python for the rest of the session, unless a limit is already set.

    Use this when texts only reach Python once the caller triggers an action, outside any :func:`frugal_jobs` block.
    """
    apply_config_defaults(spark, _SMALL_BATCH_CONF)


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to shared storage, clean up its shuffle files, and return the DataFrame read back."""
    with frugal_jobs(df.sparkSession):
        return materialize(df)


def materialise_and_cleanup(build_df: Callable[[], DataFrame]) -> ScratchTable:
    """Materialise the result of ``build_df`` and delete any intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope():
        df = build_df()
        with frugal_jobs(df.sparkSession):
            return outer_context.run(ScratchTable, df)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names."""
    name = _unused_column_name(df)
    struct_df = df.withColumn(name, struct)
    return struct_df.withColumns(
        {field: F.col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)


def left_join_as_struct(
    df: DataFrame, value: str, table: DataFrame, key: str
) -> tuple[DataFrame, str]:
    """Left join ``table`` as a struct column, matching its ``key`` to the expression ``value``.

    Returns the joined DataFrame and the new column's name, which never collides with a column of ``df``.
    The struct is null for unmatched rows.
    """
    name = _unused_column_name(df)
    lookup_df = table.select(
        F.col(key).alias(f"{name}key"), F.struct(*table.drop(key).columns).alias(name)
    )
    return (
        lookup(derive(df, **{f"{name}key": value}), lookup_df, [f"{name}key"]).drop(
            f"{name}key"
        ),
        name,
    )


def ascii_lower(text: str) -> str:
    """Return a SQL expression that lowercases only A to Z. Uses the much faster ``lower`` for pure ASCII text."""
    translate_expr = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"IF(length({text}) = octet_length({text}), lower({text}), {translate_expr})"


def top_n_per_key(df: DataFrame, key: str, order_by: str, limit: int) -> DataFrame:
    """Return the first ``limit`` rows per ``key``, ranked by ``order_by``, with a 1-based ``rank`` column.

    Avoids sending all rows of a key to one task. For a small limit, Spark ranks each task's rows before the
    shuffle; for a larger one, rows are first ranked within progressively fewer salted partitions.
    """
    conf, salted_keys = df.sparkSession.conf, []
    if limit > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_salts = int(conf.get("spark.sql.shuffle.partitions"))
        while num_salts > 1:
            salted_keys.append(f"{key}, pmod(hash(*), {num_salts})")
            num_salts //= _MERGE_FAN_IN
    for partition_by in [*salted_keys, key]:
        df = derive(
            df,
            rank=f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})",
        ).where(f"rank <= {limit}")
    return df


def bloom_filter_predicate(keys: DataFrame, key: str) -> Column:
    """Build a Bloom filter predicate that tests whether the value of column ``key`` may be in ``keys``.

    Apply it before a join to avoid shuffling most wide rows that have no match. Keys are hashed into a 16 MB
    bitmap, with no false negatives and a false positive rate of about 1% per million keys.
    """
    bit_expr = f"pmod(xxhash64({key}), {64 * _BLOOM_FILTER_WORDS})"
    words = (
        keys.groupBy(F.expr(f"{bit_expr} DIV 64"))
        .agg(F.expr(f"bit_or(shiftleft(1L, int({bit_expr} % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    bitmap[words[0].to_numpy()] = words[1].to_numpy()
    broadcast_bitmap = keys.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf("boolean")
    def is_set(bits: pa.Array) -> pa.Array:
        word_index, bit_offset = np.divmod(bits.to_numpy(), 64)
        return pa.array(broadcast_bitmap.value[word_index] >> bit_offset & 1 == 1)

    return is_set(F.expr(bit_expr))


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return the distinct ``doc_id`` and ``label`` rows with a non-null id and a label of 0 or 1."""
    valid_df = labels.where("doc_id IS NOT NULL AND int(label) IN (0, 1)")
    return valid_df.selectExpr("doc_id", "int(label) AS label").distinct()


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for a sample of up to ``limit`` rows from :func:`get_valid_labels`.

    Sampling uses a hash of the id, so it is independent of partitioning, and the limit makes the sample safe
    to broadcast. Each label gives one row: documents that share an id are deduplicated by keeping the first
    text in code point order.
    """
    sample_df = (
        get_valid_labels(labels)
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(limit)
    )
    labelled_df = docs.selectExpr("doc_id", f"{TEXT_EXPR} AS text").join(
        F.broadcast(sample_df), "doc_id"
    )
    return labelled_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


@cache
def _jvm_command(context: SparkContext, name: str) -> Callable[[], object]:
    """Return a callable that runs the named ``jcmd`` diagnostic command in the driver JVM."""
    jvm, gateway = context._jvm, context._gateway
    arguments = gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0], arguments[1] = (
        jvm.javax.management.ObjectName("com.sun.management:type=DiagnosticCommand"),
        name,
    )
    # Py4J cannot access the MBean server's implementation class, so look up the method on its interface.
    methods = jvm.java.lang.Class.forName(
        "javax.management.MBeanServer"
    ).getDeclaredMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    return partial(
        invoke.invoke,
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
        arguments,
    )


def _unused_column_name(df: DataFrame) -> str:
    return "_" * (1 + max(map(len, df.columns)))
