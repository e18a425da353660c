"""Base classes for streaming jobs, providing a job folder, checkpointing and idempotent writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cashtide.session import (
    ScratchTable,
    apply_config_defaults,
    make_scratch_path,
    scratch_scope,
)

# State grows with the number of documents, so it is kept on disk rather than on the heap.
STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Avoid preallocating megabytes of disk for every state store; a join has four stores per partition.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming query with its checkpoint and tables in one folder.

    A job that reuses a folder resumes from the existing checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or make_scratch_path(spark, "stream")

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the query from the input stream to its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self, stream: DataFrame, state_partitions: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start the query. ``trigger`` accepts Spark trigger options, such as ``processingTime='1 minute'``.

        ``state_partitions`` defaults to the session's shuffle partition count. The checkpoint fixes this
        value on the first run, so size it for the feed's expected future volume.
        """
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _temporary_state_config(self.spark, state_partitions):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(
        self, stream: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Run the query until all available data is processed, then stop it and return :meth:`result`."""
        query = self.start(stream, state_partitions, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


class TableJob(StreamJob):
    """A job that applies each micro-batch to its tables.

    Spark retries interrupted batches. To keep retries idempotent, each write is tagged with the batch
    label, and tables that have already committed that batch skip it.
    """

    output_mode = "append"

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch of :meth:`transform` output to the tables."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so its stateful operators run only once. Reading it back in the job's own
        # session also re-enables adaptive query execution, including skew join handling.
        with scratch_scope():
            self.apply(ScratchTable(batch, self.spark).rows, f"batch{batch_id}")


@contextmanager
def _temporary_state_config(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Set the state store config while a starting query copies it, then restore the session's original values."""
    with _QUERY_START_LOCK:
        original_config = dict.fromkeys(apply_config_defaults(spark, STATE_CONFIG))
        if partitions:
            original_config[_SHUFFLE_PARTITIONS_KEY] = spark.conf.get(
                _SHUFFLE_PARTITIONS_KEY, None
            )
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, partitions)
        try:
            yield
        finally:
            for key, value in original_config.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
