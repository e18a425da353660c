"""Change feed metrics: hourly feed health and invoice settlement times."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cashtide.functions.dates import seconds_between
from cashtide.functions.expressions import derive, aliased_columns
from cashtide.functions.money import AMOUNT_TYPE
from cashtide.operators.changes import IS_UPSERT, IS_VALID
from cashtide.operators.cleaning import IS_OPEN, IS_PAID
from cashtide.sources.books import stream_table
from cashtide.sources.tables import KeyedTable
from cashtide.streaming.job import StreamJob, TableJob
from cashtide.streaming.updates import (
    to_posting_time,
    deduplicate_updates,
    with_event_time,
)

LATE_AFTER_SECONDS = 24 * 3600
MAX_DAYS_TO_SETTLE = 120
NUM_SALTS = 16

_HOUR_SCHEMA = """hour_start timestamp_ntz, deliveries bigint, updates bigint, invalid_updates bigint,
    late_updates bigint, max_lag_seconds bigint"""
_PAIR_SCHEMA = f"""open_update_id bigint, paid_update_id bigint, ref_nbr string,
    hours_to_settle double, amount_change {AMOUNT_TYPE}"""


class FeedMonitor(TableJob):
    """Counts deliveries and distinct updates per posting hour. Late arrivals update their original window.

    With ``max_lateness``, a window is finalized and evicted from state once the watermark passes it.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        max_lateness: str | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.max_lateness = max_lateness
        self._hours = KeyedTable(
            spark, f"{self.folder}/hours", ["hour_start"], _HOUR_SCHEMA
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        lag_seconds = seconds_between("received_at", "posted_at")
        events = with_event_time(stream, self.max_lateness).selectExpr(
            "update_id",
            "event_time",
            f"{IS_VALID} AS is_valid",
            f"{lag_seconds} AS lag",
        )
        # Union the deduplicated updates with a timestamp-only row per delivery to count both in one aggregation.
        return (
            deduplicate_updates(events)
            .unionByName(events.select("event_time"), allowMissingColumns=True)
            .groupBy(F.window("event_time", "1 hour"))
            .agg(
                *aliased_columns(
                    deliveries="count_if(update_id IS NULL)",
                    updates="count(update_id)",
                    invalid_updates="count_if(NOT is_valid)",
                    late_updates=f"count_if(lag > {LATE_AFTER_SECONDS})",
                    max_lag_seconds="max(bigint(floor(lag)))",
                )
            )
            .transform(derive, hour_start=to_posting_time("window.start"))
            .drop("window")
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        self._hours.upsert(batch, label=label)

    def result(self) -> DataFrame:
        return self._hours.read()


class SettlementMatcher(StreamJob):
    """Matches open-invoice postings to settlements with a stream-stream join, appending each pair once.

    The join key is salted to spread a skewed document across up to ``salts`` tasks. The salts form a grid:
    open postings are replicated across one row and settlements across one column, so each pair shares exactly
    one salt. A perfect square minimizes replication, and ``salts`` must not change between runs on a folder.
    With ``max_lateness``, a posting is evicted from state once no match for it can still arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        max_lateness: str | None = None,
        salts: int = NUM_SALTS,
    ) -> None:
        super().__init__(spark, folder)
        self.max_lateness = max_lateness
        self.salts = salts

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def build_join_side(
            status_filter: str, prefix: str, salt_expr: str
        ) -> DataFrame:
            postings = stream.where(
                f"{IS_UPSERT} AND ref_nbr IS NOT NULL AND amount > 0 AND {status_filter}"
            )
            events = with_event_time(postings, self.max_lateness).select(
                "ref_nbr", "update_id", "event_time", "amount"
            )
            salted = derive(deduplicate_updates(events), salt=salt_expr)
            return salted.toDF(*(f"{prefix}_{column}" for column in salted.columns))

        row_salts, column_salts = _grid_salt_exprs(self.salts)
        open_postings = build_join_side(IS_OPEN, "open", f"explode({row_salts})")
        paid_postings = build_join_side(IS_PAID, "paid", f"explode({column_salts})")
        # Spark adds days in the session time zone, so the join allows an extra day and the filter sets the exact limit.
        join_condition = f"""open_ref_nbr = paid_ref_nbr AND open_salt = paid_salt
            AND paid_event_time >= open_event_time
            AND paid_event_time <= open_event_time + INTERVAL {MAX_DAYS_TO_SETTLE + 1} DAYS"""
        seconds_to_settle = (
            "(unix_micros(paid_event_time) - unix_micros(open_event_time)) / 1e6"
        )
        pairs = (
            open_postings.join(paid_postings, F.expr(join_condition))
            .where(f"{seconds_to_settle} <= {MAX_DAYS_TO_SETTLE * 24 * 3600}")
            .selectExpr(
                "open_update_id",
                "paid_update_id",
                "open_ref_nbr AS ref_nbr",
                f"{seconds_to_settle} / 3600 AS hours_to_settle",
                f"CAST(paid_amount - open_amount AS {AMOUNT_TYPE}) AS amount_change",
            )
        )
        return pairs.writeStream.format("parquet").option(
            "path", f"{self.folder}/pairs"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(_PAIR_SCHEMA).parquet(f"{self.folder}/pairs")


def _grid_salt_exprs(num_salts: int) -> tuple[str, str]:
    """Return SQL expressions for an update's row salts and column salts, using a grid as close to square as possible."""
    width = max(
        divisor
        for divisor in range(1, isqrt(num_salts) + 1)
        if num_salts % divisor == 0
    )
    row_start = f"pmod(xxhash64(update_id), {num_salts // width}) * {width}"
    column_start = f"pmod(xxhash64(update_id), {width})"
    return (
        f"sequence({row_start}, {row_start} + {width - 1})",
        f"sequence({column_start}, {num_salts - 1}, {width})",
    )


def stream_feed_monitor(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Report late, duplicate and invalid updates per hour, to show when the data for a cutoff is complete."""
    return FeedMonitor(spark, folder).catch_up(
        stream_table(spark, data_dir, "ledger_updates"), state_partitions
    )


def stream_settlement_match(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    state_partitions: int | None = None,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Match each invoice posting to the payment postings that follow it within 120 days.

    Salting spreads a document with many postings across up to ``salts`` of the ``state_partitions``.
    """
    job = SettlementMatcher(spark, folder, salts=salts)
    return job.catch_up(
        stream_table(spark, data_dir, "ledger_updates"), state_partitions
    )
