"""Event-time and deduplication helpers for the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cashtide.functions.dates import seconds_between
from cashtide.functions.expressions import derive

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def with_event_time(updates: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """Add ``event_time``, the posting time interpreted as a UTC timestamp.

    ``max_lateness``, such as '14 days', sets a watermark. Older state is evicted, at the cost of
    dropping updates that arrive behind the watermark.
    """
    events = derive(
        updates, event_time=f"timestamp_seconds({seconds_between('posted_at', _EPOCH)})"
    )
    return events.withWatermark("event_time", max_lateness) if max_lateness else events


def to_posting_time(event_time: str) -> str:
    """Return SQL converting an event time back to a whole-second posting time, regardless of session time zone."""
    return f"{_EPOCH} + make_dt_interval(0, 0, 0, unix_seconds({event_time}))"


def deduplicate_updates(events: DataFrame) -> DataFrame:
    """Drop duplicate updates. Duplicates share an ``event_time``, which is in the key so watermarks can evict state."""
    return events.dropDuplicates(["update_id", "event_time"])
