"""Order-dependent operations on groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtide.functions.expressions import derive, aliased_columns
from cashtide.operators.joins import lookup
from cashtide.session import materialize

_COPIES_PER_CHUNK = 100_000


def assign_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition by ascending ``keys`` and ``order``, and add the partition ID as ``slice``.

    A large group spans many slices, so a window over group and slice stays small. Spark samples the
    range boundaries, so the result is materialized to keep them stable across readers and retries.
    Rows with equal keys and order share a slice, so pre-aggregate duplicates.
    """
    partitioned_df = rows.repartitionByRange(*keys, *order)
    return materialize(derive(partitioned_df, slice="spark_partition_id()"))


def running_total(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add ``name``, the cumulative sum of ``value`` within each group, including the current row.

    The ``order`` columns sort ascending with nulls first. Each slice is summed independently and
    then offset by the total of the group's preceding slices. At most one group continues into each
    slice, so the offset table has fewer rows than there are slices and is safe to broadcast.
    """
    partition_by = ", ".join(keys)
    sliced_df = assign_slices(rows, keys, order)
    offset_window = f"PARTITION BY {partition_by} ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets_df = (
        sliced_df.groupBy(*keys, "slice")
        .agg(*aliased_columns(slice_total=f"sum({value})"))
        .selectExpr(
            *keys, "slice", f"sum(slice_total) OVER ({offset_window}) AS carried"
        )
        .where("carried IS NOT NULL")
    )
    slice_window = f"PARTITION BY {partition_by}, slice ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING"
    partial_sums_df = derive(
        sliced_df, within_slice=f"sum({value}) OVER ({slice_window})"
    )
    return (
        lookup(partial_sums_df, F.broadcast(offsets_df), [*keys, "slice"])
        .transform(derive, **{name: "within_slice + coalesce(carried, 0)"})
        .drop("slice", "within_slice", "carried")
    )


def with_lag(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add ``name``, the previous row's ``value`` within each group, or null for the first row.

    ``value`` must be non-null, and ``order`` must be unique within a group. The first row of a slice gets
    the previous slice's last value from a table small enough to broadcast (see :func:`running_total`).
    """
    partition_by = ", ".join(keys)
    order_by = ", ".join(order)
    sliced_df = assign_slices(rows, keys, order)
    boundaries_df = (
        sliced_df.groupBy(*keys, "slice")
        .agg(*aliased_columns(last_value=f"max_by({value}, struct({order_by}))"))
        .selectExpr(
            *keys,
            "slice",
            f"lag(last_value) OVER (PARTITION BY {partition_by} ORDER BY slice) AS carried",
        )
        .where("carried IS NOT NULL")
    )
    lagged_df = derive(
        sliced_df,
        within_slice=f"lag({value}) OVER (PARTITION BY {partition_by}, slice ORDER BY {order_by})",
    )
    return (
        lookup(lagged_df, F.broadcast(boundaries_df), [*keys, "slice"])
        .transform(derive, **{name: "coalesce(within_slice, carried)"})
        .drop("slice", "within_slice", "carried")
    )


def repeat_rows(
    rows: DataFrame, copies: str, name: str, chunk: int = _COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``copies`` times (at least once), with a zero-based copy index in ``name``.

    Rows with many copies are split into chunks and repartitioned before exploding to avoid skew.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last_copy = f"least(first_copy + {chunk}, {copies}) - 1"
    return (
        derive(rows, first_copy=f"explode(sequence(0L, {copies} - 1, {chunk}))")
        .repartition(num_partitions, *rows.columns, "first_copy")
        .transform(derive, **{name: f"explode(sequence(first_copy, {last_copy}))"})
        .drop("first_copy")
    )


def fill_gaps(
    series: DataFrame,
    keys: Sequence[str],
    step: str,
    first: str | None = None,
    last: str | None = None,
) -> DataFrame:
    """Add a zero-filled row for every missing ``step`` (a date or a number) in each group.

    ``series`` has one row per group and step, so group size is bounded by the calendar. The range runs
    from ``first`` to ``last``, which default to the group's minimum and maximum step.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    step_window = f"OVER ({partition_clause} ORDER BY {step})"
    value_columns = [column for column in series.columns if column not in (*keys, step)]
    return (
        derive(
            series,
            gap_start=f"IF(lag({step}) {step_window} IS NULL, {first or step}, {step})",
            gap_end=f"coalesce(lead({step}) {step_window} - 1, {last or step})",
        )
        .transform(derive, filled_step="explode(sequence(gap_start, gap_end))")
        .selectExpr(
            *keys,
            f"filled_step AS {step}",
            *(
                f"IF(filled_step = {step}, {column}, 0) AS {column}"
                for column in value_columns
            ),
        )
    )
