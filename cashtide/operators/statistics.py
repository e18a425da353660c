"""Exact descriptive statistics per group, without collecting a group's values.

Rows are first counted by group and value. This partial aggregation runs before the shuffle, so a
skewed group is spread across all tasks. Percentiles come from that histogram's cumulative counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cashtide.functions.expressions import derive, literal, aliased_columns
from cashtide.operators.joins import lookup
from cashtide.operators.ordering import running_total
from cashtide.session import estimate_size_bytes, materialize

# A single task may sort a group's histogram if either the input size or the number of distinct
# values per group is within these limits. Whole-day delays have only a few hundred distinct values.
SMALL_INPUT_BYTES = 32 * 1024**2
MAX_VALUES_PER_TASK = 250_000


def _percentile(fraction: float) -> str:
    """Build SQL that linearly interpolates the sorted values around position ``fraction * (count - 1)``."""
    position = f"{literal(fraction)} * (group_count - 1)"
    lower = f"min(IF(count_so_far > floor({position}), value, NULL))"
    upper = f"min(IF(count_so_far > ceil({position}), value, NULL))"
    return f"({lower} + ({upper} - {lower}) * ({literal(fraction)} * (sum(copies) - 1) % 1))"


_VARIANCE = "try_divide(sum(copies * (value - group_mean) * (value - group_mean)), sum(copies) - 1)"
_STATISTIC_EXPRS = {
    "mean": "max(group_mean)",
    "median": _percentile(0.5),
    "stddev": f"sqrt({_VARIANCE})",
    "variance": _VARIANCE,
    "count": "sum(copies)",
    "min": "min(value)",
    "max": "max(value)",
    "mode": "min(IF(copies = most_copies, value, NULL))",
    **{
        f"p{percent}": _percentile(percent / 100)
        for percent in (25, 30, 60, 70, 75, 80, 90)
    },
    "p100": "max(value)",
    "iqr": f"{_percentile(0.75)} - {_percentile(0.25)}",
    "range": "max(value) - min(value)",
}
_GROUP_TOTALS = {
    "group_count": "sum(copies)",
    "group_sum": "sum(copies * value)",
    "most_copies": "max(copies)",
}

PROFILE_STATISTICS = tuple(
    name for name in _STATISTIC_EXPRS if name not in ("p25", "p75")
)


def describe(
    df: DataFrame,
    keys: Sequence[str],
    metric: str,
    statistics: Sequence[str] = PROFILE_STATISTICS,
) -> DataFrame:
    """Compute the requested statistics of ``metric``, grouped by ``keys``.

    Nulls are ignored: an all-null group gets a count of 0 and null for the other statistics.
    Variance is the sample variance, and ties for the mode resolve to the smallest value.
    """
    values_df = df.selectExpr(*keys, f"double({metric}) AS value")
    histogram = values_df.groupBy(*keys, "value").agg(
        *aliased_columns(copies="count(value)")
    )
    return _summarise(histogram, keys, statistics, estimate_size_bytes(values_df))


def grain_name(keys: Sequence[str]) -> str:
    """The name under which :func:`describe_grains` lists a grain, such as 'company+cust_id'."""
    return "+".join(keys)


def describe_grains(
    df: DataFrame,
    grains: Sequence[Sequence[str]],
    metric: str,
    statistics: Sequence[str] = PROFILE_STATISTICS,
) -> DataFrame:
    """Compute :func:`describe` for multiple grouping sets in a single scan.

    The ``grain`` column identifies each row's grouping set; keys outside that set are null.
    """
    keys = list(dict.fromkeys(key for grain in grains for key in grain))
    values_df = df.selectExpr(*keys, f"double({metric}) AS value")
    when_clauses = " ".join(
        f"WHEN {' AND '.join(f'grouping({key}) = {int(key not in grain)}' for key in keys)} "
        f"THEN {literal(grain_name(grain))}"
        for grain in grains
    )
    histogram = values_df.groupingSets(
        [[*grain, "value"] for grain in grains], *keys, "value"
    ).agg(*aliased_columns(grain=f"CASE {when_clauses} END", copies="count(value)"))
    return _summarise(
        histogram, ["grain", *keys], statistics, estimate_size_bytes(values_df)
    )


def select_grain(profiles_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select one grain from a :func:`describe_grains` result, with the same schema as :func:`describe`."""
    statistics = [
        column for column in profiles_df.columns if column in _STATISTIC_EXPRS
    ]
    return profiles_df.where(f"grain = {literal(grain_name(keys))}").selectExpr(
        *keys, *statistics
    )


def _summarise(
    histogram: DataFrame,
    keys: Sequence[str],
    statistics: Sequence[str],
    input_bytes: int,
) -> DataFrame:
    # Use a hash as the leading sort key, so sorting compares numbers instead of long, often equal names.
    hashed_df = derive(histogram, group_hash=f"xxhash64({', '.join(keys)})")
    count_fn = _count_in_windows
    if input_bytes > SMALL_INPUT_BYTES:
        # Materialize the histogram so that checking for high-cardinality groups does not rescan the input.
        hashed_df = materialize(hashed_df)
        if (
            not hashed_df.groupBy("group_hash")
            .count()
            .where(f"count > {MAX_VALUES_PER_TASK}")
            .isEmpty()
        ):
            count_fn = _count_in_slices
    counts_df = count_fn(hashed_df, ["group_hash", *keys])
    return (
        derive(counts_df, group_mean="try_divide(group_sum, group_count)")
        .groupBy("group_hash", *keys)
        .agg(*aliased_columns(**{name: _STATISTIC_EXPRS[name] for name in statistics}))
        .drop("group_hash")
    )


def _count_in_windows(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return derive(
        histogram,
        count_so_far=f"sum(copies) OVER ({window_prefix} CURRENT ROW)",
        **{
            name: f"{agg_expr} OVER ({window_prefix} UNBOUNDED FOLLOWING)"
            for name, agg_expr in _GROUP_TOTALS.items()
        },
    )


def _count_in_slices(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the same counts as :func:`_count_in_windows` for groups too large for a single task."""
    totals_df = histogram.groupBy(*keys).agg(*aliased_columns(**_GROUP_TOTALS))
    return lookup(
        running_total(histogram, keys, ["value"], "copies", "count_so_far"),
        totals_df,
        keys,
    )
