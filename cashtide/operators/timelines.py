"""Rows with validity periods and their point-in-time snapshots.

A timeline stores each row once, valid from ``known_from`` (inclusive) to ``known_until`` (exclusive); null
means unbounded. Aggregations and joins run on those rows, which are exploded by cutoff after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from cashtide.functions.expressions import array_of, derive, aliased_columns

VALIDITY_COLUMNS = ("known_from", "known_until")


def with_unbounded_validity(df: DataFrame) -> DataFrame:
    """Add null validity bounds, so that every row is valid on all dates."""
    return derive(df, **dict.fromkeys(VALIDITY_COLUMNS, "date(NULL)"))


def as_of(timeline_df: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Repeat each row for every date in ``cutoffs`` on which it is valid, adding that date as ``cutoff``."""
    is_valid = "(known_from IS NULL OR known_from <= cutoff) AND (known_until IS NULL OR known_until > cutoff)"
    return (
        derive(timeline_df, cutoff=f"explode({array_of(cutoffs)})")
        .where(is_valid)
        .drop(*VALIDITY_COLUMNS)
    )


def collect_cutoff_maps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one row per ``keys``, collecting each value column into a map keyed by ``cutoff``."""
    value_columns = [column for column in df.columns if column not in (*keys, "cutoff")]
    map_exprs = {
        column: f"map_from_entries(collect_list(struct(cutoff, {column})))"
        for column in value_columns
    }
    return df.groupBy(*keys).agg(*aliased_columns(**map_exprs))


def resolve_cutoff_maps(df: DataFrame, *columns: str) -> DataFrame:
    """Replace maps from :func:`collect_cutoff_maps` with their value at each row's ``cutoff``, or null if absent."""
    return derive(
        df, **{column: f"try_element_at({column}, cutoff)" for column in columns}
    )
