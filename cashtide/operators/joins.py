"""Skew-resistant joins for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtide.functions.expressions import derive, aliased_columns
from cashtide.session import estimate_size_bytes

NUM_SALTS = 16

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_BITMAP_WORDS = 2**21
# Below this input size, shuffling is faster than building a Bloom filter.
_BYTES_WORTH_SIFTING = 8 * 1024**2


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``table`` to ``rows`` on ``keys`` using null-safe equality.

    No broadcast is forced, because per-customer tables grow with the data. Spark broadcasts
    ``table`` if it is small enough; otherwise it shuffles both sides, and adaptive query execution
    (AQE) splits skewed partitions across tasks.

    AQE only splits a partition when both sides come directly from a shuffle. A plain join to an
    aggregate reuses the aggregate's partitioning, leaving the largest customer in a single task.
    Null-safe keys are hashed differently, which forces the shuffle of ``table`` that AQE needs.

    If AQE skew handling is disabled, the join is salted instead. The salt is derived from the row's
    content and partition ID, so exact duplicates are distributed too and task retries are deterministic.
    """
    if _is_skew_join_enabled(rows.sparkSession):
        return _join_on_keys(rows, table, keys, how)
    salted_df = derive(
        rows, _salt=f"pmod(hash(string(struct(*)), spark_partition_id()), {NUM_SALTS})"
    )
    replicated_df = derive(table, _salt=f"explode(sequence(0, {NUM_SALTS - 1}))")
    return _join_on_keys(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def lookup_all(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a left :func:`lookup` against a table that may itself be skewed.

    AQE can split skewed partitions on both sides of an inner join, but only on the left side of a
    left join. The result is therefore built as the union of an inner join and an anti join.
    """
    unmatched_df = lookup(rows, table.select(*keys).distinct(), keys, "anti")
    return lookup(rows, table, keys, "inner").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def split_join_candidates(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches in ``table`` and definite non-matches.

    Only the possible matches need an exact :func:`lookup`. Each key of ``table`` sets three bits in a
    broadcast Bloom filter of bounded size; the false positive rate rises as the filter fills up.
    """
    if estimate_size_bytes(rows) < _BYTES_WORTH_SIFTING:
        return rows, rows.where("false")
    key_hash = f"xxhash64({', '.join(f'string({key})' for key in keys)})"
    word_index = f"pmod({key_hash}, {_BITMAP_WORDS})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (32, 40, 48)
    )
    bitmap_df = table.groupBy(*aliased_columns(_word=word_index)).agg(
        *aliased_columns(_bits=f"bit_or({bit_mask})")
    )
    might_match = F.expr(f"{word_index} = _word AND (({bit_mask}) & ~_bits) = 0")
    return rows.join(F.broadcast(bitmap_df), might_match, "semi"), rows.join(
        F.broadcast(bitmap_df), might_match, "anti"
    )


def _is_skew_join_enabled(spark: SparkSession) -> bool:
    config_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(
        spark.conf.get(config_key).lower() == "true" for config_key in config_keys
    )


def _join_on_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    return rows.join(
        table.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())
