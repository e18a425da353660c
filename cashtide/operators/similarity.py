"""An exact similarity join on names within an edit distance of two.

Each known name is split into eight segments. Two edits affect at most two segments, so a similar
name contains the other six unchanged, at predictable offsets. Both sides generate a blocking key
for each way of omitting two segments, and only names that share a key are compared. A key covers
three quarters of a name, so a common suffix such as 'HOLDINGS, INC.' does not create candidate pairs.

When many names still share a key ('BRANCH 0001', 'BRANCH 0002', ...), the omitted segments are
split and hashed recursively until the blocks are small. No matching pair is lost.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, product

from pyspark.sql import DataFrame

from cashtide.functions.expressions import derive, aliased_columns, array_literal
from cashtide.operators.joins import lookup
from cashtide.session import materialize, materialize_all, spread

MAX_DISTANCE = 2
MAX_PAIRS_PER_BLOCK = 10_000

_NUM_SEGMENTS = 8


def fuzzy_match_names(
    query_df: DataFrame, known_df: DataFrame, max_pairs: int = MAX_PAIRS_PER_BLOCK
) -> DataFrame:
    """Return all pairs of query (``wanted``) and ``known`` names with a Levenshtein ``distance`` of at most 2.

    Each input is a single column of distinct names. Blocks with more than ``max_pairs`` candidate
    pairs are subdivided before comparison.
    """
    query_df, known_df = (
        names_df.toDF("name")
        .where("name IS NOT NULL")
        .selectExpr("name", "name AS rest", "0L AS block")
        for names_df in (query_df, known_df)
    )
    candidate_dfs = []
    while True:
        query_df, known_df = _generate_blocking_keys(
            query_df, edited=True
        ), _generate_blocking_keys(known_df, edited=False)
        blocks_df = materialize(_find_shared_blocks(query_df, known_df, max_pairs))
        small_blocks_df = blocks_df.where("NOT crowded")
        large_blocks_df = blocks_df.where("crowded")
        left_df = _within(known_df, small_blocks_df).selectExpr(
            "block", "name AS known"
        )
        right_df = _within(query_df, small_blocks_df).selectExpr(
            "block", "name AS wanted"
        )
        # Force a sort-merge join: Spark's size estimates ignore the key explosion, so broadcasting is unsafe.
        candidate_dfs.append(
            lookup(left_df, right_df.hint("merge"), ["block"], "inner")
        )
        if large_blocks_df.isEmpty():
            break
        query_df, known_df = materialize_all(
            _within(query_df, large_blocks_df), _within(known_df, large_blocks_df)
        )
    return (
        reduce(DataFrame.unionByName, candidate_dfs)
        .selectExpr(
            "wanted", "known", f"levenshtein(wanted, known, {MAX_DISTANCE}) AS distance"
        )
        .where("distance >= 0")
        .distinct()
    )


def _within(names_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    return names_df.join(blocks_df, "block", "semi")


def _list_blocking_schemes(edited: bool) -> list[tuple[int, ...]]:
    """List the ways to omit two segments, as (head_end, middle_start, middle_end, tail_start, ...).

    The first four values are segment indices. The last two are the character offsets by which edits
    may have shifted the middle and the tail; both are 0 for a known name.
    """
    one_edit_shifts = (-1, 0, 1) if edited else (0,)
    two_edit_shifts = range(-2, 3) if edited else (0,)
    schemes = []
    for first, second in combinations(range(_NUM_SEGMENTS), 2):
        if second == first + 1:
            schemes += [
                (first, first, first, second + 1, 0, shift) for shift in two_edit_shifts
            ]
        else:
            schemes += [
                (first, first + 1, second, second + 1, a, a + b)
                for a, b in product(one_edit_shifts, one_edit_shifts)
            ]
    return schemes


def _generate_blocking_keys(names_df: DataFrame, edited: bool) -> DataFrame:
    """Return one row per name and scheme, with retained segments hashed into ``block`` and omitted ones in ``rest``."""
    bounds = ("head_end", "middle_start", "middle_end", "tail_start")
    shifts = ("0", "cut[4]", "cut[4]", "cut[5]")
    schemes = array_literal(_list_blocking_schemes(edited), "array<int>")

    def build_substring(start: str, end: str) -> str:
        return f"substring(rest, {start} + 1, {end} - {start})"

    key_segments = (
        build_substring("0", "head_end"),
        build_substring("middle_start", "middle_end"),
        "substring(rest, tail_start + 1)",
    )
    omitted_segments = (
        build_substring("head_end", "middle_start"),
        build_substring("middle_end", "tail_start"),
    )
    return (
        derive(spread(names_df), cut=f"explode({schemes})", length="length(rest)")
        .transform(derive, known_length="length - cut[5]")
        .transform(derive, pieces=f"least({_NUM_SEGMENTS}, greatest(2, known_length))")
        .where("known_length >= 0 AND cut[3] <= pieces")
        .transform(
            derive,
            **{
                bound: f"int(cut[{index}] * bigint(known_length) div pieces) + {shift}"
                for index, (bound, shift) in enumerate(zip(bounds, shifts))
            },
        )
        .where("head_end <= middle_start AND middle_end <= tail_start")
        .select(
            "name",
            *aliased_columns(
                rest=f"concat({', '.join(omitted_segments)})",
                block=f"xxhash64(block, known_length, cut[0], cut[3], {', '.join(key_segments)})",
            ),
        )
    )


def _find_shared_blocks(
    query_df: DataFrame, known_df: DataFrame, max_pairs: int
) -> DataFrame:
    """Return the blocks present on both sides, flagging those to subdivide as ``crowded``.

    Blocks whose known names differ in only two characters cannot be subdivided, but the number of
    such names is bounded by the alphabet size.
    """
    combined_df = query_df.selectExpr("block", "NULL AS known_rest").unionByName(
        known_df.selectExpr("block", "length(rest) AS known_rest")
    )
    return (
        combined_df.groupBy("block")
        .agg(
            *aliased_columns(
                pairs="double(count(known_rest)) * count_if(known_rest IS NULL)",
                divisible=f"max(known_rest) > {MAX_DISTANCE}",
            )
        )
        .where("pairs > 0")
        .selectExpr("block", f"divisible AND pairs > {max_pairs} AS crowded")
    )
