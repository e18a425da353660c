"""Test the generic operators against brute-force results, with groups split across many partitions."""

import random
from collections import Counter
from itertools import accumulate, pairwise, product

import numpy as np
import pytest

from cashtide.operators import statistics
from cashtide.operators.components import connected_components
from cashtide.operators.joins import lookup, lookup_all
from cashtide.operators.ordering import (
    fill_gaps,
    repeat_rows,
    running_total,
    assign_slices,
)
from cashtide.operators.similarity import fuzzy_match_names
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize("join", [lookup, lookup_all])
def test_lookups_are_null_safe_and_fan_out_on_duplicate_keys(spark, join):
    df = spark.createDataFrame([("a", 1), (None, 2), ("", 3)], "key string, number int")
    lookup_df = spark.createDataFrame(
        [("a", "x"), ("a", "y"), (None, "z")], "key string, letter string"
    )
    expected = [("a", 1, "x"), ("a", 1, "y"), (None, 2, "z"), ("", 3, None)]
    assert_same_rows(join(df, lookup_df, ["key"]).collect(), expected)


@pytest.mark.parametrize("fine_grained", [False, True])
def test_statistics_match_numpy_on_both_code_paths(
    spark, many_slices, monkeypatch, fine_grained
):
    monkeypatch.setattr(statistics, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(
        statistics, "MAX_VALUES_PER_TASK", 10 if fine_grained else 10_000
    )
    rng = random.Random(3)
    groups = {
        "hot": [rng.uniform(-5, 90) for _ in range(400)] + [7.0] * 3 + [2.5] * 3,
        None: [20.0, 20.0, 30.0, 30.0, 75.0],
        "far from zero": [99999.25, 99999.5, 99999.5],
        "single": [4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("hot", None),
        ("blank", None),
    ]

    def compute_expected_stats(key, values):
        counts = Counter(values)
        std_and_variance = (
            (np.std(values, ddof=1), np.var(values, ddof=1))
            if len(values) > 1
            else (None, None)
        )
        p25, median, p75, *percentiles = np.percentile(
            values, [25, 50, 75, 30, 60, 70, 80, 90, 100]
        )
        mode = min(counts, key=lambda value: (-counts[value], value))
        min_and_max = (min(values), max(values))
        iqr_and_range = (p75 - p25, np.ptp(values))
        return (
            key,
            np.mean(values),
            median,
            *std_and_variance,
            len(values),
            *min_and_max,
            mode,
            *percentiles,
            *iqr_and_range,
        )

    all_null_stats = ("blank", *[None] * 4, 0, *[None] * 11)
    stats_df = statistics.describe(
        spark.createDataFrame(rows, "key string, x double"), ["key"], "x"
    )
    assert_same_rows(
        stats_df.collect(),
        [all_null_stats, *(compute_expected_stats(*group) for group in groups.items())],
    )


def test_running_total_splits_skewed_key_across_slices(spark, many_slices):
    group_sizes = {"hot": 300, None: 90, "a": 1, "z": 5}
    df = spark.createDataFrame(
        [(key, n) for key, size in group_sizes.items() for n in range(size)],
        "key string, n int",
    )
    rows_per_slice = Counter(
        row.slice
        for row in assign_slices(df, ["key"], ["n"]).where("key = 'hot'").collect()
    )
    assert max(rows_per_slice.values()) < 100
    expected = [
        (key, n, total)
        for key, size in group_sizes.items()
        for n, total in enumerate(accumulate(range(size)))
    ]
    assert_same_rows(
        running_total(df, ["key"], ["n"], "n", "so_far").collect(), expected
    )


def test_repeat_rows_distributes_copies_across_partitions(spark, many_slices):
    df = spark.createDataFrame(
        [("many", 1001), ("one", 1)], "key string, copies bigint"
    )
    repeated_rows = (
        repeat_rows(df, "copies", "copy", chunk=10)
        .selectExpr("key", "copy", "spark_partition_id()")
        .collect()
    )
    assert sorted(row[:2] for row in repeated_rows) == [
        *(("many", n) for n in range(1001)),
        ("one", 0),
    ]
    assert max(Counter(row[2] for row in repeated_rows).values()) < 400


def test_gaps_are_filled_with_zeros(spark):
    series_df = spark.createDataFrame(
        [("a", 2, 5), ("a", 4, 7), ("b", 1, 9)], "key string, step int, value int"
    )
    filled_rows = collect_sorted_rows(fill_gaps(series_df, ["key"], "step", "1", "5"))
    assert [value for _, _, value in filled_rows] == [0, 5, 0, 7, 0, 9, 0, 0, 0, 0]
    assert collect_sorted_rows(fill_gaps(series_df, [], "step").select("step")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain_nodes = random.Random(5).sample(range(300), 300)
    star_edges = [(1999, n) for n in range(1000, 1200)]
    edges = [
        *pairwise(chain_nodes),
        *star_edges,
        (501, 502),
        (502, 500),
        (500, 501),
        (7000, 7000),
    ]
    components_df = connected_components(
        spark.createDataFrame([*edges, (None, 3)], "a int, b int")
    )
    expected = (
        dict.fromkeys(range(1, 300), 0)
        | dict.fromkeys([*range(1001, 1200), 1999], 1000)
        | {501: 500, 502: 500}
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(expected.items())


def edit_distance(text, other):
    row = list(range(len(other) + 1))
    for i, char in enumerate(text, 1):
        prev_row, row = row, [i]
        for j, other_char in enumerate(other):
            row.append(
                min(prev_row[j] + (char != other_char), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@pytest.mark.parametrize("max_pairs", [10_000, 20])
def test_fuzzy_match_finds_all_pairs_even_in_oversized_blocks(spark, max_pairs):
    rng = random.Random(11)
    alphabet = "AB É\U0001d538"

    def add_typos(name):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", *alphabet])
                + name[pos + rng.randrange(2) :]
            )
        return name

    known_names = {
        "".join(rng.choices(alphabet, k=length)) for length in [*range(20), 40, 90] * 3
    }
    known_names |= {f"SUNDRY BRANCH OFFICE {i:04d}" for i in range(0, 4000, 67)}
    query_names = {add_typos(name) for name in sorted(known_names) * 2}
    candidate_pairs = (
        (a, b)
        for a, b in product(query_names, known_names)
        if abs(len(a) - len(b)) <= 2
    )
    expected = [
        (a, b, distance)
        for a, b in candidate_pairs
        if (distance := edit_distance(a, b)) <= 2
    ]
    dfs = (
        spark.createDataFrame([(name,) for name in [*names, None]], "name string")
        for names in (query_names, known_names)
    )
    assert_same_rows(fuzzy_match_names(*dfs, max_pairs=max_pairs).collect(), expected)
