"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from fractions import Fraction
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cashtide.llm import jaccard
from cashtide.llm.arrays import lengths_to_offsets
from cashtide.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from cashtide.llm.jobs import text_duplicates
from cashtide.llm.set_join import SkipIndex, find_similar_pairs
from cashtide.llm.shingles import ShingleSets
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    replace_random_words,
    create_dataframe,
    brute_force_components,
    generate_text,
    split_words,
)

SCHEMA = "doc_id long, text string, size string, text_key int"


def to_shingle_sets(sets):
    return ShingleSets(
        np.concatenate([sorted(tokens) for tokens in sets]),
        lengths_to_offsets(list(map(len, sets))),
    )


def collect_similar_pairs(sets, is_left, is_right, threshold):
    batches = find_similar_pairs(
        to_shingle_sets(sets), np.array(is_left), np.array(is_right), threshold
    )
    return sorted(
        tuple(sorted(pair))
        for left, right in batches
        for pair in zip(left.tolist(), right.tolist())
    )


def brute_force_similarity_join(rows, similarity):
    def get_shingles(text):
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - similarity.words + 1, bool(words)))
        return {tuple(words[start : start + similarity.words]) for start in starts}

    def is_similar(left, right):
        return bool(sets[left]) and len(
            sets[left] & sets[right]
        ) >= similarity.ratio * len(sets[left] | sets[right])

    ids = [row[0] for row in rows]
    sets = [get_shingles(row[1]) for row in rows]
    components = brute_force_components(ids, is_similar)
    return [
        (doc_id, len(shingles), component_id, degree)
        for doc_id, shingles, (degree, component_id) in zip(ids, sets, components)
    ]


def make_edge_case_rows():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(200)]
    lines = [generate_text(("line", i), 15) for i in range(7)]
    texts = [
        None,
        None,
        "",
        " \n",
        "One",
        "one\t",
        "one two",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
        "a\u00a0b",
        "a b",
    ]
    texts += [" ".join(words[:length]) for length in (19, 20, 23, 24)]
    texts += [" ".join(words[start : start + 100]) for start in range(30, 100, 6)]
    texts += [
        replace_random_words(generate_text("crowd", 150), i, i % 5) for i in range(90)
    ]
    texts += [" ".join(rng.sample(lines, rng.randint(3, 7))) for _ in range(50)]
    texts += [f"{lines[0]} {generate_text(i, rng.randint(1, 40))}" for i in range(60)]
    texts += [
        generate_text("long", 6000),
        replace_random_words(generate_text("long", 6000), 0, 60),
        generate_text("long", 3000) + generate_text("tail", 3000),
    ]
    rows = [
        (doc_id, text, "x", 0)
        for doc_id, text in zip(rng.sample(range(1000), len(texts)), texts)
    ]
    return [*rows, rows[40], (None, "ONE", "x", 0), (None, "without an id", "x", 0)]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 30), st.sets(st.integers(1, 40), max_size=4), st.booleans()
        ),
        min_size=1,
        max_size=25,
    ),
    st.sampled_from(
        [Fraction(1, 10), Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
    ),
)
def test_similar_pairs_match_brute_force(set_specs, threshold):
    sets = [set(range(size)) ^ changes for size, changes, _ in set_specs]
    sides = [side for *_, side in set_specs]
    pairs = combinations(range(len(sets)), 2)
    expected = [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert (
        collect_similar_pairs(sets, [True] * len(sets), [True] * len(sets), threshold)
        == expected
    )
    cross_side_pairs = [(a, b) for a, b in expected if sides[a] != sides[b]]
    assert (
        collect_similar_pairs(sets, sides, [not side for side in sides], threshold)
        == cross_side_pairs
    )


def test_near_duplicates_reuse_leader_probe_results(monkeypatch):
    probed_ids, original_probe = [], SkipIndex.probe
    monkeypatch.setattr(
        SkipIndex,
        "probe",
        lambda index, *args: probed_ids.append(args[0]) or original_probe(index, *args),
    )
    sets = [set(range(100)) ^ {i % 100, 1000 + i} for i in range(300)]
    assert (
        len(collect_similar_pairs(sets, [True] * 300, [True] * 300, Fraction(17, 20)))
        == 300 * 299 // 2
    )
    assert set(probed_ids) == {0}


def test_probe_applies_positional_filter():
    # The first two sets share only tokens 0 and 1, the rarest in the first set but the most frequent in the second.
    sets = [set(range(10)), {0, 1, *range(20, 28)}, *[set(range(2, 10))] * 2]
    assert SkipIndex(to_shingle_sets(sets)).probe(0, Fraction(4, 5)).tolist() == [2, 3]


@pytest.mark.parametrize(
    ("similarity", "limits"),
    [
        (SimilarityConfig(4, 0.85), {}),
        (SimilarityConfig(), {"MAX_RECURRING": 20}),
        (SimilarityConfig(), {"MAX_FAMILIES_IN_LIST": 2}),
    ],
)
def test_links_and_components_are_exact_regardless_of_tuning_limits(
    spark, monkeypatch, similarity, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(jaccard, name, limit)
    rows = make_edge_case_rows()
    result_df = find_near_duplicates(
        create_dataframe(spark, SCHEMA, rows),
        similarity,
        block_shingles=3000,
        count_links=True,
    )
    assert_same_rows(result_df.collect(), brute_force_similarity_join(rows, similarity))


def test_spanning_forest_preserves_components(spark):
    # With up to ten edits, a copy may have many neighbours, just one, or none.
    rows = make_edge_case_rows() + [
        (1000 + i, replace_random_words(generate_text("star", 300), i, i % 11), "x", 0)
        for i in range(150)
    ]
    result_df = find_near_duplicates(
        create_dataframe(spark, SCHEMA, rows),
        SimilarityConfig(4, 0.85),
        block_shingles=6000,
    )
    assert_same_rows(
        result_df.collect(),
        [
            row[:3]
            for row in brute_force_similarity_join(rows, SimilarityConfig(4, 0.85))
        ],
    )


@pytest.mark.parametrize(
    "edits",
    [(1, 2, 3), (5, 6, 7), (1, 2, 12)],
    ids=["all linked", "a star", "with strays"],
)
def test_tile_rows_scale_linearly_with_near_duplicate_cluster_size(
    spark, monkeypatch, edits
):
    def count_and_compare(tiles_df, texts_df, similarity):
        tile_row_counts.append(tiles_df.count())
        return original_compare(tiles_df, texts_df, similarity)

    tile_row_counts = []
    original_compare = jaccard._compare
    monkeypatch.setattr(jaccard, "_compare", count_and_compare)
    base_text = generate_text("crowd", 400)
    texts = [
        base_text,
        *(replace_random_words(base_text, i, edits[i % 3]) for i in range(3000)),
    ]
    docs_df = create_dataframe(spark, "doc_id long, text string", enumerate(texts))
    result_df = find_near_duplicates(
        docs_df, SimilarityConfig(4, 0.85), block_shingles=40_000
    )
    assert result_df.where("component_id = 0").count() >= (
        3001 if max(edits) < 9 else 2001
    )
    # Comparing all pairs of the 30 blocks would need 30 tile rows per text.
    assert sum(tile_row_counts) < 6 * len(texts)


def test_text_duplicates_job_matches_brute_force(spark, small_books):
    rows = spark.read.parquet(f"{small_books}/documents.parquet").collect()
    expected = brute_force_similarity_join(rows, SimilarityConfig(4, 0.85))
    assert_same_rows(
        text_duplicates(spark, small_books).collect(), [row[:3] for row in expected]
    )


def test_deduplication_keeps_one_full_row_per_component(spark):
    text = generate_text(1, 200)
    retained_rows = [
        (1, replace_random_words(text, 1, 1)),
        (4, "short"),
        (5, None),
        (5, None),
        (6, ""),
        (None, "no id"),
        (4, "same id"),
    ]
    duplicate_rows = [
        (2, text),
        (3, text),
        (None, text),
        (4, "short"),
        (9, "SHORT "),
        (None, "no id"),
    ]
    result_df = drop_near_duplicates(
        create_dataframe(
            spark, SCHEMA, [(*row, "x", 0) for row in duplicate_rows + retained_rows]
        )
    )
    assert_same_rows(result_df.collect(), [(*row, "x", 0) for row in retained_rows])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_dataframe(spark, SCHEMA, [])).collect() == []


def test_frequent_shingle_missing_from_ordering_is_aggregated_once_per_chunk():
    batch = pa.record_batch(
        {
            "text": [
                replace_random_words(generate_text("crowd", 200), i, 1)
                for i in range(500)
            ]
        }
    )
    empty_ordering = SimpleNamespace(
        value=pa.table(dict.fromkeys(["shingle", "leader"], pa.array([], pa.int64())))
    )
    [entries] = jaccard._iter_prefix_entries(
        [batch], empty_ordering, SimilarityConfig()
    )
    entries = entries.to_pandas()
    posting_counts = entries.groupby("shingle").shingle.transform("size")
    assert posting_counts.max() > 300 and entries.is_shared.equals(posting_counts > 1)
    assert sorted(entries.shingle[entries.leader.isna()]) == sorted(
        set(entries.shingle)
    )
