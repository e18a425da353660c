"""Tests for dual-tree maximum inner product search against a brute-force reference."""

import math

import numpy as np
import pytest

from cashtide.llm import search
from cashtide.llm.cover_tree import MAX_SCORE, NO_SCORE, CoverTree, DualTreeSearch
from cashtide.llm.jobs import nearest_embeddings
from cashtide.llm.search import quantise, top_inner_products
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import assert_job_matches_reference, create_dataframe

SCHEMA = "vec_id long, vector array<long>"


def generate_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    return rng.integers(-1000, 1000, (12, 8))[
        rng.integers(12, size=count)
    ] + rng.integers(-2, 3, (count, 8))


def brute_force_top_k(queries, data, k):
    for query_id, query in queries:
        candidates = list(data)
        if (query_id, query) in candidates:
            candidates.remove((query_id, query))
        scores = (
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        ranked = sorted(
            (-min(max(score, -MAX_SCORE), MAX_SCORE), vec_id)
            for score, vec_id in scores
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(np.arange(600), generate_clustered_vectors(600), leaf_size=4)
    assert sorted(tree.members(np.flatnonzero(tree.is_leaf))) == list(range(600))
    for node in np.flatnonzero(~tree.is_leaf)[:, None]:
        children = tree.children(node)
        distances = np.linalg.norm(
            tree.centres[children, None] - tree.centres[children], axis=2
        )
        assert (tree.centres[children[0]] == tree.centres[node]).all()
        assert (
            np.linalg.norm(
                tree.points[tree.members(node)] - tree.centres[node], axis=1
            ).max()
            <= tree.radii[node]
        )
        assert (
            distances[np.triu_indices(len(children), 1)].min()
            >= tree.radii[children].max()
        )


def test_search_on_clustered_data_is_exact_with_few_comparisons():
    ids = np.arange(3000)
    vectors = generate_clustered_vectors(3000)
    trees = CoverTree(ids[:60], vectors[:60], leaf_size=4), CoverTree(
        ids, vectors, leaf_size=16
    )
    result = DualTreeSearch(*trees, 5, np.full(60, NO_SCORE))
    expected = brute_force_top_k(
        [(None, vector) for vector in vectors[:60].tolist()],
        list(enumerate(vectors.tolist())),
        5,
    )
    assert list(zip(result.ids.flat, result.scores.flat)) == [
        hit[2:] for hit in expected
    ]
    assert result.compared < 0.15 * 60 * 3000


@pytest.mark.parametrize(
    ("dimensions", "spread", "k"), [(1, 1, 3), (2, 1000, 1), (3, 2, 200), (20, 50, 6)]
)
def test_large_query_batch_with_ties_matches_stable_sort(dimensions, spread, k):
    rng = np.random.default_rng(dimensions)
    queries, data = (
        rng.integers(-spread, spread + 1, (count, dimensions)) for count in (5000, 700)
    )
    trees = CoverTree(np.arange(5000), queries, leaf_radius=spread / 4), CoverTree(
        np.arange(700), data
    )
    result = DualTreeSearch(*trees, k, np.full(5000, NO_SCORE))
    assert (result.ids == np.argsort(-queries @ data.T, kind="stable")[:, :k]).all()


@pytest.mark.parametrize("count", [3000, 20_000])
def test_default_settings_prune_most_comparisons_on_clustered_data(spark, count):
    rng = np.random.default_rng(count)
    comparison_count = spark.sparkContext.accumulator(0)
    vectors = rng.integers(-200, 200, (100, 64))[rng.integers(100, size=count)]
    vectors += rng.integers(-4, 5, vectors.shape)
    vectors_df = create_dataframe(spark, SCHEMA, enumerate(vectors.tolist()))
    hits = sorted(
        top_inner_products(
            vectors_df.where("vec_id % 50 = 0"), vectors_df, compared=comparison_count
        ).collect()
    )
    scores = np.where(
        np.arange(count) == np.arange(0, count, 50)[:, None],
        -(2**62),
        vectors[::50] @ vectors.T,
    )
    assert [hit.vec_id for hit in hits] == np.argsort(-scores, kind="stable")[
        :, :5
    ].ravel().tolist()
    assert 0 < comparison_count.value < 0.2 * scores.size


def test_high_dimensional_outliers_do_not_force_padding_of_other_vectors(spark):
    rows = [
        *enumerate(generate_clustered_vectors(500).tolist()),
        (600, [9] * 100_000),
        (601, [0] * 99_999 + [10**7]),
        (602, [3] * 2000),
    ]
    vectors_df = create_dataframe(spark, SCHEMA, rows)
    assert [
        (split_df.count(), dimensions)
        for _, split_df, dimensions in search._split_by_dimension(
            vectors_df, vectors_df
        )
    ] == [
        (503, 8),
        (500, 8),
        (3, 100_000),
    ]
    hits_df = top_inner_products(vectors_df.where("vec_id >= 490"), vectors_df)
    assert_same_rows(hits_df.collect(), brute_force_top_k(rows[490:], rows, 5))


def test_cell_and_block_partitioning_preserves_hits_and_tie_order(spark):
    vectors = [
        *generate_clustered_vectors(400).tolist(),
        *[[900] * 8] * 200,
        *[[0] * 8] * 3,
    ]
    data = list(
        zip(np.random.default_rng(2).permutation(len(vectors)).tolist(), vectors)
    )
    hits_df = top_inner_products(
        create_dataframe(spark, SCHEMA, data[::2]),
        create_dataframe(spark, SCHEMA, data),
        k=4,
        block_size=40,
    )
    assert_same_rows(hits_df.collect(), brute_force_top_k(data[::2], data, 4))


def test_handles_edge_case_rows_score_overflow_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [2**31 + 1, 3]), (2, [2**31 - 1, -1]), (3, [-(2**62), 0])]
    valid_rows += [(4, [7]), (4, [7]), (4, [8]), (5, []), (-6, [1, 1, 1])]
    rows = [
        (*row, 0, "")
        for row in [*valid_rows, (None, [1, 1]), (7, None), (8, [1, None])]
    ]
    vectors_df = create_dataframe(spark, f"{SCHEMA}, cell int, score string", rows)
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, k=10).collect(),
        brute_force_top_k(valid_rows, valid_rows, 10),
    )


@pytest.mark.parametrize(
    ("queries", "data"), [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_returns_no_rows_without_candidate_pairs(spark, queries, data):
    assert (
        top_inner_products(
            create_dataframe(spark, SCHEMA, queries),
            create_dataframe(spark, SCHEMA, data),
        ).collect()
        == []
    )


def test_quantise_rounds_down_and_drops_null_and_non_finite_embeddings(spark):
    rows = enumerate([[0.5, -0.001], None, [None], [math.nan], [-math.inf]])
    assert collect_sorted_rows(
        quantise(create_dataframe(spark, "vec_id long, embedding array<float>", rows))
    ) == [(0, [128, -1])]


def test_nearest_embeddings_job_matches_reference(spark, sample_books):
    assert_job_matches_reference(spark, nearest_embeddings, "embeddings", sample_books)
