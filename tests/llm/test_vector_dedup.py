"""Test LSH near-duplicate search against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cashtide.llm.arrays import rebatch_by_key
from cashtide.llm.jobs import embedding_duplicates
from cashtide.llm.sketches import decode_sketches, may_be_within_angle, encode_sketches
from cashtide.llm.stable_hash import PStableLsh, estimate_collision_probabilities
from cashtide.llm.vector_dedup import find_near_duplicate_vectors
from cashtide.llm.vectors import get_matrix_width
from tests.compare import assert_same_rows
from tests.llm.corpus import create_dataframe, brute_force_components

SCHEMA = "vec_id long, embedding array<double>"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(unit_vectors, cosine, rng):
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("vectors", [100, 10**5, 10**8])
def test_pairs_at_threshold_meet_target_recall_at_any_dataset_size(vectors):
    rng = np.random.default_rng(0)
    lsh = PStableLsh.tuned(vectors, 64, 0.9, recall=0.99, bucket_size=512)
    unit_vectors = normalize(rng.standard_normal((2000, 64)))
    buckets = lsh.buckets(unit_vectors)
    assert (buckets == lsh.buckets(rotate_to_cosine(unit_vectors, 0.9, rng))).any(
        axis=1
    ).mean() > 0.975
    assert (buckets[1:] == buckets[:-1]).mean() < 3 * 512 / vectors


@pytest.mark.parametrize("vectors", [10**5, 10**6, 10**7])
def test_buckets_stay_small_for_anisotropic_vectors(vectors):
    rng = np.random.default_rng(0)
    # These vectors have a pairwise cosine similarity of about 0.6.
    sample, unit_vectors = rotate_to_cosine(
        np.tile(normalize(np.ones(64)), (2, 1500, 1)), math.sqrt(0.6), rng
    )
    lsh = PStableLsh.tuned(
        vectors, 64, 0.9, recall=0.99, bucket_size=512, sample=sample
    )
    buckets = lsh.buckets(unit_vectors)
    assert (buckets == lsh.buckets(rotate_to_cosine(unit_vectors, 0.9, rng))).any(
        axis=1
    ).mean() > 0.975
    mean_collisions = np.mean(
        [
            (np.unique(table, return_counts=True)[1] ** 2).sum() - 1500
            for table in buckets.T
        ]
    )
    assert vectors * mean_collisions / (1500 * 1499) < 2 * 512


def find_bucket_collisions(lsh, left_vectors, right_vectors):
    """Return whether the two vectors share a bucket, for each pair and hash table."""
    left, right = (
        lsh.buckets(vectors).reshape(len(vectors), lsh.tables, -1)
        for vectors in (left_vectors, right_vectors)
    )
    return (left[..., None] == right[..., None, :]).any(axis=(2, 3))


@pytest.mark.parametrize("mean_cosine", [0, 0.6])
@pytest.mark.parametrize("vectors", [10**5, 10**7])
def test_multiprobe_meets_target_recall_with_fewer_tables_and_small_buckets(
    vectors, mean_cosine
):
    rng = np.random.default_rng(0)
    sample, unit_vectors = rotate_to_cosine(
        np.tile(normalize(np.ones(64)), (2, 1500, 1)), math.sqrt(mean_cosine), rng
    )
    baseline, multiprobe = (
        PStableLsh.tuned(vectors, 64, 0.9, 0.99, 512, sample, probes)
        for probes in (0, 3)
    )
    assert multiprobe.tables <= baseline.tables / 3
    assert (
        find_bucket_collisions(
            multiprobe, unit_vectors, rotate_to_cosine(unit_vectors, 0.9, rng)
        )
        .any(axis=1)
        .mean()
        > 0.975
    )
    tables = np.hsplit(multiprobe.buckets(unit_vectors), multiprobe.tables)
    mean_collisions = np.mean(
        [
            (np.unique(table, return_counts=True)[1] ** 2).sum() / table.size - 1
            for table in tables
        ]
    )
    assert vectors * mean_collisions / 1499 < 2 * 512


@pytest.mark.parametrize("probes", [0, 1, 3, 12])
def test_per_table_collision_probability_matches_estimate(probes):
    rng = np.random.default_rng(probes)
    lsh = PStableLsh(64, 60, 12, 4 * math.sqrt(0.2), probes)
    unit_vectors = normalize(rng.standard_normal((1000, 64)))
    measured = find_bucket_collisions(
        lsh, unit_vectors, rotate_to_cosine(unit_vectors, 0.9, rng)
    ).mean()
    assert 0.95 < measured / estimate_collision_probabilities(4, probes)[11] < 1.15


def test_pair_colliding_in_multiple_buckets_is_emitted_once():
    unit_vectors = rotate_to_cosine(
        np.tile(normalize(np.ones(16)), (60, 1)), 0.9, np.random.default_rng(0)
    )
    lsh = PStableLsh(16, 3, 6, 1.5, probes=3)
    collisions = Counter()
    emitted = Counter()
    for table, keys in enumerate(np.hsplit(lsh.buckets(unit_vectors), lsh.tables)):
        for bucket in np.unique(keys):
            members = np.flatnonzero((keys == bucket).any(axis=1))
            left, right = members[np.array(np.triu_indices(len(members), 1))]
            collisions.update(zip(left, right))
            emitted.update(
                zip(*lsh.first_meetings(unit_vectors, left, right, table, bucket))
            )
    assert max(collisions.values()) > lsh.tables and emitted == dict.fromkeys(
        collisions, 1
    )


@pytest.mark.parametrize("dimensions", [2, 17, 64, 768])
def test_sketches_never_prune_pairs_at_threshold(dimensions):
    rng = np.random.default_rng(dimensions)
    gaussian = rng.standard_normal((200, dimensions))
    heavy_tailed = rng.standard_cauchy((200, dimensions))
    unit_vectors = normalize(
        np.vstack([gaussian, heavy_tailed, np.eye(dimensions)[:2]])
    )
    for pair in np.stack(
        [unit_vectors, rotate_to_cosine(unit_vectors, 0.9, rng)], axis=1
    ):
        sketches, error_bounds = encode_sketches(pair)
        assert may_be_within_angle(
            math.acos(0.9), decode_sketches(sketches), error_bounds
        ).all()


def test_sketches_prune_dissimilar_pairs():
    sketches, error_bounds = encode_sketches(
        normalize(np.random.default_rng(0).standard_normal((1000, 64)))
    )
    assert (
        may_be_within_angle(
            math.acos(0.9), decode_sketches(sketches), error_bounds
        ).sum()
        == 1000
    )


def test_rebatching_keeps_equal_keys_in_one_batch():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [1, 2], [], [2], [2, 3, 4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, ["key"])] == [
        [1, 1, 1],
        [2, 2, 2, 3],
        [4],
    ]


def test_default_settings_find_pairs_just_above_the_threshold_in_any_number_of_passes(
    spark,
):
    rng = np.random.default_rng(2)
    unit_vectors = normalize(rng.standard_normal((1500, 64)))
    embeddings = create_dataframe(
        spark,
        SCHEMA,
        enumerate(
            np.vstack(
                [unit_vectors, rotate_to_cosine(unit_vectors, 0.901, rng)]
            ).tolist()
        ),
    )
    result = find_near_duplicate_vectors(embeddings).collect()
    assert all(
        (row.n_links, row.component_id) in [(1, row.vec_id % 1500), (0, row.vec_id)]
        for row in result
    )
    assert np.mean([row.n_links for row in result]) > 0.975
    assert_same_rows(
        find_near_duplicate_vectors(embeddings, tables_per_pass=100).collect(), result
    )


def test_clusters_chains_and_duplicates_are_counted_once_across_tables_and_tiles(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = np.random.default_rng(1)
    unrelated = normalize(rng.standard_normal((150, 32)))
    tight_cluster, loose_cluster = (
        rotate_to_cosine(np.tile(unrelated[0], (70, 1)), cosine, rng)
        for cosine in (0.995, 0.94)
    )
    chain = [unrelated[1]]
    for _ in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.92, rng))
    near_misses = rotate_to_cosine(unrelated[2:40], 0.899, rng)
    vectors = np.vstack(
        [
            unrelated,
            tight_cluster,
            loose_cluster,
            chain,
            near_misses,
            tight_cluster[:5],
            3 * loose_cluster[:5],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    cosines = normalize(vectors) @ normalize(vectors).T
    expected = brute_force_components(ids, lambda i, j: cosines[i, j] >= 0.9)
    result = find_near_duplicate_vectors(
        create_dataframe(spark, SCHEMA, zip(ids, vectors.tolist())),
        recall=0.999999,
        block_size=40,
    )
    assert_same_rows(
        result.collect(),
        [
            (vec_id, n_links, component_id, vec_id == component_id)
            for vec_id, (n_links, component_id) in zip(ids, expected)
        ],
    )


def test_handles_edge_case_vectors_and_pair_exactly_at_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 100),
        (1, [1.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (3, [0.0, 1e300]),
        (4, [0.0, 1e-300]),
    ]
    rows += [(5, [0.0, 0.0, -1.0]), (5, [0.0, 0.0, -1.0]), (None, [0.0, 0.0, -2.0])]
    embeddings = create_dataframe(
        spark, f"{SCHEMA}, node int, kept string", [(*row, 0, "") for row in rows]
    )
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
        (None, 2, 5, False),
    ]
    expected += [(5, 2, 5, True)] * 2 + [
        (vec_id, 0, vec_id, True) for vec_id in range(100, 112)
    ]
    assert_same_rows(
        find_near_duplicate_vectors(embeddings, recall=0.9999).collect(), expected
    )


def test_oversized_vectors_are_compared_in_full_without_increasing_matrix_width(spark):
    unit_vectors = normalize(
        np.random.default_rng(3).standard_normal((500, 64))
    ).tolist()
    padding = [0.0] * 100_000
    oversized = [
        unit_vectors[0] + padding + [0.4],
        unit_vectors[1] + padding + [0.5],
        padding + [1.0, 0.0],
        padding + [1.0, 0.1],
        padding + [0.0, 1.0],
    ]
    embeddings = create_dataframe(spark, SCHEMA, enumerate(unit_vectors + oversized))
    assert get_matrix_width(embeddings, "embedding") == 64
    linked = (
        find_near_duplicate_vectors(embeddings, recall=0.9999)
        .where("n_links > 0")
        .select("vec_id", "component_id")
    )
    assert sorted(linked.collect()) == [(0, 0), (500, 0), (502, 502), (503, 502)]


def test_job_finds_near_duplicates_injected_into_sample_embeddings(
    spark, small_books, tmp_path
):
    sample = spark.read.parquet(f"{small_books}/embeddings.parquet").select(
        "vec_id", "embedding"
    )
    duplicates = sample.where("vec_id < 20").selectExpr(
        "vec_id + 10000", "transform(embedding, x -> float(3 * x + 0.01))"
    )
    sample.union(duplicates).write.parquet(f"{tmp_path}/embeddings.parquet")
    dropped = embedding_duplicates(spark, str(tmp_path)).where("NOT kept")
    assert sorted(dropped.collect()) == [
        (10_000 + vec_id, 1, vec_id, False) for vec_id in range(20)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(create_dataframe(spark, SCHEMA, [])).collect() == []
    )
