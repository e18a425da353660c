"""Tests that source mixing meets exact word targets, upsamples evenly and is independent of partitioning."""

from collections import Counter

import numpy as np
import pytest

from cashtide.llm.jobs import source_mix
from cashtide.llm.mixing import (
    POSITION_COLUMNS,
    assign_cyclic_weights,
    mix_sources,
    apply_mix,
    permute_index,
    count_sampled_words,
)
from cashtide.llm.packing import pack_documents
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import create_dataframe, generate_text, split_words
from tests.test_scale import get_query_plan

SCHEMA = "doc_id long, source string, text string, key string, size int"
SMALL_BLOCKS = {"block_words": 16, "shard_blocks": 25}
# The sources have 3000, 50, 0, 500 and 450 words.
ROWS = [
    (*row, "own key", -1)
    for row in [
        *((i, "Z", generate_text(i, 20)) for i in range(100)),
        (100, "Z", " ".join(f"w{i}" for i in range(1000))),
        (101, "a", f"\t{generate_text(101, 50)}\n"),
        *((102 + i, "blank", text) for i, text in enumerate([None, "", " \r\n"])),
        *[(105, "é", generate_text(105, 99) + " x\u00a0y")] * 5,
        *((None, None, generate_text(i, 45)) for i in range(10)),
    ]
]
# The weights are 1, 2, 3, 1, 2. Three sources are capped at three times their size; the other two split the remainder.
TARGETS = {"Z": 1250, "a": 150, "blank": 0, "é": 1250, None: 1350}


@pytest.fixture(scope="module")
def docs(spark):
    return create_dataframe(spark, SCHEMA, ROWS)


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3)), **SMALL_BLOCKS)


@pytest.fixture(scope="module")
def spans(mix):
    return mix.spans.collect()


def test_permute_index_is_bijective_and_uncorrelated_across_keys(spark):
    indices_df = spark.sql(
        "SELECT size, explode(sequence(0, size - 1)) AS index FROM VALUES 1, 2, 7, 1000 AS sizes(size)"
    )
    permuted = indices_df.selectExpr(
        "size", "index", *(permute_index("index", "size", key) for key in "12")
    ).collect()
    assert sorted((row[0], row[2]) for row in permuted) == sorted(
        row[:2] for row in permuted
    )
    assert (
        np.abs(
            np.corrcoef(np.array([row[1:] for row in permuted if row[0] == 1000]).T)
            - np.eye(3)
        ).max()
        < 0.1
    )


def test_sampled_word_counts_match_capped_targets(mix):
    result_df = count_sampled_words(mix)
    rows = result_df.collect()
    sampled_counts = Counter()
    assert_same_rows(
        [(row.doc_id, row.size) for row in rows],
        [(row[0], len(split_words(row[2]))) for row in ROWS],
    )
    for row in rows:
        sampled_counts[row.source] += row.taken
        epochs = row.target / max(row.source_size, 1)
        assert row.target == pytest.approx(TARGETS[row.source])
        assert np.floor(epochs) * row.size <= row.taken <= np.ceil(epochs) * row.size
    assert sampled_counts == TARGETS
    assert "Python" not in get_query_plan(result_df) and "Arrow" not in get_query_plan(
        result_df
    )


def test_slots_are_contiguous_and_shard_variance_matches_random_sampling(spans):
    words_per_slot = Counter()
    for span in sorted(spans, key=lambda span: (span.slot, span.offset)):
        assert (
            span.offset == words_per_slot[span.slot] and span.shard == span.slot // 25
        )
        words_per_slot[span.slot] += span.words
    assert (
        sorted(words_per_slot) == list(range(len(words_per_slot)))
        and max(words_per_slot.values()) == 16
    )
    assert sum(count < 16 for count in words_per_slot.values()) <= len(
        {(span.source, span.epoch) for span in spans}
    )
    assert len({(span.source, span.epoch, span.block) for span in spans}) == len(
        words_per_slot
    )
    slots_per_shard = Counter(
        shard
        for shard, _ in {
            (span.shard, span.slot) for span in spans if span.source == "Z"
        }
    )
    assert 1 < np.var([slots_per_shard[shard] for shard in range(10)]) < 15


def test_mixed_documents_contain_sampled_words(docs, mix, spans):
    mixed_df = apply_mix(docs, mix)
    word_counts = Counter()
    rows = mixed_df.collect()
    for row in rows:
        word_counts[row.source] += len(split_words(row.text))
    assert mixed_df.columns == docs.columns and word_counts == +Counter(TARGETS)
    assert [tuple(row) for row in rows if row.source == "a"] == [ROWS[101]] * 3
    sampled_indices = sorted(
        span.first_word + i
        for span in spans
        if span.doc_id == 100
        for i in range(span.words)
    )
    assert [split_words(row.text) for row in rows if row.doc_id == 100] == [
        [f"w{i}" for i in sampled_indices]
    ]


def test_position_columns_propagate_to_packed_pieces(docs, mix, spans):
    first_positions = {}
    for span in sorted(spans, key=lambda span: span.slot):
        first_positions.setdefault(
            (bytes(span.key), span.copy, span.epoch),
            (span.doc_id, span.epoch, span.shard, span.slot),
        )
    pieces_df = pack_documents(apply_mix(docs, mix, places=True), keep=POSITION_COLUMNS)
    assert_same_rows(
        pieces_df.where("piece = 0").select("doc_id", *POSITION_COLUMNS).collect(),
        first_positions.values(),
    )


def test_source_mix_job_matches_iterative_redistribution(spark, sample_books):
    sizes = Counter()
    for row in spark.read.parquet(f"{sample_books}/documents.parquet").collect():
        sizes[row.source] += len(split_words(row.text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets, excess = (
        {source: 1 + rank % 3 for rank, source in enumerate(sorted_sources)},
        Counter(),
        sizes.total(),
    )
    while excess:
        targets.update(
            {
                source: excess * weight / sum(weights.values())
                for source, weight in weights.items()
            }
        )
        overflow = {source: targets[source] - 3 * sizes[source] for source in weights}
        weights = {
            source: weight
            for source, weight in weights.items()
            if overflow[source] <= 0
        }
        targets.subtract(+Counter(overflow))
        excess = (+Counter(overflow)).total()
    source_totals = (
        source_mix(spark, sample_books)
        .groupBy("source", "source_size", "target")
        .sum("taken")
        .collect()
    )
    assert_same_rows(
        [row[:3] for row in source_totals],
        [(source, sizes[source], targets[source]) for source in sizes],
    )
    assert all(abs(row[3] - row.target) <= 0.5 for row in source_totals)


def test_mix_is_independent_of_row_order_and_partitioning(spark, spans, many_slices):
    shuffled_df = create_dataframe(spark, SCHEMA, ROWS[::-1]).repartition(5)
    assert_same_rows(
        mix_sources(
            shuffled_df, assign_cyclic_weights(shuffled_df, (1, 2, 3)), **SMALL_BLOCKS
        ).spans.collect(),
        spans,
    )


def test_unweighted_sources_are_excluded_even_when_others_are_exhausted(spark, docs):
    weights_df = create_dataframe(
        spark,
        "source string, weight double",
        [("a", 1.0), ("Z", None), ("é", 0.0), ("absent", 5.0)],
    )
    assert collect_sorted_rows(
        count_sampled_words(mix_sources(docs, weights_df)).where("taken > 0"),
        "doc_id",
        "taken",
    ) == [(101, 150)]


def test_empty_input_returns_empty_mix(spark):
    empty_df = create_dataframe(spark, SCHEMA, [])
    assert (
        count_sampled_words(
            mix_sources(empty_df, assign_cyclic_weights(empty_df, (1, 2, 3)))
        ).collect()
        == []
    )
