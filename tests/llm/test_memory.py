"""Tests that corpus pipeline stages limit executor off-heap memory usage. All texts and terms are synthetic."""

import os
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from cashtide.llm import block_max
from cashtide.llm.arrays import take_runs
from cashtide.llm.block_max import BlockMaxIndex, SparseQueries
from cashtide.llm.language import identify_language
from cashtide.llm.neighbours import ExampleIndex, find_nearest_examples
from cashtide.llm.terms import TermCounts
from cashtide.llm.tokens import BatchEncoder
from cashtide.llm.toxicity import fit_toxicity
from tests.llm.corpus import create_dataframe, generate_text

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def measure_peak_memory(func):
    """Call func and return its result and the peak bytes allocated by Python and NumPy."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def generate_term_counts(texts, terms_per_text, vocab_size):
    rng = np.random.default_rng(0)
    terms = np.concatenate(
        [rng.choice(vocab_size, terms_per_text, replace=False) for _ in range(texts)],
        dtype=np.int32,
    )
    return TermCounts(
        terms,
        rng.integers(1, 4, len(terms), np.int32),
        np.arange(texts + 1) * terms_per_text,
    )


def test_encoding_does_not_allocate_per_token_index():
    encoder = BatchEncoder(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
            encoding="utf-8"
        )
    )
    texts = pa.array([generate_text(i, 500, "cc") for i in range(200)])
    (ids, _), peak_bytes = measure_peak_memory(lambda: encoder.encode(texts))
    assert peak_bytes < 2 * ids.nbytes


@pytest.mark.parametrize("chosen", [[], [1], [2, 0, 1, 2]])
def test_take_runs_handles_empty_and_repeated_runs(chosen):
    runs = [[7, 8], [], [9]]
    values, offsets = take_runs(
        np.array(sum(runs, []), np.uint32),
        np.array([0, 2, 2, 3]),
        np.array(chosen, np.int32),
    )
    assert [
        values[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == [runs[i] for i in chosen]


def test_index_build_peak_memory_is_under_twice_postings_size():
    counts = generate_term_counts(8000, 250, 20_000)
    _, peak_bytes = measure_peak_memory(lambda: BlockMaxIndex(counts, np.ones(20_000)))
    assert peak_bytes < 2 * (counts.terms.nbytes + counts.counts.nbytes)


@pytest.mark.parametrize("postings", [1, 100])
def test_search_results_are_independent_of_index_build_batch_size(
    monkeypatch, postings
):
    counts = generate_term_counts(200, 12, 60)
    weights = np.linspace(0.5, 3, 60)

    def build_and_search():
        queries = SparseQueries(counts.owners, counts.terms, weights[counts.terms])
        return [
            column.tolist()
            for column in BlockMaxIndex(counts, weights, 5).nearest(
                queries, np.zeros(200), 7
            )
        ]

    expected = build_and_search()
    monkeypatch.setattr(block_max, "_POSTINGS_PER_STEP", postings)
    assert build_and_search() == expected


def test_shards_are_stored_in_small_chunks_readable_in_any_order(spark):
    docs = create_dataframe(
        spark,
        "doc_id long, text string",
        [(i, generate_text(i, 200)) for i in range(200)],
    )
    index = fit_toxicity(
        docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS label")
    ).index
    max_chunk_bytes, total_bytes = index.shards.selectExpr(
        "max(length(content))", "sum(length(content))"
    ).first()
    assert max_chunk_bytes <= 8192 < total_bytes / 10
    assert [
        [len(shard.value.doc_ids) for shard in shards] for shards in index.passes
    ] == [[100, 100]]

    reordered_index = ExampleIndex(
        index.weights, index.shards.orderBy("content"), index.shards_per_pass
    )
    nearest = [
        row.neighbours[0]
        for row in find_nearest_examples(docs, reordered_index, 1).collect()
    ]
    assert {
        neighbour.doc_id: neighbour.cosine for neighbour in nearest
    } == pytest.approx(dict.fromkeys(range(200), 1))


@pytest.mark.parametrize(("own_limit", "megabytes"), [(None, 8), ("1m", 1)])
def test_language_identification_limits_arrow_batch_size_at_execution(
    spark, own_limit, megabytes
):
    session = spark.newSession()
    if own_limit:
        session.conf.set(MAX_BATCH_BYTES_KEY, own_limit)
    docs = session.range(0, 200, 1, 1).selectExpr(
        "concat(id, repeat(' kari', 20000)) AS text"
    )
    texts_df = identify_language(docs, {"aa": b" kari "}).select("text").coalesce(1)
    sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    assert max(row.n for row in sizes_df.collect()) == pytest.approx(
        megabytes * 1024**2, abs=110_000
    )
