"""Tests that sequence packing preserves all tokens, respects capacity limits and leaves little unused space."""

import math
import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cashtide.llm.jobs import packed_pieces
from cashtide.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from cashtide.llm.tokens import BatchEncoder
from tests.compare import assert_same_rows
from tests.llm.corpus import create_dataframe, generate_text

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "e\u0301 \u0301e ΟΔΟΣ İ",
    "it's 'll 12",
    "a<|endoftext|>b",
    "x\u00a0y\x1cz\x00",
    "漢字😀",
]
EDGE_CASE_TEXTS += ["ÄBC,. ß!! <|ENDOFTEXT|> J\u030c 5,"]


def read_tokenizer_json(name="word_bpe_49k"):
    return Path(os.environ["TOKENIZER_DIR"], f"{name}.json").read_text(encoding="utf-8")


def reference_token_chunks(rows, longest):
    tokenizer = Tokenizer.from_str(read_tokenizer_json())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), longest)):
            chunk = ids[start : start + longest]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_valid_sequences(placements, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    for lengths in sequences.values():
        assert np.less_equal(
            [sum(lengths), len(lengths), np.square(lengths).sum()], capacity.limits
        ).all()
    return len(sequences)


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_word_cache_does_not_change_token_ids(name):
    encoder = BatchEncoder(read_tokenizer_json(name), memory=50)
    tokenizer = Tokenizer.from_str(read_tokenizer_json(name))
    for batch in range(4):
        texts = (
            [
                *EDGE_CASE_TEXTS,
                generate_text(batch, 200),
                generate_text(batch, 30, "cc"),
            ]
            if batch
            else [None]
        )
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_encoder_matches_tokenizer_on_arbitrary_unicode():
    encoder = BatchEncoder(read_tokenizer_json())
    tokenizer = Tokenizer.from_str(read_tokenizer_json())

    @settings(deadline=None, max_examples=300)
    @given(
        st.text(
            st.sampled_from("aSsÉÿßİΣ'1,.!*~ \n\u00a0\u0301")
            | st.characters(codec="utf-8"),
            max_size=30,
        )
    )
    def assert_matches_tokenizer(text):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_matches_tokenizer()


@settings(deadline=None)
@given(st.lists(st.integers(1, 8), max_size=40), st.sampled_from(["dot", "norm"]))
def test_best_fit_respects_all_capacity_limits(lengths, rule):
    capacity = SequenceCapacity(
        tokens=12, documents=3, attention=70, weights=(1, 1, 1), rule=rule
    )
    count_valid_sequences(
        zip(*pack_best_fit(np.array(lengths, int), capacity), lengths), capacity
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 11), max_size=30), st.sampled_from(["dot", "norm"]))
def test_best_fit_matches_brute_force(lengths, rule):
    def utilisation(piece_lengths):
        return np.array(
            [
                sum(piece_lengths) / 16,
                len(piece_lengths) / 4,
                sum(length**2 for length in piece_lengths) / 128,
            ]
        )

    def placement_cost(piece_lengths, length):
        remaining = 1 - utilisation([*piece_lengths, length])
        return np.dot(
            (4, 1, 2),
            remaining * (utilisation([length]) if rule == "dot" else remaining),
        )

    sequences, expected = [], {}
    for piece, length in sorted(enumerate(lengths), key=lambda entry: -entry[1]):
        candidates = [
            i
            for i, sequence in enumerate(sequences)
            if (utilisation([*sequence, length]) <= 1).all()
        ]
        expected[piece] = min(
            candidates,
            key=lambda i: placement_cost(sequences[i], length),
            default=len(sequences),
        )
        sequences += [[]] * (expected[piece] == len(sequences))
        sequences[expected[piece]].append(length)
    sequence_ids = pack_best_fit(
        np.array(lengths, int),
        SequenceCapacity(16, 4, 128, weights=(4, 1, 2), rule=rule),
    )[0]
    assert dict(enumerate(sequence_ids)) == expected


@pytest.mark.parametrize("rule", ["dot", "norm"])
def test_weights_determine_best_fit_sequence(rule):
    # The 1-token piece fits in either [7] (3 tokens left, attention cost 49) or [4, 4] (2 tokens left, cost 32).
    def get_last_piece_sequence_id(weights):
        return pack_best_fit(
            np.array([7, 4, 4, 1]),
            SequenceCapacity(tokens=10, weights=weights, rule=rule),
        )[0][-1]

    assert [
        get_last_piece_sequence_id(weights)
        for weights in [(1, 0, 0), (0, 1, 0), (0, 0, 1)]
    ] == [1, 1, 0]
    assert pack_best_fit(np.array([6, 6, 1]), SequenceCapacity(tokens=10, rule=rule))[
        0
    ].tolist() == [0, 1, 0]


def test_preserves_tokens_of_edge_case_long_and_duplicate_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, generate_text(1, 30_000)),
        (21, "a " * 39),
        *[(22, "twice")] * 2,
    ]
    capacity = SequenceCapacity(tokens=64, documents=4, attention=1600)
    docs = create_dataframe(
        spark,
        "doc_id long, text string, length string, ids int",
        [(*row, "x", 0) for row in rows],
    )
    packed_df = pack_documents(docs, capacity=capacity, pool_tokens=20_000)
    pieces = packed_df.collect()
    assert_same_rows(
        [(*piece[:4], bytes(piece.ids)) for piece in pieces],
        reference_token_chunks(rows, longest=40),
    )
    count_valid_sequences(
        ((piece.sequence_id, piece.offset, piece.length) for piece in pieces), capacity
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )


def test_partial_sequences_are_repacked_across_tasks(spark):
    rows = [(i, "a " * random.Random(i).randrange(9)) for i in range(40)]
    assert (
        pack_documents(create_dataframe(spark, "doc_id long, text string", rows))
        .select("sequence_id")
        .distinct()
        .count()
        == 1
    )


def test_packing_job_applies_only_token_limit(spark, tmp_path):
    spark.range(20_000).selectExpr("id AS doc_id", "'' AS text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        packed_pieces(spark, str(tmp_path)).select("sequence_id").distinct().count()
        == 5
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            create_dataframe(spark, "doc_id long, text string", [])
        ).collect()
        == []
    )


def test_sample_corpus_packs_within_one_percent_of_lower_bound(spark, sample_books):
    docs = pq.read_table(f"{sample_books}/documents.parquet").to_pydict()
    pieces = packed_pieces(spark, sample_books).collect()
    rows = zip(docs["doc_id"], docs["text"])
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_token_chunks(rows, longest=4096)
    ]
    assert_same_rows([piece[:5] for piece in pieces], expected)
    num_sequences = count_valid_sequences(
        ((piece.sequence_id, piece.offset, piece.length) for piece in pieces),
        SequenceCapacity(),
    )
    assert num_sequences <= 1.01 * math.ceil(
        sum(piece.length for piece in pieces) / 4096
    )
