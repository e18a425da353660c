"""Tests that each corpus pipeline stage removes exactly the test rows it is meant to filter out."""

from collections import Counter

import pytest

import corpus_pipeline
from cashtide.session import list_folder, get_shared_folder
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    INSULTS,
    replace_random_words,
    create_dataframe,
    generate_text,
    split_words,
)

SCHEMA = f"{DOCUMENT_SCHEMA}, score string, accepted int, others int, key int"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def document(doc_id, text, lang="aa", source="web"):
    return doc_id, text, lang, source, text and len(text) or 0, "own", 1, 2, 3


CLEAN_DOCS = [
    document(i, generate_text(i, 60, lang), lang)
    for i, lang in enumerate(["aa", "bb"] * 100)
]
CLEAN_DOCS += [
    document(200, generate_text(200, 3000), source="books"),
    document(None, generate_text(201, 50), None, None),
]
UNREADABLE_DOCS = [
    document(300 + i, text, None)
    for i, text in enumerate([None, "", "12 34", "ελληνικό κείμενο"])
]
TOXIC_DOCS = [
    document(400 + i, f"{generate_text(-i - 1, 60)} {INSULTS[i % 2]}")
    for i in range(40)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    document(500, CLEAN_DOCS[2][1].upper()),
    document(501, replace_random_words(CLEAN_DOCS[200][1], 0, 20)),
]


def write_corpus(spark, corpus_dir, rows, labels):
    create_dataframe(spark, SCHEMA, rows).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_dataframe(spark, LABEL_SCHEMA, labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def run_and_capture_stage_inputs(spark, corpus_dir):
    """Run the pipeline and return each stage's input rows and the final output rows."""
    stage_inputs = {}

    def wrap_stage(name, stage):
        def run_stage(spark, docs, data_dir):
            assert docs.dtypes == create_dataframe(spark, SCHEMA, []).dtypes
            stage_inputs[name] = docs.collect()
            return stage(spark, docs, data_dir)

        return name, run_stage

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
        )
        return stage_inputs, corpus_pipeline.run(spark, corpus_dir).collect()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    labels = [(row[0], 1, 0) for row in CLEAN_DOCS] + [
        (row[0], 1, 1) for row in TOXIC_DOCS[:30]
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS + UNREADABLE_DOCS + TOXIC_DOCS + DUPLICATE_DOCS,
        labels,
    )


@pytest.fixture(scope="module")
def recorded(spark, corpus):
    return run_and_capture_stage_inputs(spark, corpus)


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        ("toxicity", CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS),
        ("near_duplicates", CLEAN_DOCS + DUPLICATE_DOCS),
        ("mixing", CLEAN_DOCS),
    ],
)
def test_filters_pass_expected_rows_downstream(recorded, stage, expected):
    assert_same_rows(recorded[0][stage], expected)


def test_mixing_stage_meets_source_targets(recorded):
    # Of 15,050 words, the null source is capped at 3 * 50; books and web split the remainder 1:2.
    mixed_rows = recorded[0]["packing"]
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row.source] += len(split_words(row.text))
    assert word_counts == {"books": 4967, "web": 9933, None: 150}
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    assert max(Counter(row.doc_id for row in mixed_rows).values()) == 3


def test_every_mixed_row_is_packed(recorded):
    stage_inputs, pieces = recorded
    first_piece_counts = Counter(piece.doc_id for piece in pieces if piece.piece == 0)
    assert first_piece_counts == Counter(row.doc_id for row in stage_inputs["packing"])
    assert (
        max(piece.offset + piece.length for piece in pieces) == 4096
        and max(piece.piece for piece in pieces) > 0
    )


def test_pieces_of_repeated_documents_have_unique_keys(recorded):
    stage_inputs, pieces = recorded
    assert len({(piece.document, piece.piece) for piece in pieces}) == len(pieces)
    assert len({(piece.document, piece.doc_id) for piece in pieces}) == len(
        stage_inputs["packing"]
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_unfiltered_input_in_isolation(spark, corpus, name):
    blank_rows = [
        document(600, None, None, None),
        document(601, ""),
        document(None, " \n"),
        document(601, ""),
    ]
    rows = [
        *blank_rows,
        *CLEAN_DOCS[:4],
        CLEAN_DOCS[0],
        document(602, generate_text(602, 30_000)),
        TOXIC_DOCS[-1],
    ]
    result = dict(corpus_pipeline.STAGES)[name](
        spark, create_dataframe(spark, SCHEMA, rows), corpus
    ).collect()
    if name == "mixing":
        assert_same_rows(result, rows[4:])
    elif name == "packing":
        assert Counter(piece.doc_id for piece in result if piece.piece == 0) == Counter(
            row[0] for row in rows
        )
        assert [
            piece.length for piece in result if piece.doc_id in (600, 601, None)
        ] == [1] * 4
    else:
        expected_by_stage = {
            "language": rows[4:],
            "toxicity": rows[:-1],
            "near_duplicates": rows[:8] + rows[9:],
        }
        assert_same_rows(result, expected_by_stage[name])


def test_empty_corpus_runs_all_stages_and_leaves_only_output_table(spark, tmp_path):
    def list_scratch_tables():
        return {
            name
            for name in list_folder(spark, get_shared_folder(spark))
            if name.startswith("scratch")
        }

    tables_before = list_scratch_tables()
    stage_inputs, pieces = run_and_capture_stage_inputs(
        spark, write_corpus(spark, tmp_path, [], [])
    )
    assert len(list_scratch_tables() - tables_before) == 1
    assert list(stage_inputs.values()) == [[]] * 5 and pieces == []
