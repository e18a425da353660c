"""Test line deduplication against a reference implementation that counts every line."""

import random
from collections import Counter

import pytest

from cashtide.llm.jobs import deduplicated_lines
from cashtide.llm.lines import drop_repeated_lines
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    assert_job_matches_reference,
    create_dataframe,
    generate_text,
)

SCHEMA = "doc_id long, text string, document string, lines int, `at` int, `a.b` int"


def reference_line_dedup(rows, min_documents, min_length):
    def normalise(line):
        return line.encode().strip().lower().decode()

    doc_freqs = Counter(
        line_key
        for _, text in set(rows)
        for line_key in set(map(normalise, (text or "").split("\n")))
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalise(line)) < min_length
            or doc_freqs[normalise(line)] < min_documents
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(("min_documents", "min_length"), [(3, 1), (2, 0), (10, 5)])
def test_line_deduplication_matches_reference_on_edge_cases(
    spark, many_slices, min_documents, min_length
):
    rng = random.Random(min_documents)
    line_pool = [
        "Menu",
        " mENU\r",
        "\vmenu\f\t",
        "menu ",
        "",
        " ",
        "Été A",
        "été a",
        "Été a",
        "x",
        "😀😀😀😀",
        "a  b",
    ]
    line_pool += [generate_text(i, 4) for i in range(30)]
    texts = [None, "", "\n", "menu", "menu\n", "only here\n" * 20]
    texts += [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 12))) for _ in range(70)
    ]
    texts.append("\n".join(f"menu\nline {i}" for i in range(100_000)))
    rows = [
        *enumerate(texts),
        *[(500, "a repeated row")] * 12,
        (None, "no id\nmenu"),
        (None, "no id"),
        (3, "no id"),
    ]
    docs_df = create_dataframe(spark, SCHEMA, [(*row, "own", 1, 2, 3) for row in rows])
    result_df = drop_repeated_lines(docs_df, min_documents, min_length)
    expected = reference_line_dedup(rows, min_documents, min_length)
    assert_same_rows(
        result_df.collect(), [(*row[:2], "own", 1, 2, 3, *row[2:]) for row in expected]
    )


def test_default_threshold_drops_lines_shared_by_ten_documents(spark):
    rows = [
        (doc_id, f"nine\nown {doc_id}\nTen" if doc_id else "ten", "")
        for doc_id in range(10)
    ]
    result_df = drop_repeated_lines(
        create_dataframe(spark, "doc_id long, text string, n_lines string", rows)
    )
    assert collect_sorted_rows(result_df) == [
        (0, "", 1, 1),
        *((doc_id, f"nine\nown {doc_id}", 3, 1) for doc_id in range(1, 10)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(create_dataframe(spark, SCHEMA, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_books):
    assert_job_matches_reference(spark, deduplicated_lines, "documents", sample_books)
