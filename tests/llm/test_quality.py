"""Tests for the additive model on known functions and the quality classifier on held-out and edge-case texts."""

import math
import re
from collections import Counter
from string import whitespace
from unicodedata import category

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from cashtide.llm.additive import BoostingParams, fit_additive
from cashtide.llm.arrays import sigmoid
from cashtide.llm.frames import sample_labelled_documents
from cashtide.llm.jobs import quality_scores
from cashtide.llm.quality import FEATURES, fit_quality, extract_features, score_quality
from tests.compare import collect_sorted_rows
from tests.llm.corpus import create_dataframe, generate_text

DOCS = "doc_id long, text string, label string, score string"
LABELS = "doc_id long, label int"


def test_additive_model_recovers_nonlinear_effect():
    rng = np.random.default_rng(0)
    features = rng.uniform(-2, 2, (20_000, 3))
    true_probs = sigmoid(features[:, 0] ** 2 - 1.5 + features[:, 1])
    model = fit_additive(
        features,
        (rng.random(len(true_probs)) < true_probs).astype(int),
        BoostingParams(pairs=0),
    )
    assert np.abs(model.probabilities(features) - true_probs).mean() < 0.025


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(1).uniform(-1, 1, (6000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)
    main_effects_model, pairwise_model = (
        fit_additive(features[:3000], labels[:3000], BoostingParams(pairs=pairs))
        for pairs in (0, 1)
    )
    assert [term for term in pairwise_model.tables if len(term) == 2] == [(1, 3)]
    assert (
        np.mean(
            (main_effects_model.probabilities(features[3000:]) > 0.5) == labels[3000:]
        )
        < 0.6
    )
    assert (
        np.mean((pairwise_model.probabilities(features[3000:]) > 0.5) == labels[3000:])
        > 0.95
    )


def test_logit_is_intercept_plus_term_contributions():
    features = np.random.default_rng(2).integers(9, size=(500, 4)) * 1.0
    model = fit_additive(
        features, (features[:, 0] > features[:, 1]).astype(int), BoostingParams(pairs=2)
    )
    for row, probability in zip(features, model.probabilities(features)):
        bins = [
            sum(edge < value for edge in edges)
            for value, edges in zip(row, model.edges)
        ]
        contributions = (
            table[tuple(bins[feature] for feature in term)]
            for term, table in model.tables.items()
        )
        assert probability == pytest.approx(
            1 / (1 + math.exp(-model.intercept - sum(contributions)))
        )


def test_duplicated_document_is_sampled_once(spark):
    docs = spark.range(5000).selectExpr("least(id, 9) AS doc_id", "'text' AS text")
    sample_df = sample_labelled_documents(
        docs, spark.range(10).selectExpr("id AS doc_id", "1 AS label"), limit=10
    )
    assert collect_sorted_rows(sample_df, "doc_id") == [
        (doc_id,) for doc_id in range(10)
    ]


def compute_batch_metrics(texts):
    return pa.table(extract_features(pa.array(texts, pa.string()))).to_pylist()


def reference_text_metrics(text):
    category_counts = Counter(
        "Z" if c in whitespace else "Lu" if category(c) == "Lu" else category(c)[0]
        for c in text
    )
    words = re.findall(r"\S+", text, re.ASCII)
    letter_count = category_counts["L"] + category_counts["Lu"]
    lines = [
        line.strip(whitespace) for line in text.split("\n") if line.strip(whitespace)
    ]
    bigrams = list(zip(words, words[1:]))
    ratios = {
        "words": (len(words), 1),
        "mean_word_length": (len(text) - category_counts["Z"], len(words)),
        "longest_word": (max(map(len, words), default=0), 1),
        "letter_share": (letter_count, len(text)),
        "upper_case_share": (category_counts["Lu"], letter_count),
        "digit_share": (category_counts["N"], len(text)),
        "space_share": (category_counts["Z"], len(text)),
        "punctuation_share": (category_counts["P"], len(text)),
        "symbol_share": (category_counts["S"] + category_counts["C"], len(text)),
        "sentences_per_word": (sum(c in ".!?。" for c in text), len(words)),
        "distinct_word_share": (len(set(words)), len(words)),
        "top_word_share": (max(map(words.count, words), default=0), len(words)),
        "repeated_pair_share": (len(bigrams) - len(set(bigrams)), len(bigrams)),
        "mean_line_length": (sum(map(len, lines)), len(lines)),
        "short_line_share": (sum(len(line) < 30 for line in lines), len(lines)),
        "finished_line_share": (sum(line[-1] in ".!?。" for line in lines), len(lines)),
        "repeated_line_share": (len(lines) - len(set(lines)), len(lines)),
        "compressed_share": (
            len(zstandard.compress(text.encode(), 1)),
            len(text.encode()),
        ),
    }
    return {
        name: numerator / denominator if denominator else 0
        for name, (numerator, denominator) in ratios.items()
    }


TEXT_FRAGMENTS = st.sampled_from(
    ["a", "É", "long" * 8, "7", "$", ".", "。", "😀", " ", "\xa0", "\n", "\r\n", "\0"]
)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.lists(TEXT_FRAGMENTS, max_size=60).map("".join),
        min_size=1,
    )
)
def test_batch_metrics_match_per_text_reference(texts):
    assert compute_batch_metrics(texts) == [
        reference_text_metrics(text or "") for text in texts
    ]


def test_metrics_for_short_and_empty_texts():
    metrics, empty_metrics = compute_batch_metrics(["Ab ab.\n\nAb ab.\n12 $", ""])
    expected = {
        "words": 6,
        "upper_case_share": 2 / 8,
        "repeated_line_share": 1 / 3,
        "repeated_pair_share": 1 / 5,
    }
    assert tuple(metrics) == FEATURES and expected.items() <= metrics.items()
    assert set(empty_metrics.values()) == {0}


def test_edge_case_scores_depend_only_on_full_text(spark):
    def degrade_text(text):
        return text.upper().replace(" ", "!! ")

    train_texts = [
        (degrade_text if i % 2 else str)(generate_text(i, 20 + i)) for i in range(120)
    ]
    labels = [
        *((i, 1 - i % 2) for i in range(120)),
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
        (999, 0),
    ]
    test_texts = [
        None,
        "",
        generate_text("new", 70),
        generate_text("new", 70),
        generate_text("head", 500) + degrade_text(generate_text("rest", 50_000)),
    ]
    docs = create_dataframe(
        spark,
        DOCS,
        [
            (*row, "own", "own")
            for row in [*enumerate(train_texts + test_texts), (None, "x")]
        ],
    )
    scored_rows = score_quality(
        docs,
        fit_quality(docs, create_dataframe(spark, LABELS, labels), max_examples=100),
    ).collect()
    null_score, empty_score, good_score, duplicate_score, bad_score = (
        row.score
        for row in sorted(row for row in scored_rows if (row.doc_id or 0) >= 120)
    )
    assert len(scored_rows) == 126 and {row.label for row in scored_rows} == {"own"}
    assert (
        0 <= null_score == empty_score <= 1
        and good_score == duplicate_score > 0.8
        and bad_score < 0.3
    )


def test_handles_empty_training_and_scoring_input(spark):
    empty_df = create_dataframe(spark, DOCS, [])
    model = fit_quality(empty_df, create_dataframe(spark, LABELS, []))
    assert collect_sorted_rows(
        score_quality(create_dataframe(spark, "text string", [("word",)]), model)
    ) == [("word", 0.5)]
    assert score_quality(empty_df, model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, sample_books, tmp_path):
    labels_df = spark.read.parquet(f"{sample_books}/labels.parquet")
    scored_df = quality_scores(spark, sample_books)
    held_out = scored_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert (held_out.predicted == held_out.quality).mean() > 0.95
    assert held_out.score.mean() == pytest.approx(held_out.quality.mean(), abs=0.05)

    (tmp_path / "documents.parquet").symlink_to(f"{sample_books}/documents.parquet")
    flip_held_out_expr = (
        "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels_df.selectExpr("doc_id", flip_held_out_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_sorted_rows(
        quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scored_df)
