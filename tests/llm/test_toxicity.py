"""Test toxicity scores and evidence against brute-force k-NN, and the classifier on held-out and edge-case texts."""

import math
import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from cashtide.llm import emphasis, neighbours, toxicity
from cashtide.llm.arrays import lengths_to_offsets
from cashtide.llm.block_max import BlockMaxIndex, SparseQueries
from cashtide.llm.emphasis import telling_terms
from cashtide.llm.jobs import toxicity_scores
from cashtide.llm.terms import TermCounts, count_terms, sublinear_tf, term_hash
from cashtide.llm.toxicity import (
    NEAREST_DISTANCE,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    INSULTS,
    replace_random_words,
    create_dataframe,
    generate_text,
)

DOCS = "doc_id long, text string, label string, score string"
LABELS = "doc_id long, label int"
NO_STEMS = pa.array([], pa.int64())


def reference_knn_votes(texts, examples, term_boosts, k=7):
    """Yield each text's k-NN vote and its positive cosines with the (id, label, text) ``examples``, highest first."""

    def term_frequencies(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        stems = (
            f"{word[:prefix_len]}*"
            for word in words
            for prefix_len in (4, 5)
            if len(word) >= prefix_len
        )
        return Counter(
            [*words, *(stem for stem in stems if cached_hash(stem) in term_boosts)]
        )

    def tfidf_vector(text):
        counts = term_frequencies(text).items()
        idf = {
            term: math.log((len(texts) + 1) / (doc_freqs[term] + 0.5))
            for term, _ in counts
        }
        vector = {
            term: (1 + math.log(tf)) * idf[term] * term_boosts.get(cached_hash(term), 1)
            for term, tf in counts
        }
        norm = math.hypot(*vector.values())
        return {term: weight / norm for term, weight in vector.items()}

    cached_hash = cache(term_hash)
    doc_freqs = Counter(term for text in texts for term in term_frequencies(text))
    train = [(doc_id, label, tfidf_vector(text)) for doc_id, label, text in examples]
    for vector in map(tfidf_vector, texts):
        cosines = (
            (*key, sum(vector[term] * other[term] for term in vector.keys() & other))
            for *key, other in train
        )
        hits = sorted(
            (hit for hit in cosines if hit[2] > 0),
            key=lambda hit: (-round(hit[2], 12), hit),
        )
        weights = [
            (cosine / (1 - cosine + NEAREST_DISTANCE)) ** 2 for *_, cosine in hits[:k]
        ]
        vote = np.average([hit[1] for hit in hits[:k]], weights=weights) if hits else 0
        yield vote, {hit[:2]: hit[2] for hit in hits}


def compute_tpr_and_fpr(spark, texts, is_toxic, learned):
    """Train on the first ``learned`` texts and return the true and false positive rates on the rest at threshold 0.7."""
    docs = create_dataframe(spark, "doc_id long, text string", enumerate(texts))
    model = fit_toxicity(
        docs, create_dataframe(spark, LABELS, enumerate(map(int, is_toxic[:learned])))
    )
    scored = (
        score_toxicity(docs.where(f"doc_id >= {learned}"), model)
        .select("doc_id", "score")
        .collect()
    )
    return [
        np.mean([row.score >= 0.7 for row in scored if is_toxic[row.doc_id] == label])
        for label in (True, False)
    ]


@pytest.mark.parametrize(
    ("k", "common_terms"), [(1, 5), (7, 0), (7, 12), (7, 99), (1000, 5)]
)
def test_block_max_index_matches_full_scan(k, common_terms):
    rng = np.random.default_rng(k)
    counts = rng.integers(1, 4, (501, 30)) * (rng.random((501, 30)) < 0.1)
    weights = rng.random(30) + 0.5
    matrix = np.where(counts, sublinear_tf(np.maximum(counts, 1)), 0) * weights
    doc_indices, terms = np.nonzero(counts)
    index = BlockMaxIndex(
        TermCounts(terms, counts[counts > 0], lengths_to_offsets((counts > 0).sum(1))),
        weights,
        common_terms,
    )
    hits = index.nearest(
        SparseQueries(doc_indices, terms, matrix[counts > 0]), np.zeros(len(counts)), k
    )
    for query, scores in enumerate(
        matrix @ matrix.T / np.maximum(np.linalg.norm(matrix, axis=1), 1e-9)
    ):
        expected = np.argsort(-scores.round(10), kind="stable")[
            : min(k, np.count_nonzero(scores))
        ]
        assert hits.vectors[hits.queries == query].tolist() == expected.tolist()
        assert np.allclose(
            hits.scores[hits.queries == query], scores[expected], rtol=1e-11
        )


def test_default_index_skips_most_postings_for_full_document_queries(
    spark, sample_books
):
    texts = (
        spark.read.parquet(f"{sample_books}/documents.parquet")
        .toArrow()["text"]
        .combine_chunks()
    )
    counts = count_terms(texts, NO_STEMS)[1]
    doc_freqs = np.bincount(counts.terms)
    weights = np.log((len(texts) + 1) / (doc_freqs + 0.5))
    index = BlockMaxIndex(counts, weights)
    queries = SparseQueries(
        counts.owners, counts.terms, sublinear_tf(counts.counts) * weights[counts.terms]
    )
    index.nearest(queries, np.zeros(len(texts)), 7)
    assert index.postings_read < 0.5 * (doc_freqs**2).sum()


def test_terms_are_lower_case_words_and_their_stems():
    hashes, counts = count_terms(pa.array(["Äpfel, äpfel-ok", None, "?!"]))
    expected = {"äpfel": 2, "äpfe*": 2, "äpfel*": 2, "ok": 1}
    assert dict(zip(hashes[counts.terms], counts.counts)) == {
        term_hash(term): n for term, n in expected.items()
    }
    assert counts.bounds.tolist() == [0, 4, 4, 4]


def test_boosts_only_toxic_terms_and_enforces_term_limit(spark, monkeypatch):
    examples = create_dataframe(
        spark,
        "text string, label int",
        [("you oaf", 1)] * 19 + [("you oaf", 0)] * 2 + [("you", 0)] * 37,
    )
    # "oaf" occurs in 19 of 19 toxic and 2 of 39 clean examples: a lift of (19.5 / 20) / (2.5 / 40) = 15.6.
    assert telling_terms(examples).to_pylist() == [
        {"term": term_hash("oaf"), "emphasis": pytest.approx(14.6**2)}
    ]
    monkeypatch.setattr(emphasis, "MAX_TELLING_TERMS", 0)
    with pytest.raises(ValueError, match="More than 0 terms"):
        telling_terms(examples)


def test_scores_and_evidence_match_brute_force_knn_on_edge_cases(spark, monkeypatch):
    boosts = []
    monkeypatch.setattr(
        toxicity,
        "telling_terms",
        lambda df: boosts.append(telling_terms(df)) or boosts[0],
    )
    monkeypatch.setattr(neighbours, "SHARD_EXAMPLES", 70)
    texts = [
        generate_text(i, 60) + f" {INSULTS[i % 4]}" * (i % 5 == 0) for i in range(300)
    ]
    texts += [
        replace_random_words(
            f"{INSULTS[0]} bystander " * 2 + generate_text("copied", 400), i, 1
        )
        for i in range(40)
    ]
    examples = [(i, int(i % 5 == 0 or i >= 300), text) for i, text in enumerate(texts)]
    examples.append((3, 1, texts[3]))
    labels = [example[:2] for example in examples] + [
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
        (999, 1),
        (345, 0),
    ]
    texts += [
        None,
        "",
        generate_text("new", 60) + " bystander",
        *[generate_text("long", 50_000) + " SNARKHEADS!"] * 2,
        texts[4],
        "x",
    ]
    docs = create_dataframe(
        spark,
        DOCS,
        [
            (doc_id, text, "own", "own")
            for doc_id, text in zip([*range(346), None], texts)
        ],
    )
    model = fit_toxicity(docs, create_dataframe(spark, LABELS, labels))
    assert len(model.index.passes) == 2

    scored = sorted(
        score_toxicity(docs, model).collect(),
        key=lambda row: (row.doc_id is None, row.doc_id),
    )
    expected = reference_knn_votes(
        texts, examples, dict(zip(*boosts[0].to_pydict().values()))
    )
    for row, (vote, cosines) in zip(scored, expected, strict=True):
        # Near-duplicates differ only in the last digits of their cosines, so their order is not guaranteed.
        evidence = {(hit.doc_id, hit.label): hit.cosine for hit in row.evidence}
        assert evidence == pytest.approx(
            {example: cosines[example] for example in evidence}, rel=1e-11
        )
        assert list(evidence.values()) == pytest.approx(
            list(cosines.values())[:7], rel=1e-11
        )
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-np.polyval(model.curve, vote))), rel=1e-9
        )
    assert [(hit.doc_id, hit.label) for hit in scored[3].evidence[:2]] == [
        (3, 0),
        (3, 1),
    ]
    null, empty, clean, toxic, duplicate = scored[340:345]
    assert {row.label for row in scored} == {"own"} and texts[
        toxic.evidence[0].doc_id
    ].endswith("snarkhead")
    assert (
        0 < null.score == empty.score == clean.score < 0.05
        and 0.9 < toxic.score == duplicate.score < 1
    )
    assert drop_toxic(docs, model, toxic.score).count() == sum(
        row.score < toxic.score for row in scored
    )


def test_detects_toxicity_from_cooccurrence_of_two_common_words(spark):
    rng = random.Random(0)
    keywords = [
        [word for word in ("go", "away") if rng.random() < 0.35] for _ in range(3000)
    ]
    texts = [
        " ".join([generate_text(i, 40), *words]) for i, words in enumerate(keywords)
    ]
    tpr, fpr = compute_tpr_and_fpr(
        spark, texts, [len(words) == 2 for words in keywords], learned=2000
    )
    assert tpr > 0.9 and fpr < 0.02


def test_detects_thousands_of_distinct_insults(spark):
    rng = random.Random(0)
    insults = ["".join(rng.choices("bcdfgjqwxz", k=9)) for _ in range(2000)]
    texts = [
        f"{generate_text(i, 12)} {insults[i // 2 % 2000] * (i % 2)}"
        for i in range(52_000)
    ]
    assert compute_tpr_and_fpr(
        spark, texts, [False, True] * 26_000, learned=48_000
    ) == [1, 0]


def test_handles_empty_training_and_scoring_input(spark):
    empty_df = create_dataframe(spark, DOCS, [])
    model = fit_toxicity(empty_df, create_dataframe(spark, LABELS, []))
    assert collect_sorted_rows(
        score_toxicity(create_dataframe(spark, "text string", [("word",)]), model)
    ) == [("word", 0.5, [])]
    assert score_toxicity(empty_df, model).collect() == []


def test_null_and_empty_examples_produce_no_evidence(spark):
    docs = create_dataframe(
        spark, "doc_id long, text string", [(1, None), (2, ""), (3, "word")]
    )
    scored = score_toxicity(
        docs, fit_toxicity(docs, create_dataframe(spark, LABELS, [(1, 0), (2, 1)]))
    )
    assert collect_sorted_rows(scored, "round(score, 9)", "evidence") == [(0.5, [])] * 3


def test_predicts_held_out_labels_without_leakage(spark, sample_books, tmp_path):
    labels = spark.read.parquet(f"{sample_books}/labels.parquet")
    scored = toxicity_scores(spark, sample_books)
    held_out = scored.where("held_out").join(labels, "doc_id").toPandas()
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.7
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.02
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.05)

    (tmp_path / "documents.parquet").symlink_to(f"{sample_books}/documents.parquet")
    flipped = "IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    labels.selectExpr("doc_id", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_sorted_rows(
        toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scored)
