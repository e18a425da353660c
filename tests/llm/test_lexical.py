"""Test BM25 search against brute-force scoring of every document."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cashtide.llm import lexical
from cashtide.llm.jobs import benchmark_matches
from cashtide.llm.lexical import index_documents, search_index
from cashtide.llm.strata import (
    TERM_PATTERN,
    Bm25,
    SegmentSearch,
    build_segment,
    count_terms,
    split_terms,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_job_matches_reference,
    create_dataframe,
    generate_text,
)

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def terms_of(text):
    return [
        term.encode().lower().decode() for term in re.findall(TERM_PATTERN, text or "")
    ]


def reference_bm25_ranking(docs, items, k, k1=8, b=90):
    doc_term_counts = [
        (doc_id, Counter(terms_of(text)))
        for doc_id, text in docs
        if doc_id is not None and terms_of(text)
    ]
    num_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(terms_of(text))

    def score(terms, counts):
        length_norm = 100 - b + b * counts.total() * num_docs // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in terms
        }
        return sum(
            idf[term] * (10**9 * tf // (1000 * tf + k1 * length_norm))
            for term, tf in counts.items()
            if term in terms
        )

    for item_id, terms in query_terms.items():
        top_k = sorted(
            (-score(terms, counts), doc_id) for doc_id, counts in doc_term_counts
        )[:k]
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        )


@pytest.fixture(scope="module", autouse=True)
def warm_arrow():
    """Trigger Arrow's lazy pandas import up front so it does not count against a Hypothesis deadline."""
    pa.array([], pa.string())


@given(
    st.lists(
        st.none()
        | st.text(st.sampled_from("aZ9É_ \x00\x7f ") | st.characters(codec="utf-8"))
    )
)
def test_split_terms_matches_regex(texts):
    words = split_terms(pa.array(["skipped", *texts], pa.string())[1:])
    decoded_terms = words.distinct.take(words.codes).to_pylist()
    assert [
        decoded_terms[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ] == list(map(terms_of, texts))


def test_postings_are_sorted_by_stratum_and_descending_term_frequency():
    docs = pa.table(
        {
            "segment": [0] * 4,
            "doc_id": [1, 2, 3, 4],
            "text": ["a b", "a A", "b a", "a b b b b b"],
        }
    )
    # With a mean document length of 3, the normaliser is 10 + 90 * 2 // 3 for two terms and 10 + 180 for six.
    assert build_segment(docs, Bm25(), documents=4, terms=12).to_pylist()[0] == {
        "segment": 0,
        "term": "a",
        "documents": 4,
        "strata": [
            {"stratum": 0, "normaliser": 70, "tfs": [2, 1], "runs": [[2], [1, 3]]},
            {"stratum": 1, "normaliser": 190, "tfs": [1], "runs": [[4]]},
        ],
    }


def test_segment_search_stops_at_first_stratum_below_top_k_threshold():
    impacts = np.array([5, 9, 1, 9, 8])
    posting_lists = [
        {"stratum": i, "queries": [7], "impacts": [impact], "runs": [[-i]]}
        for i, impact in enumerate(impacts)
    ]
    segment = SegmentSearch(pa.Table.from_pylist(posting_lists))
    assert np.ravel(segment.best(7, np.arange(5), impacts, floor=1, k=1)).tolist() == [
        -3,
        9,
    ]
    assert segment.postings_read == 2


@pytest.mark.parametrize(
    ("k", "ranking", "segment_terms"), [(3, (8, 90), 300), (2000, (12, 0), 10**6)]
)
def test_ranking_matches_brute_force_on_edge_cases(spark, k, ranking, segment_terms):
    rng = random.Random(k)
    texts = [
        None,
        "",
        "?!",
        "É é KA_ka x",
        generate_text("long", 60_000) + " needle",
        *["ka ri tied"] * 40,
    ]
    texts += [generate_text(i, rng.randint(1, 80)) for i in range(200)]
    docs = [
        *zip(rng.sample(range(1000), len(texts)), texts),
        (None, "needle"),
        *[(-1, "twice")] * 2,
        (-1, "ka"),
    ]
    items = [(i, generate_text(-i, i)) for i in range(1, 12)] + [
        (20, None),
        (21, ""),
        (22, "unknown"),
    ]
    items += [
        (23, "TIED tied"),
        (24, "needle"),
        (24, "twice"),
        (None, "É"),
        (None, "É"),
    ]
    docs_df = create_dataframe(
        spark, f"{DOCS}, length int", [(*doc, 0) for doc in docs]
    )
    index = index_documents(docs_df, Bm25(*ranking), segment_terms)
    result_df = search_index(
        index,
        create_dataframe(spark, f"{ITEMS}, query int", [(*item, 0) for item in items]),
        k,
        block_terms=30,
    )
    assert_same_rows(
        result_df.collect(), reference_bm25_ranking(docs, items, k, *ranking)
    )


def test_default_settings_prune_most_strata(spark, monkeypatch):
    visit_counts, original_visit = [], lexical._visit
    monkeypatch.setattr(
        lexical,
        "_visit",
        lambda *args: visit_counts.append(args[1].count()) or original_visit(*args),
    )
    docs = [(i, generate_text(i, 10 + i)) for i in range(1500)]
    items = [(1, "kakari moriri ka")]
    result_df = search_index(
        index_documents(create_dataframe(spark, DOCS, docs)),
        create_dataframe(spark, ITEMS, items),
    )
    assert_same_rows(result_df.collect(), reference_bm25_ranking(docs, items, 10))
    # The document lengths yield about 180 distinct normalisers, and the last query term occurs in all their strata.
    assert sum(visit_counts) < 60


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_documents_or_queries_return_no_rows(spark, docs, items):
    assert (
        search_index(
            index_documents(create_dataframe(spark, DOCS, docs)),
            create_dataframe(spark, ITEMS, items),
        ).collect()
        == []
    )


def test_job_matches_reference_sql(spark, sample_books):
    assert_job_matches_reference(
        spark, benchmark_matches, "documents benchmark", sample_books
    )


@given(st.lists(st.none() | st.text() | st.text("aZ9 _é")))
def test_count_terms_matches_regex(texts):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    assert count_terms(sliced).tolist() == [
        len(re.findall(TERM_PATTERN, text or "")) for text in texts
    ]


def test_heavily_duplicated_row_is_distributed_across_segments(spark):
    docs_df = spark.range(4000, numPartitions=16).selectExpr(
        "7L AS doc_id", "'one two three' AS text"
    )
    postings = (
        index_documents(docs_df, segment_terms=300)
        .postings.where("term = 'one'")
        .toPandas()
    )
    assert postings.documents.sum() == 4000 and postings.documents.max() <= 1000
