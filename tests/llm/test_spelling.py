"""Tests for spelling variant grouping against a brute-force pairwise reference."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cashtide.llm.jobs import spelling_variants
from cashtide.llm.pivots import GRAM_CLASSES, choose_pivots, build_gram_prefixes
from cashtide.llm.spelling import group_spellings, extract_word_occurrences
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import assert_job_matches_reference, create_dataframe

FREQUENCIES = np.random.default_rng(0).integers(3, size=GRAM_CLASSES)


def are_one_edit_apart(word, other):
    shorter, longer = sorted((word, other), key=len)
    edit_pos = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        word != other
        and longer[edit_pos + 1 :] == shorter[edit_pos + (len(word) == len(other)) :]
    )


def reference_spelling_groups(counts, dominance):
    neighbours = {
        word: [other for other in counts if are_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= dominance * counts[word]
    }
    for word in counts:
        root = word
        while root in preferred_forms:
            root = preferred_forms[root]
        yield word, preferred_forms.get(word), root, counts[word], len(
            neighbours[word]
        ), counts.get(preferred_forms.get(word))


def make_occurrences_df(spark, counts):
    counts_df = create_dataframe(spark, "word string, n int", counts.items())
    return counts_df.selectExpr("word", "explode(sequence(1, n)) AS n", "'own' AS form")


@given(
    st.dictionaries(st.integers(0, 12), st.integers(0, 9), min_size=5, max_size=8),
    st.sampled_from([2, 3]),
)
def test_pivots_are_minimum_weight_disjoint_bigrams(weights, num_pivots):
    positions = np.array([sorted(weights)])
    pivots = positions[
        0, choose_pivots(positions, np.vectorize(weights.get)(positions), num_pivots)[0]
    ]
    disjoint = [
        candidate
        for candidate in combinations(positions[0], num_pivots)
        if np.diff(candidate).min() >= 2
    ]
    assert tuple(pivots) in disjoint
    assert sum(map(weights.get, pivots)) == min(
        sum(map(weights.get, candidate)) for candidate in disjoint
    )


@settings(deadline=None, max_examples=1000)
@given(
    st.text("ab😀", min_size=4, max_size=12),
    st.integers(0, 12),
    st.sampled_from("ab😀"),
    st.booleans(),
)
def test_pivot_aligns_with_prefix_gram_of_word_within_one_edit(
    word, edit_pos, letter, is_substitution
):
    words = [word, word[:edit_pos] + letter + word[edit_pos + is_substitution :]]
    prefixes = build_gram_prefixes(pa.array(words), FREQUENCIES)

    def get_alignment_keys(word_index, mask):
        text = words[word_index]
        starts = prefixes.positions[(prefixes.owners == word_index) & mask]
        return {(text[: start + 2], "") for start in starts} | {
            ("", text[start:]) for start in starts
        }

    for left, right in ((0, 1), (1, 0)):
        if (
            prefixes.ends[prefixes.owners == left][0]
            <= prefixes.ends[prefixes.owners == right][0]
        ):
            assert get_alignment_keys(left, prefixes.is_pivot) & get_alignment_keys(
                right, True
            )


@pytest.mark.parametrize("list_size", [1, 1000])
def test_dense_vocabulary_matches_reference_regardless_of_list_size(spark, list_size):
    rng = random.Random(list_size)
    words = ["".join(rng.choices("aaaab😀￮", k=rng.randint(4, 9))) for _ in range(900)]
    counts = {word: rng.choice([1, 1, 2, 4, 8, 16, 32, 64]) for word in words}
    grouped_df = group_spellings(
        make_occurrences_df(spark, counts),
        min_length=4,
        min_count=1,
        dominance=2,
        list_size=list_size,
    )
    assert_same_rows(
        grouped_df.collect(), reference_spelling_groups(counts, dominance=2)
    )


def test_ties_between_repeated_bigrams_do_not_drop_matches(spark):
    counts = {
        "".join(letters): 1
        for length in range(4, 10)
        for letters in product("ab", repeat=length)
    }
    grouped_df = group_spellings(
        make_occurrences_df(spark, counts), min_length=4, min_count=1
    )
    assert_same_rows(
        grouped_df.collect(), reference_spelling_groups(counts, dominance=10)
    )


def test_handles_chains_ties_thresholds_and_very_long_words(spark):
    chain = {"b" * step + "a" * (7 - step): 2 * 10**step for step in range(5)}
    counts = chain | {
        "spelling": 20,
        "speling": 2,
        "spellinz": 3,
        "spewing": 20,
        "xy" * 3000: 2,
        "xy" * 3000 + "x": 30,
    }
    grouped_rows = group_spellings(
        make_occurrences_df(
            spark, counts | {None: 9, "": 9, "spelin": 99, "spelding": 1}
        )
    ).collect()
    assert_same_rows(grouped_rows, reference_spelling_groups(counts, dominance=10))
    assert {
        ("aaaaaaa", "baaaaaa", "bbbbaaa", 2, 1, 20),
        ("speling", "spelling", "spelling", 2, 2, 20),
    } <= set(grouped_rows)


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    docs = create_dataframe(
        spark,
        "doc_id long, text string",
        [(1, "ÉCOLE-Straße a×b it's ŁÓDŹ42four"), (2, None), (None, "One")],
    )
    assert Counter(collect_sorted_rows(extract_word_occurrences(docs, 3))) == Counter(
        [(1, "École"), (1, "straße"), (1, "a×b"), (1, "four"), (None, "one")]
    )


def test_empty_input_returns_no_rows_and_invalid_min_length_raises(spark):
    assert group_spellings(make_occurrences_df(spark, {})).collect() == []
    with pytest.raises(ValueError, match="need 4 characters"):
        group_spellings(make_occurrences_df(spark, {}), min_length=3)


def test_spelling_variants_job_matches_reference(spark, sample_books):
    assert_job_matches_reference(spark, spelling_variants, "documents", sample_books)
