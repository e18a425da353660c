"""Group rare spelling variants under frequent words at edit distance 1.

Candidate pairs are generated with pivotal grams: each word's two pivots are joined to the gram prefixes of the
other words (see :mod:`cashtide.llm.pivots`), and the candidates are then verified.

The join also filters by position. The single edit falls either after or before the shared bigram, so that
bigram has the same offset from the start or the end of both words, and the words match on that entire side.
Each word is therefore indexed as a matching ``head`` and ``tail`` around a ``gap`` that contains the edit. An
alphabet has few distinct bigrams, so some posting lists are still oversized. These are repeatedly split on the
unedited half of the gap until they are small enough. No pair is missed, and the cost is linear in the word count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtide.functions.expressions import derive, literal, aliased_columns
from cashtide.llm.arrays import iter_batch_chunks
from cashtide.llm.frames import ascii_lower, frugal_jobs, ship_library, stored
from cashtide.llm.pivots import (
    GRAM_CLASSES,
    MIN_WORD_LENGTH,
    extract_bigrams,
    build_gram_prefixes,
)
from cashtide.operators.joins import lookup
from cashtide.session import ScratchTable, spread

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

# Within a posting list, gaps of length ``span`` are paired with each other and with gaps of length ``span + 1``.
_POSTING_LIST_KEYS = ["head", "tail", "span"]
_PREFIX_SCHEMA = "word string, n long, position long, is_pivot boolean, prefix_end long"
# Verification is quadratic in the gap length, so longer gaps are bisected first.
_MAX_VERIFIED_GAP = 2048


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LATIN_LETTER
) -> DataFrame:
    """Return ``doc_id`` and an ASCII-lowercased ``word`` for each maximal run of at least ``min_length`` letters.

    ``letter_pattern`` is a regex character class. Texts are read in full, and null texts yield no words.
    """
    words_expr = f"regexp_extract_all(string(text), {literal(f'{letter_pattern}{{{min_length},}}+')}, 0)"
    words = spread(docs.select("doc_id", "text")).selectExpr(
        "doc_id", f"explode({words_expr}) AS word"
    )
    return derive(words, word=ascii_lower("word"))


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    dominance: float = 10,
    list_size: int = 128,
) -> DataFrame:
    """Group the ``word`` values that have at least ``min_length`` characters and ``min_count`` occurrences.

    Two words are *neighbours* if they differ by one character insertion, deletion or substitution. Returns one
    row per word: ``word``; ``form``, its most frequent neighbour if that occurs at least ``dominance`` times as
    often; ``root``, the end of its chain of forms; ``n``, its occurrence count; ``n_near``, its neighbour count;
    and ``form_n``, the form's occurrence count. If no neighbour qualifies, ``form`` and ``form_n`` are null and
    the word is its own root. ``list_size`` does not affect the result.

    Ties between neighbours are broken by code point order. Null words are dropped, and there is no maximum word
    length. Every row counts as an occurrence, including duplicates. Empty input gives empty output, and other
    columns are ignored.
    """
    if min_length < MIN_WORD_LENGTH or dominance <= 1:
        raise ValueError(
            f"Two disjoint bigrams need {MIN_WORD_LENGTH} characters, and the dominance must exceed 1"
        )
    word_counts = stored(
        occurrences.selectExpr("make_valid_utf8(string(word)) AS word")
        .groupBy("word")
        .agg(*aliased_columns(n="count(*)"))
        .where(f"length(word) >= {min_length} AND n >= {min_count}")
    )
    neighbours = (
        find_one_edit_pairs(word_counts, list_size)
        .selectExpr(
            "stack(2, word, other, other_n, other, word, n) AS (word, near, near_n)"
        )
        .groupBy("word")
        .agg(
            *aliased_columns(
                n_near="count(*)",
                best_n="max(near_n)",
                best="min(struct(-near_n, near)).near",
            )
        )
    )
    is_dominant = f"best_n >= {dominance} * n"
    forms = stored(
        word_counts.join(neighbours, "word", "left").selectExpr(
            "word",
            f"IF({is_dominant}, best, NULL) AS form",
            "n",
            "coalesce(n_near, 0L) AS n_near",
            f"IF({is_dominant}, best_n, NULL) AS form_n",
        )
    )
    forms_with_roots = lookup(forms, _resolve_form_roots(forms), ["form"])
    return forms_with_roots.selectExpr(
        "word", "form", "coalesce(root, form, word) AS root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(words: DataFrame, list_size: int = 128) -> DataFrame:
    """Return all pairs at edit distance 1 among the distinct ``words`` (``word``, ``n``), with ``word < other``."""
    ship_library(words.sparkSession)
    pair_dfs = []
    with frugal_jobs(words.sparkSession):
        entries = ScratchTable(
            _build_posting_entries(_explode_prefix_grams(spread(words)))
        )
        while entries:
            oversized_lists = stored(_find_oversized_lists(entries.rows, list_size))
            pair_dfs.append(
                stored(
                    _join_and_verify_pairs(
                        lookup(
                            entries.rows, oversized_lists, _POSTING_LIST_KEYS, "anti"
                        )
                    )
                )
            )
            previous_entries = entries
            entries = (
                None
                if oversized_lists.isEmpty()
                else ScratchTable(
                    _bisect_spans(
                        lookup(
                            entries.rows, oversized_lists, _POSTING_LIST_KEYS, "semi"
                        )
                    )
                )
            )
            previous_entries.remove()
    return reduce(DataFrame.union, pair_dfs).distinct()


def _explode_prefix_grams(words: DataFrame) -> DataFrame:
    """Return one row per word and prefix bigram, with prefixes chosen by global bigram frequency order."""

    def count_bigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(GRAM_CLASSES, np.int64)
        for chunk in iter_batch_chunks(batches, "word"):
            counts += np.bincount(
                extract_bigrams(chunk["word"])[0], minlength=GRAM_CLASSES
            )
        yield pa.record_batch({"gram": np.flatnonzero(counts), "n": counts[counts > 0]})

    gram_counts = (
        words.mapInArrow(count_bigrams, "gram long, n long")
        .groupBy("gram")
        .agg(*aliased_columns(n="sum(n)"))
        .toArrow()
    )
    frequencies = np.zeros(GRAM_CLASSES, np.int64)
    frequencies[gram_counts["gram"].to_numpy()] = gram_counts["n"].to_numpy()
    broadcast_frequencies = words.sparkSession.sparkContext.broadcast(frequencies)

    def select_prefix_grams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_batch_chunks(batches, "word"):
            word_idx, *gram_columns = build_gram_prefixes(
                chunk["word"], broadcast_frequencies.value
            )
            names = ["word", "n", "position", "is_pivot", "prefix_end"]
            yield pa.record_batch([*chunk.take(word_idx).columns, *gram_columns], names)

    return words.select("word", "n").mapInArrow(select_prefix_grams, _PREFIX_SCHEMA)


def _build_posting_entries(grams: DataFrame) -> DataFrame:
    """Build entries for an edit after and before each bigram, with its word as the shorter and the longer of a pair."""
    edit_after = "left(word, position + 2), substr(word, position + 3), ''"
    edit_before = "'', left(word, position), substr(word, position + 1)"
    return (
        grams.selectExpr(
            "n",
            "is_pivot",
            "prefix_end",
            f"stack(2, {edit_after}, {edit_before}) AS (head, gap, tail)",
        )
        .transform(derive, span="explode(array(length(gap), length(gap) - 1))")
        .where("span >= 0")
    )


def _find_oversized_lists(entries: DataFrame, list_size: int) -> DataFrame:
    """Return the keys of posting lists to split. Lists with span 1 cannot be split, but alphabet size bounds them."""
    limit = f"IF(span > {_MAX_VERIFIED_GAP}, 1, {list_size})"
    return (
        entries.where("span > 1")
        .groupBy(*_POSTING_LIST_KEYS)
        .count()
        .where(f"count > {limit}")
        .drop("count")
    )


def _bisect_spans(entries: DataFrame) -> DataFrame:
    """Emit two rows per entry: one moves the span's first half to ``head``, the other its second half to ``tail``."""
    first_half_matches = (
        "concat(head, left(gap, first)), substr(gap, first + 1), tail, second"
    )
    second_half_matches = (
        "head, left(gap, length(gap) - second), concat(right(gap, second), tail), first"
    )
    return derive(
        entries, first="int(span DIV 2)", second="int(span - span DIV 2)"
    ).selectExpr(
        "n",
        "is_pivot",
        "prefix_end",
        f"stack(2, {first_half_matches}, {second_half_matches}) AS (head, gap, tail, span)",
    )


def _join_and_verify_pairs(entries: DataFrame) -> DataFrame:
    """Join pivots to prefixes with an equal or later ``prefix_end``, and keep the pairs at edit distance 1."""
    prefixes = entries.selectExpr(
        *_POSTING_LIST_KEYS,
        "gap AS other_gap",
        "n AS other_n",
        "prefix_end AS other_end",
    )
    # Ties must break consistently across posting lists. Gap order matches word order only for equal-length gaps.
    tie_breaker = (
        "IF(length(gap) = length(other_gap), gap < other_gap, length(gap) = span)"
    )
    is_earlier = f"prefix_end < other_end OR prefix_end = other_end AND {tie_breaker}"
    is_candidate = f"({is_earlier}) AND least(length(gap), length(other_gap)) = span"
    left_struct, right_struct = (
        f"struct(concat(head, {side}gap, tail) AS word, {side}n AS n)"
        for side in ("", "other_")
    )
    return (
        entries.where("is_pivot")
        .join(prefixes, _POSTING_LIST_KEYS)
        .where(f"IF({is_candidate}, levenshtein(gap, other_gap, 1) = 1, false)")
        .select(
            F.expr(f"least({left_struct}, {right_struct})").alias("one"),
            F.expr(f"greatest({left_struct}, {right_struct})").alias("other"),
        )
        .selectExpr("one.word", "one.n", "other.word AS other", "other.n AS other_n")
    )


def _resolve_form_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``form`` that itself maps to another form, using pointer doubling."""
    referenced_forms = forms.selectExpr("form AS word").distinct()
    roots = stored(
        forms.where("form IS NOT NULL")
        .join(referenced_forms, "word")
        .selectExpr("word AS form", "form AS root")
    )
    while True:
        next_hops = lookup(roots, roots.toDF("root", "further"), ["root"])
        if next_hops.where("further IS NOT NULL").isEmpty():
            return roots
        roots = stored(next_hops.selectExpr("form", "coalesce(further, root) AS root"))
