"""Q-gram prefixes and pivots of words (Deng, Li and Feng, "A Pivotal Prefix Based Filtering Algorithm for
String Similarity Search", 2014), for bigrams and edit distance 1.

Bigrams are globally ordered by ascending frequency. A word's *prefix* is its first three bigrams in that order,
and its *pivots* are two of those that do not overlap, so a single edit cannot change both. For two words at
edit distance 1, the one whose prefix ends earlier in the order therefore has a pivot in the other's prefix.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cashtide.llm.arrays import (
    lengths_to_offsets,
    code_points,
    concat_ranges,
    mix_hashes,
)

# Bigrams are counted and ordered by hash bucket, which bounds the size of the ordering for any writing system.
GRAM_CLASSES = 2**18
NUM_PIVOTS = 2
PREFIX_GRAMS = 3
MIN_WORD_LENGTH = PREFIX_GRAMS + 1

# An edit creates up to two new bigrams, which can shift a duplicate of the last prefix bigram back this far.
_TIED_GRAMS = 2


class Prefixes(NamedTuple):
    """Parallel arrays with one entry per prefix bigram.

    ``owners`` is the index of its word, ``positions`` is its offset within that word, and ``ends`` is the
    sort key of the last bigram in the word's prefix.
    """

    owners: np.ndarray
    positions: np.ndarray
    is_pivot: np.ndarray
    ends: np.ndarray


def extract_bigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the hash buckets of all bigrams, and each word's offsets into it."""
    chars = code_points("".join(words.to_pylist())).astype(np.uint64)
    offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
    starts = concat_ranges(offsets[:-1], offsets[1:] - 1)
    buckets = mix_hashes(chars[starts] << 32 | chars[starts + 1]) % GRAM_CLASSES
    return buckets.astype(np.int64), offsets - np.arange(len(offsets))


def build_gram_prefixes(words: pa.Array, frequencies: np.ndarray) -> Prefixes:
    """Build prefixes from per-bucket ``frequencies``. Words must have at least :data:`MIN_WORD_LENGTH` characters."""
    buckets, offsets = extract_bigrams(words)
    starts = offsets[:-1, None]
    counts = np.diff(offsets)
    sort_keys = frequencies[buckets] * GRAM_CLASSES + buckets
    rarest_first = np.lexsort((sort_keys, np.repeat(np.arange(len(words)), counts)))

    ranks = np.arange(PREFIX_GRAMS + _TIED_GRAMS)
    grams = rarest_first[starts + np.minimum(ranks, counts[:, None] - 1)]
    end_keys = sort_keys[grams[:, PREFIX_GRAMS - 1]]
    in_prefix = (ranks < counts[:, None]) & (sort_keys[grams] <= end_keys[:, None])

    grams[:, :PREFIX_GRAMS].sort(axis=1)
    candidates = grams[:, :PREFIX_GRAMS]
    is_pivot = np.zeros(grams.shape, bool)
    np.put_along_axis(
        is_pivot,
        choose_pivots(candidates, frequencies[buckets[candidates]]),
        True,
        axis=1,
    )
    word_indices = np.nonzero(in_prefix)[0]
    return Prefixes(
        word_indices,
        (grams - starts)[in_prefix],
        is_pivot[in_prefix],
        end_keys[word_indices],
    )


def choose_pivots(
    positions: np.ndarray, weights: np.ndarray, num_pivots: int = NUM_PIVOTS
) -> np.ndarray:
    """Return the column indices of the non-overlapping bigrams with minimum total weight in each row.

    Each row must be sorted by position. Uses dynamic programming: the cheapest selection of n bigrams
    ending at a given bigram extends the cheapest selection of n - 1 that ends before it.
    """
    can_follow = positions[:, :, None] >= positions[:, None, :] + 2
    min_costs = weights.astype(float)
    predecessors = []
    for _ in range(num_pivots - 1):
        candidate_costs = np.where(can_follow, min_costs[:, None, :], np.inf)
        predecessors.append(candidate_costs.argmin(axis=2))
        min_costs = candidate_costs.min(axis=2) + weights
    chosen = [min_costs.argmin(axis=1)[:, None]]
    for predecessor in reversed(predecessors):
        chosen.insert(0, np.take_along_axis(predecessor, chosen[0], axis=1))
    return np.hstack(chosen)
