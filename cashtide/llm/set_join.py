"""Exact Jaccard similarity join for one tile of sets, using the two skipping techniques from Wang, Qin, Lin,
Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (2017).

*Index-level skipping*: each token's posting list is split into blocks by set size, and each block is sorted
by the token's position in the set. Once an entry's position is too high to reach the required overlap, the
rest of the block is skipped.

*Answer-level skipping*: a set (a follower) that is similar to an already processed set (its leader) does not
probe the index. Its overlaps are derived from the leader's, adjusted for the few tokens in which they differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from cashtide.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from cashtide.llm.shingles import ShingleSets

_MAX_FOLLOWER_DISTANCE = Fraction(7, 20)
_MIN_FOLLOWERS = 2
_FOLLOWERS_PER_STEP = 256
_TOKENS_PER_STEP = 1024
_LOW_32_BITS_MASK = 2**32 - 1


class SkipIndex:
    """An inverted index over sets, with tokens numbered and sorted by ascending frequency."""

    def __init__(self, sets: ShingleSets) -> None:
        self.bounds, self.sizes = sets.bounds, sets.sizes
        _, codes, counts = np.unique(
            sets.hashes, return_inverse=True, return_counts=True
        )
        token_ranks = np.empty(len(counts), np.int64)
        token_ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        set_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.tokens = np.sort(set_ids << 32 | token_ranks[codes]) & _LOW_32_BITS_MASK
        self._places = np.full(len(counts), -1, np.int32)

        posting_idx = np.flatnonzero(self.tokens >= (counts == 1).sum())
        set_ids = set_ids[posting_idx]
        keys = self.tokens[posting_idx] << 32 | self.sizes[set_ids]
        positions = posting_idx - self.bounds[set_ids]
        order = np.lexsort((positions, keys))
        is_block_start = run_start_mask(keys[order])
        self._owners = set_ids[order]
        self._block_keys = keys[order[is_block_start]]
        self._block_starts = np.flatnonzero(is_block_start)
        self._block_and_position = (is_block_start.cumsum() - 1) << 32 | positions[
            order
        ]

    def probe(self, set_id: int, threshold: Fraction) -> np.ndarray:
        """Return the ids of other sets that pass the size, prefix and position filters at ``threshold``."""
        size, (numerator, denominator) = (
            int(self.sizes[set_id]),
            threshold.as_integer_ratio(),
        )
        min_size = -(-size * numerator // denominator)
        max_size = min(size * denominator // numerator, _LOW_32_BITS_MASK)
        prefix = self._tokens_of(set_id)[: size - min_size + 1] << 32
        starts = np.searchsorted(self._block_keys, prefix | min_size)
        ends = np.searchsorted(self._block_keys, prefix | max_size, side="right")
        blocks = concat_ranges(starts, ends)
        probe_positions = np.repeat(np.arange(len(prefix)), ends - starts)
        other_sizes = self._block_keys[blocks] & _LOW_32_BITS_MASK
        min_overlaps = -(-(size + other_sizes) * numerator // (numerator + denominator))
        is_feasible = probe_positions <= size - min_overlaps
        blocks = blocks[is_feasible]
        max_positions = (other_sizes - min_overlaps)[is_feasible]
        scan_ends = np.searchsorted(
            self._block_and_position, blocks << 32 | max_positions, side="right"
        )
        candidates = np.unique(
            self._owners[concat_ranges(self._block_starts[blocks], scan_ends)]
        )
        return candidates[candidates != set_id]

    def overlaps(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Count the tokens that each set in ``other_ids`` shares with set ``set_id``."""
        other_idx, _, positions = self._compare(set_id, other_ids)
        return np.bincount(other_idx[positions >= 0], minlength=len(other_ids))

    def differences(
        self, set_id: int, other_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the symmetric differences with set ``set_id`` as parallel arrays: index in ``other_ids``, token."""
        other_idx, tokens, positions = self._compare(set_id, other_ids)
        is_missing = np.ones((len(other_ids), self.sizes[set_id]), bool)
        is_missing[other_idx[positions >= 0], positions[positions >= 0]] = False
        missing_rows, missing_positions = np.nonzero(is_missing)
        return np.append(other_idx[positions < 0], missing_rows), np.append(
            tokens[positions < 0], self._tokens_of(set_id)[missing_positions]
        )

    def _tokens_of(self, set_id: int) -> np.ndarray:
        return self.tokens[self.bounds[set_id] : self.bounds[set_id + 1]]

    def _compare(
        self, set_id: int, other_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (index in ``other_ids``, token, position in set ``set_id`` or -1) for all tokens of the other sets."""
        probe_tokens = self._tokens_of(set_id)
        tokens = self.tokens[
            concat_ranges(self.bounds[other_ids], self.bounds[other_ids + 1])
        ]
        self._places[probe_tokens] = np.arange(len(probe_tokens))
        positions = self._places[tokens]
        self._places[probe_tokens] = -1
        return (
            np.repeat(np.arange(len(other_ids)), self.sizes[other_ids]),
            tokens,
            positions,
        )


def find_similar_pairs(
    sets: ShingleSets, is_left: np.ndarray, is_right: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (left, right) set pairs with Jaccard similarity of at least ``threshold``, each pair once.

    The two sides must be either identical or disjoint. All sets must be non-empty.
    """
    index = SkipIndex(sets)
    is_pending = is_left.copy()
    sizes, (numerator, denominator) = index.sizes, threshold.as_integer_ratio()
    max_distance = min(_MAX_FOLLOWER_DISTANCE, threshold / 2)

    def filter_pairs(
        row_ids: np.ndarray, column_ids: np.ndarray, overlaps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        matches = np.nonzero(
            (numerator + denominator) * overlaps
            >= numerator * (sizes[row_ids, None] + sizes[column_ids])
        )
        left_ids = row_ids[matches[0]]
        right_ids = column_ids[matches[1]]
        keep_mask = is_right[right_ids] & ((left_ids < right_ids) | ~is_left[right_ids])
        return left_ids[keep_mask], right_ids[keep_mask]

    for leader in np.flatnonzero(is_left):
        if not is_pending[leader]:
            continue
        is_pending[leader] = False
        candidates = index.probe(leader, threshold)
        overlaps = index.overlaps(leader, candidates)
        yield filter_pairs(np.array([leader]), candidates, overlaps[None])

        union_sizes = sizes[leader] + sizes[candidates] - overlaps
        distance_pct = -(-100 * (union_sizes - overlaps) // union_sizes)
        is_follower = is_pending[candidates] & (distance_pct <= int(100 * max_distance))
        if is_follower.sum() >= _MIN_FOLLOWERS:
            is_pending[candidates[is_follower]] = False
            # Jaccard distance obeys the triangle inequality, so this lower threshold finds every follower's matches.
            neighbours = np.append(
                index.probe(
                    leader, threshold - Fraction(distance_pct[is_follower].max(), 100)
                ),
                leader,
            )
            for followers, follower_overlaps in _derive_overlaps(
                index, leader, candidates[is_follower], neighbours
            ):
                yield filter_pairs(followers, neighbours, follower_overlaps)


def _derive_overlaps(
    index: SkipIndex, leader: int, followers: np.ndarray, neighbours: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the overlaps of ``followers`` with the leader's ``neighbours``, which must include the followers.

    If exactly one of two sets differs from the leader in a token, the two sets differ in that token too. So
    only the few tokens in which both differ from the leader need to be counted.
    """
    neighbour_idx, tokens = index.differences(leader, neighbours)
    leader_distances = np.bincount(neighbour_idx, minlength=len(neighbours))
    _, tokens, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    postings = neighbour_idx[np.argsort(tokens, kind="stable")]
    token_offsets = lengths_to_offsets(counts)
    follower_idx = np.flatnonzero(np.isin(neighbours, followers))
    for row_start in range(0, len(follower_idx), _FOLLOWERS_PER_STEP):
        rows = follower_idx[row_start : row_start + _FOLLOWERS_PER_STEP]
        shared_tokens = np.unique(
            tokens[np.isin(neighbour_idx, rows) & (counts[tokens] > 1)]
        )
        pair_distances = leader_distances[rows, None] + leader_distances
        for token_start in range(0, len(shared_tokens), _TOKENS_PER_STEP):
            token_batch = shared_tokens[token_start : token_start + _TOKENS_PER_STEP]
            diff_matrix = np.zeros((len(neighbours), len(token_batch)), np.float32)
            diff_rows = postings[
                concat_ranges(
                    token_offsets[token_batch], token_offsets[token_batch + 1]
                )
            ]
            diff_matrix[
                diff_rows, np.repeat(np.arange(len(token_batch)), counts[token_batch])
            ] = 1
            pair_distances -= 2 * (diff_matrix[rows] @ diff_matrix.T).astype(np.int64)
        yield neighbours[rows], (
            index.sizes[neighbours[rows], None]
            + index.sizes[neighbours]
            - pair_distances
        ) // 2
