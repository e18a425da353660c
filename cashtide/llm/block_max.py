"""Exact nearest-neighbour search over TF-IDF vectors, using a block-max inverted index.

Implements Block-Max MaxScore (Ding and Suel, 2011; Dimopoulos, Nepomnyachiy and Suel, 2013). A full-document query
has hundreds of terms, and nearly all matching postings belong to the most common ones, which have the lowest
weights. Only the posting lists of the remaining terms are scanned. Each common term is replaced by its maximum
weight in each small block of vectors, giving an upper bound on its contribution. Common-term postings are read
only for the few vectors whose upper bound still reaches the kth best score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cashtide.llm.arrays import (
    runs_to_binary,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from cashtide.llm.terms import TermCounts, sublinear_tf

_QUERIES_PER_STEP = 64
# Weighting and sorting postings takes several times their size in memory, so build the index in chunks of this size.
_POSTINGS_PER_STEP = 2**17
# Allows for rounding error in the upper bounds, which are computed in single precision.
_UPPER_BOUND_FACTOR = 1 + 1e-4
# Scores are rounded to this many bits so that summation order does not affect tie-breaking.
_SCORE_BITS = 40


class SparseQueries(NamedTuple):
    """Sparse query vectors in coordinate (COO) format, ordered by the query index in ``owners``."""

    owners: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def where(self, selector: np.ndarray | slice) -> SparseQueries:
        """Return the entries selected by a mask, index array or slice."""
        return SparseQueries(*(column[selector] for column in self))


class Hits(NamedTuple):
    """Search results as parallel arrays of query index, vector index and score."""

    queries: np.ndarray = np.empty(0, np.int64)
    vectors: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0)

    def merged(self, *others: Hits, k: int) -> Hits:
        """Merge with ``others`` and keep the top ``k`` hits per query, by descending score, then lowest vector index."""
        queries, vectors, scores = map(np.concatenate, zip(self, *others))
        order = np.lexsort((vectors, -scores, queries))
        order = order[
            np.arange(len(order)) - np.searchsorted(queries[order], queries[order]) < k
        ]
        return Hits(queries[order], vectors[order], scores[order])

    def floors(self, queries: int, k: int) -> np.ndarray:
        """Return each query's kth best score from :meth:`merged` hits, or 0 if it has fewer than ``k`` hits."""
        counts = np.bincount(self.queries, minlength=queries)
        thresholds = np.zeros(queries)
        thresholds[counts == k] = self.scores[counts.cumsum()[counts == k] - 1]
        return thresholds


class _Postings(NamedTuple):
    """Postings as parallel arrays of posting list id, term frequency and vector position."""

    lists: np.ndarray
    counts: np.ndarray
    places: np.ndarray

    def of_lists(self, first: int, stop: int) -> _Postings:
        """Return the postings whose list id is in ``[first, stop)``."""
        indices = np.flatnonzero((self.lists >= first) & (self.lists < stop))
        return _Postings(*(column[indices] for column in self))

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the list id, term frequency and length of each run, and the concatenated positions of all runs."""
        order = np.argsort(
            self.lists.astype(np.int64) << 32 | self.counts, kind="stable"
        )
        list_ids, counts, places = (column[order] for column in self)
        starts = np.flatnonzero(run_start_mask(list_ids, counts))
        return (
            list_ids[starts],
            counts[starts],
            np.diff(starts, append=len(order)).astype(places.dtype),
            places,
        )


class BlockMaxIndex:
    """Inverted index of L2-normalised document vectors: the sublinear TF of ``counts`` times ``term_weights``.

    Vectors with similar norms are grouped into blocks. A common term's posting list is stored as a dense column of
    counts. Other lists are stored as *runs* of equal count, which share one weight and so only need positions.
    ``postings_read`` counts the postings read across all searches.
    """

    def __init__(
        self,
        counts: TermCounts,
        term_weights: np.ndarray,
        num_common_terms: int = 256,
        block_size: int = 4,
    ) -> None:
        num_docs = len(counts.bounds) - 1
        list_sizes = np.zeros(len(term_weights), np.int64)
        norms = np.zeros(num_docs)
        self._list_maxima = np.zeros(len(term_weights), np.float32)
        for start, stop in _iter_chunk_ranges(counts.bounds):
            chunk = counts.of_texts(start, stop)
            doc_indices = chunk.owners
            weights = sublinear_tf(chunk.counts) * term_weights[chunk.terms]
            norms[start:stop] = np.sqrt(
                np.bincount(doc_indices, weights**2, stop - start)
            )
            upper_bounds = _UPPER_BOUND_FACTOR * weights / norms[start + doc_indices]
            np.maximum.at(
                self._list_maxima, chunk.terms, upper_bounds.astype(np.float32)
            )
            np.add.at(list_sizes, chunk.terms, 1)

        # Positions form a grid in which row i holds the ith vector of every block.
        self._grid = (block_size, -(-num_docs // block_size))
        blocks, rows = np.divmod(
            np.argsort(np.argsort(norms, kind="stable")), block_size
        )
        places = (rows * self._grid[1] + blocks).astype(
            np.min_scalar_type(num_docs + block_size)
        )
        self._vectors, self._scales = np.zeros(np.prod(self._grid), np.int64), np.zeros(
            np.prod(self._grid)
        )
        self._vectors[places], self._scales[places] = np.arange(num_docs), 1 / np.where(
            norms > 0, norms, np.inf
        )

        # Number the posting lists by descending length so that the most frequently read ones are close in memory.
        frequency_order = np.argsort(-list_sizes, kind="stable")
        self._lists = np.argsort(frequency_order).astype(np.int32)
        list_weights = term_weights[frequency_order]
        postings = _Postings(
            self._lists[counts.terms],
            counts.counts,
            places.repeat(np.diff(counts.bounds)),
        )
        self._store_columns(
            *postings.of_lists(0, num_common_terms), list_weights[:num_common_terms]
        )
        ranges = _iter_chunk_ranges(
            lengths_to_offsets(list_sizes[frequency_order[num_common_terms:]])
        )
        rare_postings = (
            postings.of_lists(num_common_terms + start, num_common_terms + stop)
            for start, stop in ranges
        )
        self._store_runs(rare_postings, list_weights)
        self.postings_read = 0

    def ceilings(self, queries: SparseQueries, count: int) -> np.ndarray:
        """Return an upper bound on the score for each of the ``count`` queries."""
        return np.bincount(
            queries.owners, queries.weights * self._list_maxima[queries.terms], count
        )

    def nearest(self, queries: SparseQueries, thresholds: np.ndarray, k: int) -> Hits:
        """Return each query's top ``k`` vectors whose dot product is positive and at least its threshold."""
        starts = np.flatnonzero(run_start_mask(queries.owners))[
            ::_QUERIES_PER_STEP
        ].tolist()
        results = []
        for batch in map(queries.where, map(slice, starts, [*starts[1:], None])):
            query_ids, local_ids = np.unique(batch.owners, return_inverse=True)
            hits = self._search(
                SparseQueries(local_ids, self._lists[batch.terms], batch.weights),
                thresholds[query_ids],
                k,
            )
            results.append(hits._replace(queries=query_ids[hits.queries]))
        return Hits().merged(*results, k=k)

    def _store_columns(
        self,
        list_ids: np.ndarray,
        counts: np.ndarray,
        places: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        unique_counts, levels = np.unique(counts, return_inverse=True)
        self._column_weights, self._level_weights = weights.copy(), np.append(
            0, sublinear_tf(unique_counts)
        )
        self._levels = np.zeros(
            (len(self._scales), len(weights)), np.min_scalar_type(len(unique_counts))
        )
        self._levels[places, list_ids] = levels + 1
        self._block_maxima = np.zeros((len(weights), self._grid[1]), np.float32)
        upper_bounds = (
            _UPPER_BOUND_FACTOR
            * sublinear_tf(counts)
            * weights[list_ids]
            * self._scales[places]
        )
        np.maximum.at(
            self._block_maxima,
            (list_ids, places % self._grid[1]),
            upper_bounds.astype(np.float32),
        )

    def _store_runs(self, postings: Iterable[_Postings], weights: np.ndarray) -> None:
        list_ids, counts, self._run_sizes, places = map(
            np.concatenate, zip(*(chunk.runs() for chunk in postings))
        )
        self._run_weights = sublinear_tf(counts) * weights[list_ids]
        self._list_runs = lengths_to_offsets(
            np.bincount(list_ids, minlength=len(weights))
        ).astype(np.int32)
        self._runs, self._place_type = (
            runs_to_binary(places, lengths_to_offsets(self._run_sizes)),
            places.dtype,
        )

    def _search(self, queries: SparseQueries, thresholds: np.ndarray, k: int) -> Hits:
        """Search one batch of queries whose terms are given as posting list ids."""
        common_weights = np.zeros((len(thresholds), len(self._column_weights)))
        is_common = queries.terms < common_weights.shape[1]
        common_weights[queries.owners[is_common], queries.terms[is_common]] = (
            queries.weights[is_common]
        )
        block_bounds = (common_weights.astype(np.float32) @ self._block_maxima)[:, None]
        partial_scores = self._read_runs(queries.where(~is_common), len(thresholds))
        score_grid = partial_scores.reshape(len(thresholds), *self._grid)

        # Seed missing thresholds by scoring the vector with the highest estimate in each of several buckets.
        num_buckets = 6 * k
        bucket_size = len(self._scales) // (6 * k)
        if bucket_size and not thresholds.all():
            estimates = (score_grid + block_bounds / 2).reshape(len(thresholds), -1)[
                :, -num_buckets * bucket_size :
            ]
            best_in_bucket = estimates.reshape(
                len(thresholds), bucket_size, num_buckets
            ).argmax(axis=1)
            places = (
                len(self._scales)
                - num_buckets * (bucket_size - best_in_bucket)
                + np.arange(num_buckets)
            )
            seed_hits = self._complete(
                np.repeat(np.arange(len(thresholds)), num_buckets),
                places.ravel(),
                partial_scores,
                common_weights,
            )
            thresholds = np.maximum(
                thresholds, seed_hits.merged(k=k).floors(len(thresholds), k)
            )

        candidates = np.flatnonzero(
            score_grid
            > thresholds[:, None, None] * (1 - 4 / 2**_SCORE_BITS) - block_bounds
        )
        hits = self._complete(
            *np.divmod(candidates, len(self._scales)), partial_scores, common_weights
        )
        return Hits(
            *(column[hits.scores >= thresholds[hits.queries]] for column in hits)
        ).merged(k=k)

    def _read_runs(self, queries: SparseQueries, count: int) -> np.ndarray:
        """Return the partial scores that the given terms contribute for each query and vector position."""
        starts = self._list_runs[queries.terms]
        stops = self._list_runs[queries.terms + 1]
        runs = concat_ranges(starts, stops)
        partial_scores = np.empty((count, len(self._scales)))
        run_scores = (
            np.repeat(queries.weights, stops - starts) * self._run_weights[runs]
        )
        sizes = self._run_sizes[runs]
        run_offsets = lengths_to_offsets(stops - starts)[
            np.searchsorted(queries.owners, np.arange(count + 1))
        ]
        offsets = lengths_to_offsets(sizes)[run_offsets].tolist()
        places = np.frombuffer(
            self._runs.take(runs).buffers()[2], self._place_type, offsets[-1]
        )
        for row, run_slice, posting_slice in zip(
            partial_scores,
            map(slice, run_offsets, run_offsets[1:]),
            map(slice, offsets, offsets[1:]),
        ):
            sums = np.bincount(
                places[posting_slice],
                run_scores[run_slice].repeat(sizes[run_slice]),
                len(row),
            )
            np.multiply(sums, self._scales, out=row)
        self.postings_read += len(places)
        return partial_scores

    def _complete(
        self,
        queries: np.ndarray,
        places: np.ndarray,
        partial_scores: np.ndarray,
        common_weights: np.ndarray,
    ) -> Hits:
        """Add the common-term contributions to ``partial_scores`` for the given (query, position) pairs."""
        offsets = np.searchsorted(queries, np.arange(len(common_weights) + 1)).tolist()
        common_scores = np.zeros(len(places))
        for weights, query_slice in zip(
            common_weights * self._column_weights, map(slice, offsets, offsets[1:])
        ):
            if query_slice.start < query_slice.stop:
                [columns] = weights.nonzero()
                levels = self._levels.take(places[query_slice], axis=0).take(
                    columns, axis=1
                )
                common_scores[query_slice] = self._level_weights.take(levels).dot(
                    weights[columns]
                )
                self.postings_read += levels.size
        mantissas, exponents = np.frexp(
            partial_scores[queries, places] + common_scores * self._scales[places]
        )
        scores = np.ldexp(
            np.rint(np.ldexp(mantissas, _SCORE_BITS)), exponents - _SCORE_BITS
        )
        return Hits(
            queries[scores > 0], self._vectors[places[scores > 0]], scores[scores > 0]
        )


def _iter_chunk_ranges(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split vectors or posting lists by ``offsets`` into one or more ranges of about ``_POSTINGS_PER_STEP`` postings."""
    split_points = np.searchsorted(
        offsets, np.arange(_POSTINGS_PER_STEP, offsets[-1], _POSTINGS_PER_STEP)
    )
    return pairwise([0, *np.unique(split_points).tolist(), len(offsets) - 1])
