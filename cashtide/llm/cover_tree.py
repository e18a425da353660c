"""Cover trees and dual-tree maximum inner product search.

Node pairs are pruned with the bound from Curtin and Ram, "Dual-tree fast exact max-kernel
search" (2014).
"""

from __future__ import annotations

import numpy as np

from cashtide.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask

MAX_SCORE = 2**63 - 1
NO_SCORE = -(2**63)

_FANOUT = 16
_QUERIES_PER_SCAN = 1024
_ROWS_PER_STEP = 2048
# Allows for rounding error in distances and bounds, so that a tie with the threshold is never pruned.
_BOUND_TOLERANCE = 1e-9


def farthest_first_traversal(
    points: np.ndarray, first_centre: int, max_centres: int, radius: float = 0.0
) -> tuple[list[int], np.ndarray]:
    """Return up to ``max_centres`` centres that cover the points within ``radius``, and each point's nearest centre.

    Each new centre is the point farthest from the existing ones, so the distance between any two
    centres is at least the distance from any point to its centre.
    """
    centres = [first_centre]
    assignments = np.zeros(len(points), np.int64)
    distances = np.linalg.norm(points - points[first_centre], axis=1)
    while len(centres) < max_centres and distances.max() > radius:
        centres.append(int(distances.argmax()))
        new_distances = np.linalg.norm(points - points[centres[-1]], axis=1)
        assignments[new_distances < distances] = len(centres) - 1
        distances = np.minimum(distances, new_distances)
    return centres, assignments


def score_upper_bounds(
    centres: np.ndarray,
    radii: np.ndarray,
    other_centres: np.ndarray,
    other_radii: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the inner product of their points for each pair of balls from the two sets."""
    norms = np.linalg.norm(centres, axis=1)
    other_norms = np.linalg.norm(other_centres, axis=1)
    max_products = np.outer(norms + radii, other_norms + other_radii)
    return np.maximum(
        centres @ other_centres.T
        + max_products * (1 + _BOUND_TOLERANCE)
        - np.outer(norms, other_norms),
        NO_SCORE,
    )


class CoverTree:
    """A cover tree over integer ``vectors`` identified by ``ids``, with up to ``leaf_size`` vectors per leaf.

    Each node is centred on one of its points and stores its covering radius. Its children cover it at
    half that radius, or as tightly as the fanout limit allows. They are separated by at least their
    covering radius, and the first child inherits its parent's centre. Node 0 is the root, and the
    points of a node are ``order[start:stop]``.

    Leaves with a large radius defeat pruning. A node is therefore split regardless of size if its radius
    exceeds ``leaf_radius``, or if it spans much of the tree but consists of tight clusters.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        leaf_size: int = 128,
        leaf_radius: float = np.inf,
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.points = vectors.astype(float)
        self.order = np.arange(len(ids))
        nodes = [(0, 0, len(ids))]
        radii = []
        child_ranges = []
        for centre, start, stop in nodes:
            radius = np.linalg.norm(
                self.points[self.order[start:stop]] - self.points[centre], axis=1
            ).max()
            radii.append(radius)
            first_child = len(nodes)
            if stop - start > leaf_size:
                # Use a lower fanout for small nodes, because half-full leaves still give efficient matrix products.
                fanout = min(_FANOUT, 2 * (stop - start) // leaf_size)
                nodes += self._divide(centre, start, stop, radius, fanout)
            elif (
                radius > leaf_radius
                or radius > radii[0] / 4
                and self._falls_apart(start, stop, radius)
            ):
                nodes += self._divide(centre, start, stop, radius, _FANOUT)
            child_ranges.append((first_child, len(nodes)))
        centres, self.starts, self.stops = np.array(nodes).T
        self.centres, self.radii, self.sizes = (
            self.points[centres],
            np.array(radii),
            self.stops - self.starts,
        )
        self.child_starts, self.child_stops = np.array(child_ranges).T
        self.is_leaf = self.child_starts == self.child_stops

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all points under ``nodes``."""
        return self.order[concat_ranges(self.starts[nodes], self.stops[nodes])]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the direct children of ``nodes``."""
        return concat_ranges(self.child_starts[nodes], self.child_stops[nodes])

    def leaves(self, nodes: np.ndarray) -> np.ndarray:
        """Return the leaves at or below ``nodes``, ordered by start offset."""
        while not self.is_leaf[nodes].all():
            nodes = np.append(nodes[self.is_leaf[nodes]], self.children(nodes))
        return nodes[np.argsort(self.starts[nodes])]

    @property
    def typical_leaf_radius(self) -> float:
        """The median leaf radius, weighted by the number of points in each leaf."""
        return float(
            np.median(np.repeat(self.radii[self.is_leaf], self.sizes[self.is_leaf]))
        )

    def _falls_apart(self, start: int, stop: int, radius: float) -> bool:
        """Return whether the points form a few clusters, each with at most a quarter of ``radius``."""
        points = self.points[self.order[start:stop]]
        centres, assignments = farthest_first_traversal(
            points, 0, min(_FANOUT, len(points) // 2), radius / 4
        )
        return (
            np.linalg.norm(points - points[centres][assignments], axis=1).max()
            <= radius / 4
        )

    def _divide(
        self, centre: int, start: int, stop: int, radius: float, fanout: int
    ) -> list[tuple[int, int, int]]:
        if radius == 0:
            middle = (start + stop) // 2
            return [(centre, start, middle), (centre, middle, stop)]
        members = self.order[start:stop].copy()
        centres, assignments = farthest_first_traversal(
            self.points[members], (members == centre).argmax(), fanout, radius / 2
        )
        self.order[start:stop] = members[np.argsort(assignments, kind="stable")]
        stops = start + np.bincount(assignments).cumsum()
        return list(zip(members[centres], [start, *stops[:-1]], stops))


class DualTreeSearch:
    """Find the top ``k`` inner products of each query with the data, breaking ties by lowest id.

    ``thresholds`` are scores that each query is known to reach ``k`` times elsewhere; lower scores are
    pruned. ``scores`` and ``ids`` have one row per query, best first, padded with :data:`NO_SCORE`.
    ``compared`` counts the inner products computed, including those between centres.
    """

    def __init__(
        self, queries: CoverTree, data: CoverTree, k: int, thresholds: np.ndarray
    ) -> None:
        self._queries = queries
        self._data = data
        self._k = k
        self._floors = thresholds.copy()
        self.scores = np.full((len(thresholds), k), NO_SCORE)
        self.ids = np.zeros((len(thresholds), k), np.int64)
        self.compared = 0
        max_norms = [
            np.linalg.norm(tree.points, axis=1).max() for tree in (queries, data)
        ]
        self._doubles_are_exact = max_norms[0] * max_norms[1] < 2**52
        stack = [(np.array([0]), np.array([0]))]
        while stack:
            query_node, data_nodes = stack.pop()
            if not len(data_nodes := self._descend(query_node, data_nodes)):
                continue
            children = (
                query_node
                if queries.is_leaf[query_node]
                else queries.children(query_node)
            )
            is_large = ~queries.is_leaf[children] & (
                queries.sizes[children] > _QUERIES_PER_SCAN
            )
            stack += [(child, data_nodes) for child in children[is_large, None]]
            query_leaves = queries.leaves(children[~is_large])
            data_leaves = data.leaves(data_nodes)
            batch_ids = queries.sizes[query_leaves].cumsum() // _QUERIES_PER_SCAN
            for batch_id in np.unique(batch_ids):
                self._scan(query_leaves[batch_ids == batch_id], data_leaves)

    def _descend(self, query_node: np.ndarray, data_nodes: np.ndarray) -> np.ndarray:
        """Expand data nodes down to the query node's radius, pruning those whose bound is below its threshold."""
        data = self._data
        threshold = self._worst(query_node)
        while True:
            data_nodes = data_nodes[
                self._bounds(query_node, data_nodes)[0] >= threshold
            ]
            should_expand = ~data.is_leaf[data_nodes] & (
                data.radii[data_nodes] > self._queries.radii[query_node]
            )
            if not should_expand.any():
                return data_nodes
            data_nodes = np.concatenate(
                [data_nodes[~should_expand], data.children(data_nodes[should_expand])]
            )

    def _scan(self, query_leaves: np.ndarray, data_leaves: np.ndarray) -> None:
        """Search the data leaves for each query leaf, trying the best candidates first to raise its thresholds."""
        bounds = self._bounds(query_leaves, data_leaves)
        sizes = self._data.sizes[data_leaves]
        estimates = (
            self._queries.centres[query_leaves] @ self._data.centres[data_leaves].T
        )
        seed_counts = np.zeros(len(query_leaves), np.int64)
        while len(pending := np.flatnonzero(seed_counts < min(self._k, sizes.sum()))):
            best = estimates[pending].argmax(axis=1)
            estimates[pending, best] = -np.inf
            seed_counts[pending] += sizes[best]
        self._visit(
            query_leaves, data_leaves, np.where(estimates == -np.inf, bounds, -np.inf)
        )
        self.scores[self._queries.members(query_leaves)] = NO_SCORE
        self._visit(query_leaves, data_leaves, bounds)

    def _visit(
        self, query_leaves: np.ndarray, data_leaves: np.ndarray, bounds: np.ndarray
    ) -> None:
        """Score the leaf pairs whose bound reaches the query leaf's threshold, in a single batch if most do."""
        starts = np.flatnonzero(
            run_start_mask(self._data.sizes[data_leaves].cumsum() // _ROWS_PER_STEP)
        )
        for start, stop in zip(starts, [*starts[1:], len(data_leaves)]):
            is_candidate = bounds[:, start:stop] >= self._worst(query_leaves)[:, None]
            candidates = np.flatnonzero(is_candidate.any(axis=0))
            density = np.average(
                is_candidate.mean(axis=0),
                weights=self._data.sizes[data_leaves[start:stop]],
            )
            for batch in [candidates] if density > 0.5 else candidates[:, None]:
                rows = self._queries.members(
                    query_leaves[is_candidate[:, batch].any(axis=1)]
                )
                self._offer(rows, self._data.members(data_leaves[start + batch]))

    def _worst(self, query_nodes: np.ndarray) -> np.ndarray:
        starts = lengths_to_offsets(self._queries.sizes[query_nodes])[:-1]
        return np.minimum.reduceat(
            self._floors[self._queries.members(query_nodes)], starts
        )

    def _bounds(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> np.ndarray:
        queries, data = self._queries, self._data
        self.compared += len(query_nodes) * len(data_nodes)
        return score_upper_bounds(
            queries.centres[query_nodes],
            queries.radii[query_nodes],
            data.centres[data_nodes],
            data.radii[data_nodes],
        )

    def _offer(self, rows: np.ndarray, columns: np.ndarray) -> None:
        ids = self._data.ids[columns]
        scores = self._products(rows, columns)
        meets_threshold = scores >= self._floors[rows, None]
        # Few scores meet a threshold once it has risen, so rank only the rows and columns that contain one.
        row_mask = meets_threshold.any(axis=1)
        column_mask = meets_threshold.any(axis=0)
        id_order = np.flatnonzero(column_mask)[np.argsort(ids[column_mask])]
        rows = rows[row_mask]
        ids = ids[id_order]
        scores = scores.take(id_order, axis=1)[row_mask].astype(np.int64)
        scores[scores < self._floors[rows, None]] = NO_SCORE
        row_indices, best_scores, best_ids = (
            np.arange(len(rows)),
            [self.scores[rows]],
            [self.ids[rows]],
        )
        for _ in range(min(self._k, len(ids))):
            best = scores.argmax(axis=1)
            best_scores.append(scores[row_indices, best])
            best_ids.append(ids[best])
            scores[row_indices, best] = NO_SCORE
        best_scores, best_ids = np.column_stack(best_scores), np.column_stack(best_ids)
        top_k = np.lexsort((best_ids, ~best_scores))[:, : self._k]
        self.scores[rows], self.ids[rows] = (
            np.take_along_axis(array, top_k, 1) for array in (best_scores, best_ids)
        )
        self._floors[rows] = np.maximum(self._floors[rows], self.scores[rows, -1])

    def _products(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        self.compared += len(rows) * len(columns)
        if self._doubles_are_exact:
            return self._queries.points[rows] @ self._data.points[columns].T
        exact_products = (
            self._queries.vectors[rows].astype(object)
            @ self._data.vectors[columns].astype(object).T
        )
        return np.clip(exact_products, -MAX_SCORE, MAX_SCORE).astype(np.int64)
