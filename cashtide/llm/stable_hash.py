"""Euclidean p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004) with multi-probe (Lv et al., 2007).

Each hash table buckets a vector by a few quantised Gaussian projections, so nearby vectors are likely to
collide. Near misses lie close to the same bucket boundary, so each vector also *probes* the buckets across
its nearest boundaries. Both vectors of a pair probe, so they can collide even when two buckets apart.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

SAMPLE_SIZE = 2048

_PROJECTION_COUNTS = range(5, 65)
_WIDTHS_IN_RADII = (3, 4, 5)
_COSINE_BINS = 256
_TRIAL_PAIRS = 10_000
_NO_COLLISION = np.int8(127)
# Round vectors and projection directions to this grid so that hashing is deterministic across machines.
_GRID = 2**18


@dataclass(frozen=True)
class PStableLsh:
    """LSH with ``tables`` hash tables, each using ``projections`` Gaussian projections quantised by ``width``.

    In each table, a vector is assigned to its primary bucket and ``probes`` neighbouring buckets.
    """

    dimensions: int
    tables: int
    projections: int
    width: float
    probes: int = 0
    seed: int = 0

    @classmethod
    def tuned(
        cls,
        num_vectors: int,
        dimensions: int,
        threshold: float,
        recall: float,
        bucket_size: int,
        sample: np.ndarray | None = None,
        probes: int = 0,
    ) -> PStableLsh:
        """Return the cheapest configuration that achieves ``recall`` for pairs at or above the cosine ``threshold``.

        A table's cost is constant up to ``bucket_size`` false positives per vector and grows linearly beyond that,
        so the cheapest configuration has buckets of about that size. False positives are estimated from pairwise
        distances in a ``sample`` of the unit vectors. Without a sample, a uniform distribution is assumed.
        """
        if not 0 <= probes <= _PROJECTION_COUNTS[-1]:
            raise ValueError(f"A table allows 0 to {_PROJECTION_COUNTS[-1]} probes")
        radius = math.sqrt(max(2 - 2 * threshold, 1e-4))
        if sample is None:
            sample = np.random.default_rng(0).standard_normal((SAMPLE_SIZE, dimensions))
            sample /= np.linalg.norm(sample, axis=1, keepdims=True)
        cosines = (sample @ sample.T)[np.triu_indices(len(sample), 1)]
        pair_counts, bin_edges = np.histogram(cosines, _COSINE_BINS, (-1, threshold))
        dissimilar_counts = (
            (1 + probes) * num_vectors * pair_counts / max(len(cosines), 1)
        )
        distances = np.sqrt(2 - bin_edges[:-1] - bin_edges[1:])
        configs = []
        for width_ratio in _WIDTHS_IN_RADII:
            width = width_ratio * radius
            p_near = estimate_collision_probabilities(width_ratio, probes)
            p_far = np.array(
                list(map(_projection_collision_probability, width / distances))
            )
            for projections in range(
                max(probes, _PROJECTION_COUNTS.start), _PROJECTION_COUNTS.stop
            ):
                tables = math.ceil(
                    math.log1p(-recall) / math.log1p(-p_near[projections - 1])
                )
                configs.append(
                    (
                        tables
                        * max(bucket_size, dissimilar_counts @ p_far**projections),
                        tables,
                        projections,
                        width,
                    )
                )
        return cls(dimensions, *min(configs)[1:], probes)

    def buckets(
        self, unit_vectors: np.ndarray, tables: slice = slice(None)
    ) -> np.ndarray:
        """Return one row of bucket keys per vector: for each table, the primary bucket and then the probed ones."""
        directions, offsets, strides = self._drawn
        projected = (
            np.tensordot(np.rint(unit_vectors * _GRID), directions[:, tables], 1)
            / (_GRID**2 * self.width)
            + offsets[tables]
        )
        base_keys = (np.floor(projected).astype(np.int64) * strides).sum(
            axis=2, keepdims=True
        )
        edge_distances, deltas = _nearest_bucket_edges(projected)
        nearest = np.argsort(edge_distances, axis=2, kind="stable")[..., : self.probes]
        keys = np.concatenate(
            [
                base_keys,
                base_keys + np.take_along_axis(deltas, nearest, 2) * strides[nearest],
            ],
            axis=2,
        )
        return keys.reshape(len(unit_vectors), math.prod(keys.shape[1:]))

    def first_meetings(
        self,
        unit_vectors: np.ndarray,
        left_indices: np.ndarray,
        right_indices: np.ndarray,
        table: int,
        bucket: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate index pairs by dropping those that collide in an earlier table or a lower bucket of this one."""
        keys = self.buckets(unit_vectors, slice(table + 1)).reshape(
            len(unit_vectors), table + 1, 1 + self.probes
        )
        for table_index, table_keys in enumerate(keys.swapaxes(0, 1)):
            if not len(left_indices):
                break
            left_keys = table_keys[left_indices]
            collides = np.logical_or.reduce(
                [
                    left_keys == probe_keys[right_indices, None]
                    for probe_keys in table_keys.T
                ]
            )
            is_new = ~(
                collides if table_index < table else collides & (left_keys < bucket)
            ).any(axis=1)
            left_indices, right_indices = left_indices[is_new], right_indices[is_new]
        return left_indices, right_indices

    @cached_property
    def _drawn(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Random projection directions and offsets, and each projection's stride in the 64-bit bucket key."""
        rng = np.random.default_rng(self.seed)
        directions = np.rint(
            rng.standard_normal((self.dimensions, self.tables, self.projections))
            * _GRID
        )
        strides = (
            rng.integers(2**64, size=self.projections, dtype=np.uint64).view(np.int64)
            | 1
        )
        return directions, rng.random((self.tables, self.projections)), strides


def estimate_collision_probabilities(steps: float, probes: int) -> np.ndarray:
    """Estimate the probability that two points collide in one table with 1, 2, ... projections.

    ``steps`` is the bucket width divided by the distance between the points. Multi-probe has no closed form,
    so it uses a Monte Carlo estimate minus two standard errors.
    """
    p_unprobed = _projection_collision_probability(steps) ** np.arange(
        1, _PROJECTION_COUNTS.stop
    )
    if not probes:
        return p_unprobed
    rng = np.random.default_rng(0)
    points = rng.random((_TRIAL_PAIRS, len(p_unprobed)))
    p_probed = (
        _probes_needed(points, points + rng.standard_normal(points.shape) / steps)
        <= probes
    ).mean(axis=0)
    return np.maximum(p_unprobed, p_probed - 2 * np.sqrt(p_probed / _TRIAL_PAIRS))


def _probes_needed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return how many probes each pair of projected points needs to collide on its first 1, 2, ... projections."""
    deltas = np.floor(right) - np.floor(left)
    mismatches = np.cumsum(deltas != 0, axis=1, dtype=np.int8)

    def get_probe_rank(
        nth_mismatch: int, projected: np.ndarray, required_deltas: np.ndarray
    ) -> np.ndarray:
        (edge_distances, probe_deltas), indices = _nearest_bucket_edges(projected), (
            mismatches == nth_mismatch
        ).argmax(axis=1, keepdims=True)
        ranks = 1 + np.cumsum(
            edge_distances < np.take_along_axis(edge_distances, indices, 1),
            axis=1,
            dtype=np.int8,
        )
        return np.where(
            np.take_along_axis(probe_deltas == required_deltas, indices, 1),
            ranks,
            _NO_COLLISION,
        )

    first_ranks, second_ranks = (
        np.stack([get_probe_rank(n, left, deltas), get_probe_rank(n, right, -deltas)])
        for n in (1, 2)
    )
    one_sided = first_ranks.min(axis=0)
    two_sided = np.maximum(first_ranks, second_ranks[::-1]).min(axis=0)
    return np.select(
        [mismatches == 0, mismatches == 1, mismatches == 2],
        [0, one_sided, two_sided],
        _NO_COLLISION,
    )


def _nearest_bucket_edges(projected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each projected value's distance to its nearest bucket edge, and that edge's direction (-1 or 1)."""
    fractional = projected - np.floor(projected)
    return np.minimum(fractional, 1 - fractional), np.where(fractional < 0.5, -1, 1)


def _projection_collision_probability(steps: float) -> float:
    """Return the collision probability for one projection, where ``steps`` is bucket width divided by distance."""
    return math.erf(steps / math.sqrt(2)) - math.sqrt(2 / math.pi) / steps * (
        1 - math.exp(-(steps**2) / 2)
    )
