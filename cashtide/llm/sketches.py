"""Vector sketches quantised to four bits per component, with a bound on the quantisation error.

By the triangle inequality, the angle between two vectors is at least the angle between their sketches minus
the *angular error* of each. This allows most pairs to be pruned using an eighth of the bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cashtide.llm.vectors import as_lists, as_matrix

_MAX_LEVEL = 7
_LEVELS_PER_WORD = 16
# Allows for rounding error in single-precision cosines.
_TOLERANCE = 1e-3


def encode_sketches(unit_vectors: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return each unit vector's sketch, packed into 64-bit words, and its error: the angle between the two.

    The error remains valid when a row holds only the leading components of its vector, even if they are all zero.
    """
    max_abs = np.abs(unit_vectors).max(axis=1, keepdims=True)
    levels = np.rint(
        _MAX_LEVEL
        * np.divide(
            unit_vectors, max_abs, out=np.ones_like(unit_vectors), where=max_abs > 0
        )
    )
    angular_errors = np.arccos(
        np.minimum(
            (levels * unit_vectors).sum(axis=1) / np.linalg.norm(levels, axis=1), 1
        )
    )
    padded = np.pad(levels, [(0, 0), (0, -unit_vectors.shape[1] % _LEVELS_PER_WORD)])
    high, low = np.hsplit((padded + _MAX_LEVEL).astype(np.uint8), 2)
    return as_lists((high << 4 | low).view("<i8")), angular_errors


def decode_sketches(sketches: pa.Array) -> np.ndarray:
    """Decode equal-length sketches into unit vectors."""
    packed = as_matrix(sketches, len(sketches[0]), np.dtype("<i8")).view(np.uint8)
    levels = np.hstack([packed >> 4, packed & 15]).astype(np.float32) - _MAX_LEVEL
    return levels / np.linalg.norm(levels, axis=1, keepdims=True)


def may_be_within_angle(
    angle: float, unit_vectors: np.ndarray, angular_errors: np.ndarray
) -> np.ndarray:
    """Return a pairwise mask over :func:`decode_sketches` output, false only if the true angle exceeds ``angle``."""
    min_cosines = (
        np.cos(np.minimum(angle + angular_errors + angular_errors.max(), np.pi))
        - _TOLERANCE
    )
    return unit_vectors @ unit_vectors.T >= min_cosines.astype(np.float32)[:, None]
