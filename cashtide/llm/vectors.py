"""Utilities for working with embedding columns as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame

from cashtide.llm.arrays import flatten_lists, concat_ranges

IS_FINITE = "coalesce(forall(embedding, x -> abs(x) < double('Infinity')), false)"

_MAX_PADDING = 4


def get_matrix_width(df: DataFrame, column: str) -> int:
    """Return the maximum vector length, ignoring outliers that would cause excessive padding."""
    max_size, mean_size = df.selectExpr(
        f"coalesce(max(size({column})), 0)", f"coalesce(avg(size({column})), 0)"
    ).first()
    if max_size > _MAX_PADDING * mean_size:
        [max_size] = (
            df.where(f"size({column}) <= {_MAX_PADDING * mean_size}")
            .selectExpr(f"max(size({column}))")
            .first()
        )
    return max(max_size, 1)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: DTypeLike = np.float64
) -> np.ndarray:
    """Convert vectors to matrix rows, truncating or zero-padding each to ``width``."""
    values, offsets = flatten_lists(vectors)
    lengths = np.minimum(np.diff(offsets), width)
    matrix = np.zeros((len(vectors), width), dtype)
    if lengths.sum() < len(values):
        values = values[concat_ranges(offsets[:-1], offsets[:-1] + lengths)]
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def compute_inner_products(
    vectors: pa.ListArray, prefixes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise inner products between the vectors at indices ``left`` and ``right``.

    ``prefixes`` holds the leading components as a matrix. Only vectors longer than its width incur extra work.
    """
    products = prefixes[left] @ prefixes[right].T
    width = prefixes.shape[1]
    is_long = np.diff(vectors.offsets) > width
    if is_long[left].any() and is_long[right].any():
        suffixes = pc.list_slice(vectors.filter(is_long), width)
        suffix_indices = is_long.cumsum() - 1
        sides = (suffix_indices[side[is_long[side]]] for side in (left, right))
        products[np.ix_(is_long[left], is_long[right])] += compute_inner_products(
            suffixes, as_matrix(suffixes, 2 * width), *sides
        )
    return products
