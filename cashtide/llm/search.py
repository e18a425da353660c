"""Exact top-k inner-product search with two cover trees, one over the queries and one over the data.

Spark handles the top level of both trees. Centres chosen from a bounded sample partition both sides into
*cells*, which are packed consecutively into blocks: small cells share a task, and a large cell spans many. Each
query first searches one block of its own cell to get a lower bound on its kth score. A cell's queries are then
paired only with the data cells that, given the two covering radii, could reach the smallest of those bounds.
Each task builds the lower levels of the trees, splitting the query tree until its leaf radius matches the data
tree's, and continues pruning; see :mod:`cashtide.llm.cover_tree`.

Pruning depends on the data distribution. Most pairs are skipped for clustered vectors. For uniformly distributed
high-dimensional vectors none are, and the cost is that of a blocked matrix multiplication.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtide.functions.expressions import derive, literal, aliased_columns
from cashtide.llm.arrays import lengths_to_offsets
from cashtide.llm.cover_tree import (
    NO_SCORE,
    CoverTree,
    DualTreeSearch,
    farthest_first_traversal,
    score_upper_bounds,
)
from cashtide.llm.frames import top_n_per_key, ship_library, stored, with_struct_fields
from cashtide.llm.vectors import IS_FINITE, as_matrix, get_matrix_width
from cashtide.sources.tables import create_empty_df

# These limit everything that is collected or broadcast: the sample, one row per cell, and one row per cell pair.
MAX_CELLS = 512
SAMPLE_SIZE = 4096
# Limits a block of vectors, or the sample, to about 16 MB.
BLOCK_COMPONENTS = 2 * 1024**2

_MIN_BLOCK_SIZE = 4096
_CELLS_PER_BLOCK = 32
_HITS_SCHEMA = "query long, query_id long, vec_id long, score long, is_own boolean"


def quantise(embeddings: DataFrame, scale: float = 256.0) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``, computing ``floor(scale * x)`` per component in double precision.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    vector_expr = f"transform(embedding, x -> floor({literal(float(scale))} * double(x))) AS vector"
    return embeddings.where(IS_FINITE).selectExpr("vec_id", vector_expr)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 5,
    block_size: int | None = None,
    compared: Accumulator | None = None,
) -> DataFrame:
    """Return the top ``k`` rows of ``data`` by inner product for each query, or all rows if there are fewer.

    Both inputs have ``vec_id`` and an integer ``vector``, as produced by :func:`quantise`. The result has
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties are broken by ascending ``vec_id``. One
    self-match (a row with the same id and vector) is excluded per query. Each task holds about ``block_size``
    vectors per side. A row is shuffled once for each block it is paired with, so by default blocks are as large
    as :data:`BLOCK_COMPONENTS` allows while still giving every core a block. Block size does not affect the
    result. ``compared`` counts the inner products computed by the tasks, which shows how effective pruning is.

    Rows with a null id, vector or component are dropped. Shorter vectors are treated as zero-padded, but an
    unusually long vector does not increase the padding of the others. Each duplicate query row gets its own
    results, and duplicate data rows can occupy several ranks. Scores are exact and saturate at the 64-bit
    limits. The result is empty if either input is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(data.sparkSession)
    queries, data = stored(
        derive(_prepare_vectors(queries), row="monotonically_increasing_id()")
    ), _prepare_vectors(data)
    # Search for k + 1 hits because one of them may be the query's self-match.
    partial_hits = (
        _TopKSearch(k + 1, width, compared).run(*sides, block_size)
        for *sides, width in _split_by_dimension(queries, data)
    )
    hits = reduce(
        DataFrame.union, partial_hits, create_empty_df(data.sparkSession, _HITS_SCHEMA)
    )
    return (
        top_n_per_key(hits, "query", "score DESC, vec_id", k + 1)
        .transform(
            derive, own_rank=f"min(IF(is_own, rank, {k + 1})) OVER (PARTITION BY query)"
        )
        .where("rank != own_rank")
        .selectExpr(
            "query_id", "rank - int(rank > own_rank) AS rank", "vec_id", "score"
        )
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    typed_df = valid_df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return derive(typed_df, identity="xxhash64(vec_id, vector)")


def _split_by_dimension(
    queries: DataFrame, data: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame, int]]:
    """Yield ``(queries, data, width)`` splits that cover each pair once. Beyond ``width``, one side is all zeros."""
    while not (queries.isEmpty() or data.isEmpty()):
        width = get_matrix_width(
            queries.select("vector").union(data.select("vector")), "vector"
        )
        exceeds_width = F.size("vector") > width
        yield queries.where(~exceeds_width), data, width
        if not (queries := queries.where(exceeds_width)).isEmpty():
            yield queries, data.where(~exceeds_width), width
        data = data.where(exceeds_width)


class _CellPartitions:
    """Materialised ``rows``, each assigned to a ``block`` based on its ``cell``, with a per-cell ``summary``."""

    def __init__(self, df: DataFrame, block_size: int, **extra_aggs: str) -> None:
        aggs = aliased_columns(radius="max(distance)", members="count(*)", **extra_aggs)
        self.summary = df.groupBy("cell").agg(*aggs).toArrow().sort_by("cell")
        self.numbers, self.radii = (
            self.summary["cell"].to_numpy(),
            self.summary["radius"].to_numpy(),
        )
        offsets = lengths_to_offsets(self.summary["members"].to_numpy())
        self.first_blocks = offsets[:-1] // block_size
        self.last_blocks = (offsets[1:] - 1) // block_size
        self.middle_blocks = (offsets[:-1] + offsets[1:]) // 2 // block_size
        cell_ranges = {
            "start": offsets[:-1],
            "members": np.diff(offsets),
            "middle_block": self.middle_blocks,
        }
        block_expr = f"(start + pmod(xxhash64(row), members)) DIV {block_size}"
        self.rows = derive(
            _join_cell_attributes(df, cell=self.numbers, **cell_ranges),
            block=block_expr,
        )

    def sent(
        self,
        candidate_mask: np.ndarray,
        first_blocks: np.ndarray,
        last_blocks: np.ndarray,
    ) -> DataFrame:
        """Replicate each row once per ``other_block`` of the cells that ``candidate_mask`` pairs with its cell."""
        covered_ends = np.maximum.accumulate(
            np.where(candidate_mask, last_blocks + 1, 0), axis=1
        )
        range_starts = np.maximum(
            first_blocks, np.pad(covered_ends[:, :-1], [(0, 0), (1, 0)])
        )
        cell_idx, other_idx = np.nonzero(candidate_mask & (range_starts <= last_blocks))
        ranges_df = _join_cell_attributes(
            self.rows,
            cell=self.numbers[cell_idx],
            first=range_starts[cell_idx, other_idx],
            last=last_blocks[other_idx],
        )
        return derive(ranges_df, other_block="explode(sequence(first, last))")


@dataclass(frozen=True)
class _TopKSearch:
    """A top-``k`` search over the first ``width`` vector components."""

    k: int
    width: int
    compared: Accumulator | None

    def run(
        self, queries: DataFrame, data: DataFrame, block_size: int | None
    ) -> DataFrame:
        """Return candidate hits that include each query's top ``k``."""
        spark = data.sparkSession
        num_rows = data.count()
        max_vectors = math.ceil(BLOCK_COMPONENTS / self.width)
        if not num_rows or queries.isEmpty():
            return create_empty_df(spark, _HITS_SCHEMA)
        rows_per_core = max(
            _MIN_BLOCK_SIZE, math.ceil(num_rows / spark.sparkContext.defaultParallelism)
        )
        block_size = block_size or min(rows_per_core, max_vectors)
        sample = (
            data.orderBy("identity")
            .limit(min(SAMPLE_SIZE, max_vectors))
            .select(F.slice("vector", 1, self.width))
        )
        centres = _select_centres(
            as_matrix(sample.toArrow()[0], self.width),
            1 + _CELLS_PER_BLOCK * num_rows // block_size,
        )

        queries = stored(_assign_cells(queries, centres))
        data_cells = _CellPartitions(
            stored(
                derive(
                    _assign_cells(data, centres), row="monotonically_increasing_id()"
                )
            ),
            block_size,
        )
        query_cells = _CellPartitions(
            stored(self._with_floors(queries, data_cells, block_size)),
            block_size,
            worst="min(floor)",
        )
        upper_bounds = score_upper_bounds(
            centres[query_cells.numbers],
            query_cells.radii,
            centres[data_cells.numbers],
            data_cells.radii,
        )
        candidate_mask = (
            upper_bounds >= query_cells.summary["worst"].to_numpy()[:, None]
        )
        return self._in_tiles(
            query_cells.sent(
                candidate_mask, data_cells.first_blocks, data_cells.last_blocks
            ),
            data_cells.sent(
                candidate_mask.T, query_cells.first_blocks, query_cells.last_blocks
            ),
        )

    def _with_floors(
        self, queries: DataFrame, data_cells: _CellPartitions, block_size: int
    ) -> DataFrame:
        """Add ``floor``: the query's kth score in its cell's middle block, or ``NO_SCORE`` with fewer than k hits."""
        query_cells = _CellPartitions(derive(queries, floor=f"{NO_SCORE}L"), block_size)
        same_cell_mask = query_cells.numbers[:, None] == data_cells.numbers
        local_hits = self._in_tiles(
            query_cells.sent(
                same_cell_mask, data_cells.middle_blocks, data_cells.middle_blocks
            ),
            data_cells.sent(
                same_cell_mask.T, query_cells.first_blocks, query_cells.last_blocks
            ).where("block = middle_block"),
        )
        kth_score = f"IF(count(*) = {self.k}, min(score), NULL)"
        lower_bounds = local_hits.groupBy(F.col("query").alias("row")).agg(
            *aliased_columns(floor=kth_score)
        )
        return derive(
            queries.join(lower_bounds, "row", "left"),
            floor=f"coalesce(floor, {NO_SCORE}L)",
        )

    def _in_tiles(self, queries: DataFrame, data: DataFrame) -> DataFrame:
        """Return each query's top hits in every data block it is paired with."""

        def search_tile(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
            data_table = data_table.sort_by("vec_id")
            scores, indices = (
                self._best(query_table, data_table)
                if len(query_table) and len(data_table)
                else np.empty((2, 0, 0), int)
            )
            is_hit = scores != NO_SCORE
            query_rows = query_table.drop("vector").take(np.nonzero(is_hit)[0])
            data_rows = data_table.drop("vector").take(indices[is_hit])
            is_self_match = (
                query_rows["identity"].to_numpy() == data_rows["identity"].to_numpy()
            )
            columns = [
                query_rows["row"],
                query_rows["vec_id"],
                data_rows["vec_id"],
                scores[is_hit],
                is_self_match,
            ]
            return pa.table(columns, ["query", "query_id", "vec_id", "score", "is_own"])

        common_cols = ["vec_id", "identity", "vector"]
        tile_keys = ["query_block", "data_block"]
        query_df = queries.selectExpr(
            "block AS query_block",
            "other_block AS data_block",
            *common_cols,
            "row",
            "floor",
        )
        data_df = data.selectExpr(
            "other_block AS query_block", "block AS data_block", *common_cols
        )
        return (
            query_df.groupBy(*tile_keys)
            .cogroup(data_df.groupBy(*tile_keys))
            .applyInArrow(search_tile, _HITS_SCHEMA)
        )

    def _best(
        self, query_table: pa.Table, data_table: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        queries, data = (
            as_matrix(table["vector"], self.width, np.int64)
            for table in (query_table, data_table)
        )
        data_tree = CoverTree(np.arange(len(data)), data)
        query_tree = CoverTree(
            np.arange(len(queries)), queries, leaf_radius=data_tree.typical_leaf_radius
        )
        result = DualTreeSearch(
            query_tree, data_tree, self.k, query_table["floor"].to_numpy()
        )
        if self.compared is not None:
            self.compared.add(result.compared)
        return result.scores, result.ids


def _select_centres(sample: np.ndarray, num_cells: int) -> np.ndarray:
    """Select up to ``num_cells`` centres, ordered so that nearby centres stay together."""
    centres = sample[farthest_first_traversal(sample, 0, min(MAX_CELLS, num_cells))[0]]
    return centres[CoverTree(np.arange(len(centres)), centres, leaf_size=1).order]


def _assign_cells(df: DataFrame, centres: np.ndarray) -> DataFrame:
    """Truncate vectors to the centres' width, and add the nearest centre's index (``cell``) and ``distance``."""

    @F.arrow_udf("cell long, distance double")
    def find_nearest_centre(vectors: pa.Array) -> pa.Array:
        points = as_matrix(vectors, centres.shape[1])
        nearest = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        distances = np.linalg.norm(points - centres[nearest], axis=1)
        return pa.StructArray.from_arrays([nearest, distances], ["cell", "distance"])

    return with_struct_fields(
        derive(df, vector=f"slice(vector, 1, {centres.shape[1]})"),
        find_nearest_centre("vector"),
    )


def _join_cell_attributes(df: DataFrame, **cell_attributes: np.ndarray) -> DataFrame:
    return df.join(
        F.broadcast(df.sparkSession.createDataFrame(pa.table(cell_attributes))), "cell"
    )
