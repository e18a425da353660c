"""Near-duplicate detection for embeddings using Euclidean p-stable locality-sensitive hashing (LSH).

For unit vectors, high cosine similarity implies small Euclidean distance. Similar vectors are likely to
collide in one hash table, and almost certain to collide in at least one of several; see
:mod:`cashtide.llm.stable_hash`. Candidates in a bucket are verified by exact cosine similarity. The hash is
tuned on the distances in a bounded sample, so buckets stay small even when all vectors have similar directions.

Larger datasets need more tables. To limit shuffle size, only sketches are bucketed, and full vectors are
joined in only where the sketch cannot rule out a link; see :mod:`cashtide.llm.sketches`. Tables are
processed a few per pass, so disk usage does not grow with the number of tables.

Pairs are never materialized; see :mod:`cashtide.llm.links`. Three optimisations handle dense clusters.
Identical vectors are deduplicated before hashing. Vectors within half the threshold angle of a centre (a
*ball*) are all linked by the triangle inequality, so their links are counted without pairwise comparisons.
Buckets that are still too large for one task are split into tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtide.functions.expressions import derive, aliased_columns
from cashtide.llm.arrays import flatten_lists, run_offsets, rebatch_by_key
from cashtide.llm.frames import frugal_jobs, ship_library, stored, with_struct_fields
from cashtide.llm.links import LINK_COUNT_SCHEMA, LinkCounter, summarise_links
from cashtide.llm.sketches import decode_sketches, may_be_within_angle, encode_sketches
from cashtide.llm.stable_hash import SAMPLE_SIZE, PStableLsh
from cashtide.llm.vectors import (
    IS_FINITE,
    as_lists,
    as_matrix,
    compute_inner_products,
    get_matrix_width,
)
from cashtide.operators.joins import lookup
from cashtide.session import materialized

_TILE_KEYS = ["table", "bucket", "low", "high"]
_MIN_SAMPLES_PER_BALL = 8
_NO_BALL = -1


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    bucket_size: int = 512,
    block_size: int = 1024,
    tables_per_pass: int = 2,
    probes: int = 3,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows directly linked),
    ``component_id`` (smallest id in the row's connected component) and ``kept`` (whether that is the row's
    own id). There are no false positives, and a pair exactly at the threshold is found with probability ``recall``.

    ``bucket_size`` trades table count against comparisons; a task compares at most two blocks of about
    ``block_size`` vectors. ``tables_per_pass`` trades disk usage against passes over the vectors and does not
    affect the result. Each vector is also assigned to ``probes`` neighbouring buckets per table (multi-probe
    LSH), so fewer tables are needed to reach the target recall.

    Null, empty and zero vectors, and those with a null or non-finite component, are never linked.
    Shorter vectors are treated as zero-padded, but an oversized vector does not increase the padding of others.
    Duplicate rows are linked to each other and get the same result. Rows with a null id are compared but
    never kept. Empty input produces empty output, and extra columns are ignored.
    """
    ship_library(embeddings.sparkSession)
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1)")
    if min(bucket_size, block_size, tables_per_pass) < 1:
        raise ValueError("Buckets, blocks and passes must have a positive size")
    digest_expr = "struct(xxhash64(embedding) AS high, xxhash64(1, embedding) AS low)"
    rows = embeddings.selectExpr(
        "vec_id",
        "embedding",
        f"IF({IS_FINITE} AND exists(embedding, x -> x != 0), {digest_expr}, NULL) AS digest",
    )
    distinct_vectors = (
        rows.where("digest IS NOT NULL")
        .groupBy("digest", "embedding")
        .agg(*aliased_columns(first_id="min(vec_id)", copies="count(*)"))
        .transform(derive, node="monotonically_increasing_id()")
    )
    with frugal_jobs(embeddings.sparkSession), materialized(
        distinct_vectors
    ) as distinct_vectors:
        sample = _sample_unit_vectors(
            distinct_vectors, get_matrix_width(distinct_vectors, "embedding")
        )
        nodes = stored(_add_sketches(distinct_vectors, sample, threshold))
    lsh = PStableLsh.tuned(
        nodes.count(), sample.shape[1], threshold, recall, bucket_size, sample, probes
    )
    table_slices = (
        slice(start, start + tables_per_pass)
        for start in range(0, lsh.tables, tables_per_pass)
    )
    link_counts = [
        _search_tables(nodes, lsh, tables, threshold, block_size)
        for tables in table_slices
    ]
    link_counts = reduce(DataFrame.unionByName, link_counts, _count_ball_links(nodes))
    link_summary = summarise_links(
        nodes.select("digest", "node", "first_id", "copies"), link_counts
    )
    return (
        lookup(rows.drop("embedding"), link_summary, ["digest"])
        .transform(
            derive,
            n_links="coalesce(n_links, 0L)",
            component_id="bigint(coalesce(component_id, vec_id))",
        )
        .selectExpr(
            "vec_id",
            "n_links",
            "component_id",
            "coalesce(vec_id = component_id, false) AS kept",
        )
    )


def _scale_vectors(vectors: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the vectors and a column of their L2 norms, scaled by powers of two to avoid overflow when squaring."""
    values, offsets = flatten_lists(vectors)
    exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1]
    values = np.ldexp(values.astype(float), -np.repeat(exponents, np.diff(offsets)))
    return (
        pa.ListArray.from_arrays(offsets, values),
        np.sqrt(np.add.reduceat(values**2, offsets[:-1]))[:, None],
    )


def _to_unit_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """L2-normalise the vectors, then pad or truncate to ``dimensions``. Truncation never increases distances."""
    scaled, norms = _scale_vectors(vectors)
    return as_matrix(scaled, dimensions) / norms


def _sample_unit_vectors(nodes: DataFrame, dimensions: int) -> np.ndarray:
    eligible = nodes.select("embedding").where(f"size(embedding) <= {dimensions}")
    return _to_unit_vectors(
        eligible.orderBy(F.xxhash64("embedding"))
        .limit(SAMPLE_SIZE)
        .toArrow()["embedding"],
        dimensions,
    )


def _add_sketches(nodes: DataFrame, sample: np.ndarray, threshold: float) -> DataFrame:
    """Add ``sketch``, ``slack`` and ``ball``. Ball centres are the ``sample`` points with the most neighbours."""
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    dimensions = sample.shape[1]
    is_neighbour = sample @ sample.T >= half_angle_cosine
    centre_indices = []
    while (neighbour_counts := is_neighbour.sum(axis=1)).max(
        initial=0
    ) >= _MIN_SAMPLES_PER_BALL:
        centre_indices.append(neighbour_counts.argmax())
        is_neighbour &= ~is_neighbour[centre_indices[-1]]
    centres = sample[centre_indices]

    @F.arrow_udf("sketch array<long>, slack double, ball long")
    def compute_sketch_fields(vectors: pa.Array) -> pa.Array:
        unit_vectors = _to_unit_vectors(vectors, dimensions)
        in_ball = unit_vectors @ centres.T >= half_angle_cosine
        balls = np.where(in_ball, np.arange(len(centres), 0, -1), _NO_BALL).max(
            axis=1, initial=_NO_BALL
        )
        return pa.StructArray.from_arrays(
            [*encode_sketches(unit_vectors), balls], ["sketch", "slack", "ball"]
        )

    return with_struct_fields(nodes, compute_sketch_fields("embedding"))


def _search_tables(
    nodes: DataFrame, lsh: PStableLsh, tables: slice, threshold: float, block_size: int
) -> DataFrame:
    """Count the links first found in these hash tables. Only the counts remain on disk after the pass."""

    @F.arrow_udf("array<long>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        return as_lists(lsh.buckets(_to_unit_vectors(vectors, lsh.dimensions), tables))

    def count_tile_links(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, lsh, threshold)

    sketch_columns = ["node", "sketch", "slack", "ball"]
    hashed = nodes.select(
        *sketch_columns, compute_buckets("embedding").alias("buckets")
    )
    with frugal_jobs(nodes.sparkSession), materialized(hashed) as hashed:
        entries = hashed.selectExpr(
            *sketch_columns, "posexplode(buckets) AS (table, bucket)"
        )
        tiles = _assign_tiles(
            derive(entries, table=f"int(table DIV {1 + lsh.probes}) + {tables.start}"),
            block_size,
        )
        sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
        filtered = sorted_tiles.mapInArrow(
            partial(_filter_candidates, threshold=threshold),
            tiles.drop("sketch", "slack").schema,
        )
        with materialized(filtered) as candidates:
            candidate_vectors = candidates.join(
                nodes.select("node", "copies", "embedding"), "node"
            )
            return stored(
                candidate_vectors.groupBy(*_TILE_KEYS).applyInArrow(
                    count_tile_links, LINK_COUNT_SCHEMA
                )
            )


def _count_ball_links(nodes: DataFrame) -> DataFrame:
    members = nodes.where(f"ball != {_NO_BALL}").select("ball", "node", "copies")
    balls = members.groupBy("ball").agg(
        *aliased_columns(members="sum(copies)", root="min(node)")
    )
    return lookup(members, balls, ["ball"]).selectExpr(
        "node", "members - copies AS links", "root"
    )


def _assign_tiles(entries: DataFrame, block_size: int) -> DataFrame:
    """Replicate each entry to its tiles. A tile is a (``low``, ``high``) pair of blocks within a bucket.

    Most buckets fit in one block. In an oversized bucket, each ball gets its own blocks, which do not
    need to be compared with each other.
    """
    bucket_window = "PARTITION BY table, bucket"
    oversized_buckets = stored(
        entries.groupBy("table", "bucket", "ball")
        .agg(
            *aliased_columns(
                members="count(*)", blocks=f"ceil(count(*) / {block_size})"
            )
        )
        .selectExpr(
            "*",
            f"sum(members) OVER ({bucket_window}) AS all_members",
            f"sum(blocks) OVER ({bucket_window}) AS all_blocks",
            f"sum(blocks) OVER ({bucket_window} ORDER BY ball) - blocks AS first_block",
        )
        .where(f"all_members > {block_size}")
    )
    needs_comparison = (
        f"ball = {_NO_BALL} OR other < first_block OR other >= first_block + blocks"
    )
    partner_blocks = (
        f"filter(sequence(0L, all_blocks - 1), other -> {needs_comparison})"
    )
    return (
        lookup(entries, oversized_buckets, ["table", "bucket", "ball"])
        .transform(
            derive, block="coalesce(first_block + pmod(xxhash64(node), blocks), 0L)"
        )
        .transform(derive, partner=f"explode(coalesce({partner_blocks}, array(0L)))")
        .selectExpr(
            *entries.columns,
            "block",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )


def _filter_candidates(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Keep entries whose sketches cannot rule out a link counted by their tile. Input must be sorted by tile."""
    max_angle = math.acos(threshold)
    for entries in rebatch_by_key(batches, _TILE_KEYS):
        slacks, balls, blocks, low_blocks, high_blocks = (
            entries[name].to_numpy()
            for name in ("slack", "ball", "block", "low", "high")
        )
        # Only cross-group links count. Groups are blocks in a two-block tile, otherwise balls and single vectors.
        group_ids = np.select(
            [low_blocks != high_blocks, balls != _NO_BALL],
            [blocks, balls],
            ~np.arange(len(entries)),
        )
        unit_vectors = decode_sketches(entries["sketch"])
        offsets = run_offsets(entries, _TILE_KEYS).tolist()
        is_candidate = np.zeros(len(entries), bool)
        for tile in map(slice, offsets, offsets[1:]):
            if tile.stop - tile.start > 1:
                may_match = may_be_within_angle(
                    max_angle, unit_vectors[tile], slacks[tile]
                )
                is_candidate[tile] = (
                    may_match & (group_ids[tile, None] != group_ids[tile])
                ).any(axis=1)
        yield entries.drop_columns(["sketch", "slack"]).filter(is_candidate)


def _compare_tile(tile: pa.Table, lsh: PStableLsh, threshold: float) -> pa.Table:
    """Count the tile's links, excluding those within a ball or already found in an earlier bucket."""
    table, bucket, low, high = (tile[name][0].as_py() for name in _TILE_KEYS)
    nodes, copies, balls, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "ball", "block")
    )
    counter = LinkCounter(nodes, copies)
    vectors, norms = _scale_vectors(tile["embedding"])
    prefixes = as_matrix(vectors, lsh.dimensions)
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    products = compute_inner_products(vectors, prefixes, left, right)
    rows, columns = np.nonzero(products / (norms[left] * norms[right].T) >= threshold)
    src, dst = left[rows], right[columns]
    is_new = ((src < dst) | (low != high)) & (
        (balls[src] == _NO_BALL) | (balls[src] != balls[dst])
    )
    src, dst = src[is_new], dst[is_new]
    if len(src):
        counter.add(*lsh.first_meetings(prefixes / norms, src, dst, table, bucket))
    return counter.table()
