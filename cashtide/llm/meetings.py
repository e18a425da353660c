"""Candidate generation for the Jaccard similarity join, in tiles of bounded size.

Each *host* family defines a comparison group of its own members and those of its paired guest families.
Comparing every pair of blocks in a group is quadratic for a large cluster of near-duplicates. Two
optimisations make this linear without losing connectivity:

- A set is pruned if its private shingles leave too little possible overlap with any other set in the group.
- Connected components need only a spanning forest. An oversized group is first joined within small blocks,
  and the sets with the most links become leaders. Every set is compared with those leaders once. Blocks in
  the same component can then be skipped, so tiles remain only for the sets not connected to a leader.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame

from cashtide.functions.expressions import derive, literal, aliased_columns
from cashtide.llm.frames import top_n_per_key, stored
from cashtide.operators.components import connected_components
from cashtide.operators.joins import lookup

TILE_KEYS = ["host", "low", "high"]

_TILE_ASSIGNMENT_COLUMNS = [*TILE_KEYS, "block", "node", "copies", "text_key"]
_SETS_PER_BLOCK = 2048
_SMALL_BLOCKS_PER_BLOCK = 8
_NUM_LEADERS = 16
# Each large component forms a subgroup (``party``). All other sets get one of these two sentinel ids.
_OWN, _GUESTS = -2, -1


def assign_members_to_hosts(
    members: DataFrame, pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Assign each member to every ``host`` group where it may have a match. The larger family of a pair is the host."""
    weights = members.groupBy("family").agg(
        *aliased_columns(weight="struct(sum(size) AS shingles, family)")
    )
    host_pairs = (
        pairs.join(weights, "family")
        .join(weights.toDF("partner", "partner_weight"), "partner")
        .selectExpr(
            "greatest(weight, partner_weight).family AS host",
            "least(weight, partner_weight).family AS family",
        )
    )
    assignments = stored(
        derive(members, host="family").unionByName(
            lookup(members, host_pairs, ["family"], "inner")
        )
    )

    numerator, denominator = threshold.as_integer_ratio()
    size_window = (
        f"ORDER BY ln(size) RANGE {literal(1e-9 - math.log(threshold))} PRECEDING"
    )
    sizes = assignments.select("host", "size").distinct()
    min_sizes = derive(
        sizes, least_partner=f"min(size) OVER (PARTITION BY host {size_window})"
    )
    overlap_filter = (
        f"shareable * {numerator + denominator} >= (size + least_partner) * {numerator}"
    )
    return (
        lookup(assignments, min_sizes, ["host", "size"], "inner")
        .where(overlap_filter)
        .select(*assignments.columns)
    )


def split_oversized_groups(assignments: DataFrame, block_shingles: int) -> DataFrame:
    """Return the rows of groups that need more than one block, each hashed into a small ``block``."""
    hosts = (
        assignments.groupBy("host")
        .agg(*aliased_columns(blocks=_block_count(block_shingles)))
        .where("blocks > 1")
    )
    block_expr = f"pmod(hash(text_key), {_SMALL_BLOCKS_PER_BLOCK} * blocks)"
    return derive(lookup(assignments, hosts, ["host"], "inner"), block=block_expr)


def build_spanning_forest(
    oversized: DataFrame, compare: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Count verified links that connect most of each group. ``compare`` maps tile assignments to link counts."""
    block_links = stored(
        compare(
            derive(oversized, low="block", high="block").select(
                *_TILE_ASSIGNMENT_COLUMNS
            )
        )
    )
    hubs = block_links.groupBy("host", "low", "root").agg(
        *aliased_columns(links="max(links)", node="max_by(node, links)")
    )
    # The highest-degree sets may all belong to one cluster, whereas a single block samples every large cluster.
    orderings = ("links DESC, node", "low, links DESC, node")
    top_hubs = (
        top_n_per_key(hubs, "host", ordering, _NUM_LEADERS) for ordering in orderings
    )
    leaders = oversized.join(
        stored(DataFrame.union(*top_hubs)), ["host", "node"], "semi"
    )
    all_blocks_expr = f"explode(sequence(0L, {_SMALL_BLOCKS_PER_BLOCK} * blocks - 1))"
    tile_rows = derive(leaders, block="-1L", high=all_blocks_expr).unionByName(
        derive(oversized, high="block")
    )
    return block_links.unionByName(
        stored(compare(derive(tile_rows, low="-1L").select(*_TILE_ASSIGNMENT_COLUMNS)))
    )


def replicate_to_tiles(
    assignments: DataFrame, block_shingles: int, forest: DataFrame | None = None
) -> DataFrame:
    """Replicate each row to every tile that needs it. A tile is a ``low`` and a ``high`` block of one ``host``.

    Each subgroup has its own blocks. Guest sets need not be compared with each other here, nor do sets in the
    same large component of ``forest``. Without a forest, every candidate pair is in exactly one tile.
    """
    assignments = derive(assignments, party=f"IF(family = host, {_OWN}L, {_GUESTS}L)")
    if forest is not None:
        components = connected_components(forest.select("node", "root"))
        assignments = derive(
            lookup(assignments, components, ["node"]),
            component="coalesce(component, node)",
        )
        size_flags = assignments.groupBy("host", "component").agg(
            *aliased_columns(is_large=f"{_block_count(block_shingles)} > 1")
        )
        flagged = lookup(
            assignments, stored(size_flags.where("is_large")), ["host", "component"]
        )
        assignments = stored(derive(flagged, party="IF(is_large, component, party)"))
    subgroups = (
        assignments.groupBy("host", "party")
        .agg(*aliased_columns(blocks=_block_count(block_shingles), sets="count(*)"))
        .selectExpr(
            "*",
            "sum(sets) OVER (PARTITION BY host) AS all_sets",
            "sum(blocks) OVER (PARTITION BY host) AS all_blocks",
            "sum(blocks) OVER (PARTITION BY host ORDER BY party) - blocks AS first_block",
        )
        .transform(derive, skipped=f"IF(party = {_OWN}, 0, blocks)")
        .where("all_sets > 1 AND all_blocks > skipped")
    )
    return (
        lookup(assignments, subgroups, ["host", "party"], "inner")
        .transform(derive, block="first_block + pmod(hash(text_key), blocks)")
        .transform(derive, other="explode(sequence(0L, all_blocks - skipped - 1))")
        .transform(derive, other="IF(other < first_block, other, other + skipped)")
        .transform(derive, low="least(block, other)", high="greatest(block, other)")
        .select(*_TILE_ASSIGNMENT_COLUMNS)
    )


def _block_count(block_shingles: int) -> str:
    return f"least(count(*), ceil(greatest(sum(size) / {block_shingles}, count(*) / {_SETS_PER_BLOCK})))"
