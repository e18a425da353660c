"""Link counts and connected components for near-duplicates, without materialising the edge list.

A cluster of n near-duplicates has O(n^2) links, so each task emits only a link count and the smallest
connected node for each node. That is enough to compute exact totals and components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cashtide.functions.expressions import derive, aliased_columns
from cashtide.llm.frames import stored
from cashtide.operators.components import connected_components
from cashtide.operators.joins import lookup

LINK_COUNT_SCHEMA = "node long, links long, root long"


class LinkCounter:
    """Link counts and union-find roots for ``nodes``, weighted by each node's number of exact ``copies``."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray) -> None:
        self._nodes, self._copies = nodes, copies
        self._links = np.zeros(len(nodes), np.int64)
        self._roots = np.arange(len(nodes))

    def add(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Record links between the nodes at indices ``src`` and ``dst``. Each link must be passed exactly once."""
        np.add.at(self._links, src, self._copies[dst])
        np.add.at(self._links, dst, self._copies[src])
        while (unmerged := self._roots[src] != self._roots[dst]).any():
            src = self._roots[src[unmerged]]
            dst = self._roots[dst[unmerged]]
            np.minimum.at(self._roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(
                compressed := self._roots[self._roots], self._roots
            ):
                self._roots = compressed

    def table(self) -> pa.Table:
        """Return a :data:`LINK_COUNT_SCHEMA` row for each node with at least one link."""
        min_nodes = self._nodes.copy()
        np.minimum.at(min_nodes, self._roots, self._nodes)
        rows = pa.table(
            {"node": self._nodes, "links": self._links, "root": min_nodes[self._roots]}
        )
        return rows.filter(self._links > 0)


def summarise_links(nodes: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Add ``n_links``, ``component`` and ``component_id`` to ``nodes`` from the per-task ``link_counts``.

    ``nodes`` has ``node``, ``copies`` and ``first_id``, the smallest id among the copies. Exact copies count as
    linked to each other. ``component`` labels the connected component, and ``component_id`` is its smallest id.
    """
    link_counts = stored(link_counts)
    totals = link_counts.groupBy("node").agg(*aliased_columns(links="sum(links)"))
    labelled = stored(
        nodes.join(totals, "node", "left")
        .join(connected_components(link_counts.select("node", "root")), "node", "left")
        .transform(
            derive,
            component="coalesce(component, node)",
            n_links="copies - 1 + coalesce(links, 0)",
        )
    )
    component_ids = labelled.groupBy("component").agg(
        *aliased_columns(component_id="min(first_id)")
    )
    return lookup(labelled, component_ids, ["component"]).select(
        *nodes.columns, "n_links", "component", "component_id"
    )
