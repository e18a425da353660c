"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain of any
length converges in a logarithmic number of iterations, and the edge count never grows. Each step is
a per-node minimum and a join, so a high-degree node's neighbours are never collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cashtide.functions.expressions import aliased_columns
from cashtide.operators.joins import lookup
from cashtide.session import ScratchTable


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node it is connected to.

    ``links`` is a two-column edge list. The smallest node of each component gets no row of its own.
    """
    edges = (
        links.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
        .distinct()
    )
    checkpoint = ScratchTable(edges)
    while True:
        edges = checkpoint.rows
        symmetric_edges = edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        nodes = symmetric_edges.groupBy("node").agg(
            *aliased_columns(smallest="min(other)", degree="count(*)")
        )
        # Converged once every component is a star: any node with a smaller neighbour has degree 1.
        if nodes.where("smallest < node AND degree > 1").isEmpty():
            return edges.withColumnRenamed("other", "component")
        checkpoint, previous_checkpoint = (
            ScratchTable(_small_star(_large_star(edges, nodes))),
            checkpoint,
        )
        previous_checkpoint.remove()


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = nodes.selectExpr(
        "node AS other", "least(node, smallest) AS smallest"
    )
    return lookup(edges, min_neighbours, ["other"], "inner").selectExpr(
        "node", "smallest AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(*aliased_columns(smallest="min(other)"))
    return (
        lookup(edges, min_neighbours, ["node"], "inner")
        .selectExpr("IF(other = smallest, node, other) AS node", "smallest AS other")
        .distinct()
    )
