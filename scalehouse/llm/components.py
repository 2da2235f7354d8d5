"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from scalehouse.llm.tasks import Columns, coalesce_batches, map_batches
from scalehouse.operators.joins import join_lookup
from scalehouse.runtime import reliable_checkpoint


def component_roots(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its component, given edges as two id columns.

    Roots have no row of their own. The number of iterations is logarithmic in the component size, and no step
    collects all of a node's neighbours in one task.
    """
    edges = _orient_edges(pairs)
    while not _is_star_forest(edges):
        edges = _orient_edges(_small_star(_orient_edges(_large_star(edges))))
    return edges


def _orient_edges(pairs: DataFrame) -> DataFrame:
    """Return edges directed from a ``node`` to a smaller ``root``, preserving the connectivity of ``pairs``."""
    edges = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("root")
    )
    return reliable_checkpoint(
        map_batches(
            edges.distinct(), _contract_local_components, "node long, root long"
        )
    )


def _contract_local_components(batches: Iterator[Columns]) -> Iterator[Columns]:
    """Contract the components within each chunk of edges into stars to reduce the number of iterations."""
    for edges in coalesce_batches(batches):
        ids, endpoints = np.unique([edges["node"], edges["root"]], return_inverse=True)
        parents = np.arange(len(ids))
        while not np.array_equal(*(roots := parents[endpoints.reshape(2, -1)])):
            np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
            while not np.array_equal(parents, parents[parents]):
                parents = parents[parents]
        is_child = parents != np.arange(len(ids))
        yield {"node": ids[is_child], "root": ids[parents[is_child]]}


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to a single root and no root has an outgoing edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg(expr("sum(points) > 0 AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return join_lookup(edges, _min_neighbours(edges, "root"), ["root"]).selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    with_min_neighbour = join_lookup(edges, _min_neighbours(edges, "node"), ["node"])
    return with_min_neighbour.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )
