"""Connected components for distributed graphs and for small graphs within a single task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, lit, stack, when

from desklens.llm.groups import with_group_aggregates
from desklens.llm.tasks import store

#: Takes a node and an array of candidates, and returns a mask of the candidates linked to it.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``links`` has one column per edge endpoint, of any orderable type. Large-star and small-star
    steps alternate until every component is a star (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). Neither step increases the edge count. Each iteration is
    checkpointed to shared storage, so losing an executor costs at most one iteration.
    """
    edges = links.select(
        greatest(*links.columns).alias("node"), least(*links.columns).alias("root")
    )
    edges = store(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges


def find_local_roots(
    labels: np.ndarray, nodes: np.ndarray, is_linked: LinkPredicate
) -> np.ndarray:
    """Map each index to the smallest connected index found by breadth-first search.

    Indices with equal ``labels`` are known to be connected. Only ``nodes`` are compared, and only
    against unvisited ones, so a group of near-duplicates needs a single ``is_linked`` call. The
    search starts from the last node, so a large label group is cheapest when it comes first.
    """
    roots = np.arange(len(labels))
    unvisited = nodes
    while len(unvisited) > 1:
        has_same_label = labels[unvisited] == labels[unvisited[-1]]
        component = unvisited[has_same_label].tolist()
        unvisited = unvisited[~has_same_label]
        for node in component:
            if not len(unvisited):
                break
            is_neighbor = is_linked(node, unvisited)
            component += unvisited[is_neighbor].tolist()
            unvisited = unvisited[~is_neighbor]
        roots[component] = min(component)
    return roots


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "node", "root", "root", "node").alias("centre", "other")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    neighbors = with_group_aggregates(
        _symmetrize_edges(edges), ["centre"], ["other"], least=F.min("other")
    )
    return neighbors.filter(col("other") > col("centre")).select(
        col("other").alias("node"), least("centre", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    neighbors = with_group_aggregates(edges, ["node"], ["root"], least=F.min("root"))
    source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return neighbors.select(source.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    edges_by_node = _symmetrize_edges(edges).groupBy("centre")
    degrees = edges_by_node.agg(
        count("*").alias("degree"),
        bool_or(col("other") < col("centre")).alias("is_leaf"),
    )
    return degrees.filter("is_leaf AND degree > 1").count() == 0
