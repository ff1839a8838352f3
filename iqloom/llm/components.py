"""Connected components of a graph stored as an edge DataFrame."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, least

from iqloom.llm.frames import with_group_aggregates
from iqloom.sources.workspace import materialize

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, task_links: int = LINKS_PER_TASK
) -> DataFrame:
    """Given (`node`, `root`) edges, map each node to the smallest node in its component. Roots themselves are omitted.

    In each iteration, every task reduces about `task_links` edges to stars. If stars still overlap, a large-star
    and a small-star step (Kiveris et al., 2014) merge them, which halves the length of long chains.
    """
    edges_df = materialize(edges_df.filter("node != root").select("node", "root"))
    while True:
        num_partitions = edges_df.count() // task_links + 1
        stars_df = materialize(
            edges_df.repartition(num_partitions).mapInArrow(
                _reduce_to_stars, "node long, root long"
            )
        )
        node_stats_df = (
            _symmetrize_links(stars_df)
            .groupBy("node")
            .agg(count("*").alias("links"), F.min("root").alias("smallest"))
        )
        if not node_stats_df.filter("links > 1 AND smallest < node").count():
            return stars_df
        edges_df = materialize(_small_star(materialize(_large_star(stars_df))))


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for nodes 0 to `num_nodes` - 1, given edges between `left` and `right`."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        roots = nodes[find_component_roots(len(nodes), *node_indices.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )


def _symmetrize_links(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, node, root, root, node) AS (node, root)")


def _with_smallest_neighbour(edges_df: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges_df, "node", [F.min("root").alias("smallest")], spread_by="root"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    larger_neighbours_df = _with_smallest_neighbour(_symmetrize_links(edges_df)).filter(
        "root > node"
    )
    return larger_neighbours_df.select(
        col("root").alias("node"), least("node", "smallest").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them. Input edges must have `node` > `root`."""
    endpoints_df = _with_smallest_neighbour(edges_df).select(
        explode(array("node", "root")).alias("end"), "smallest"
    )
    return endpoints_df.filter("end != smallest").toDF("node", "root").distinct()
