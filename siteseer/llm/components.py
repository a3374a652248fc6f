"""Local (in-memory) and distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, least

from siteseer.session import materialize_columns


def local_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the minimum node id in its connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Reduce ``edges_df(id, root)``, where ``root < id``, to one edge from each node to its component's minimum id.

    Alternates large-star and small-star steps (Kiveris et al., 2014). Each is a partial aggregation and a join, so the
    neighbours of a high-degree node are never collected in one task, and even long chains converge in few iterations.
    """
    while True:
        edges_df = materialize_columns(
            edges_df.filter(col("root") < col("id")).distinct()
        )
        adjacency_df = edges_df.select("id", col("root").alias("other")).union(
            edges_df.select("root", "id")
        )
        # Materialize the aggregate: Spark splits a skewed join key only if both sides come directly from a shuffle.
        nodes_df = materialize_columns(
            adjacency_df.groupBy("id").agg(
                F.min("other").alias("least"), count("*").alias("degree")
            )
        )
        if (
            nodes_df.filter((col("least") < col("id")) & (col("degree") > 1)).count()
            == 0
        ):
            return edges_df
        larger_neighbours_df = adjacency_df.filter(col("other") > col("id")).join(
            nodes_df, "id"
        )
        large_star_df = larger_neighbours_df.select(
            col("other").alias("id"), least("id", "least").alias("root")
        )
        min_root_df = large_star_df.groupBy("id").agg(F.min("root").alias("least"))
        endpoint = explode(array("id", "root"))
        edges_df = large_star_df.join(min_root_df, "id").select(
            endpoint.alias("id"), col("least").alias("root")
        )
