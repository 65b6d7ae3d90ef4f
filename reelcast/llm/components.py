"""Distributed connected components for graphs too large for one machine.

Following Kiveris et al., 2014, each iteration alternates two steps that preserve connectivity: each task contracts
its edges into stars rooted at their smallest nodes, then every edge is redirected to the smallest neighbour of
its target. Each iteration is materialized, so losing an executor only reruns tasks from that iteration.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.tasks import Batches, map_batches
from reelcast.operators.joins import join_skewed
from reelcast.sources.tables import materialize

MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges_df: DataFrame, links_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Edges are read from the long columns ``a`` and ``b``. Root nodes have no row of their own in the result.
    """
    directed_edges_df = edges_df.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    stars_df = _contract_edges(directed_edges_df, links_in_memory)
    while not _is_star_forest(stars_df):
        min_neighbours_df = (
            stars_df.groupBy("node")
            .agg(F.min("root").alias("lower"))
            .withColumnRenamed("node", "root")
        )
        joined_df = join_skewed(
            stars_df, min_neighbours_df, ["root"], "left", spread_by=["node"]
        )
        stars_df = _contract_edges(
            joined_df.select("node", F.coalesce("lower", "root").alias("root")),
            links_in_memory,
        )
    return stars_df.distinct()


def _contract_edges(edges_df: DataFrame, links_in_memory: int) -> DataFrame:
    def contract_partition(batches: Batches) -> Iterator[list]:
        edge_buffer = [np.zeros((2, 0), np.int64)]
        for batch in batches:
            edge_buffer.append(
                np.array([batch["node"].to_numpy(), batch["root"].to_numpy()])
            )
            if sum(chunk.shape[1] for chunk in edge_buffer) >= links_in_memory:
                yield _find_local_components(np.hstack(edge_buffer))
                # Carry over the last edge so that a node's edges stay connected across buffer flushes.
                edge_buffer = [edge_buffer[-1][:, -1:]]
        yield _find_local_components(np.hstack(edge_buffer))

    partitioned_df = edges_df.repartition("node").sortWithinPartitions("node", "root")
    return materialize(
        map_batches(partitioned_df, contract_partition, "node long, root long"), "stars"
    )


def _find_local_components(edges: np.ndarray) -> list[np.ndarray]:
    """Find connected components in memory using hooking and pointer jumping."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
    is_leaf = nodes != nodes[roots]
    return [nodes[is_leaf], nodes[roots][is_leaf]]


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node has exactly one root, treating each root as assigned to itself."""
    assignments_df = edges_df.select(
        F.explode(F.array("node", "root")).alias("node"), "root"
    )
    return (
        assignments_df.groupBy("node")
        .agg((F.min("root") < F.max("root")).alias("is_torn"))
        .where("is_torn")
        .count()
        == 0
    )
