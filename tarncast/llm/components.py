"""Connected components of a graph given as an edge list of ids."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarncast.sources.workspace import materialise_as_parquet

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node of the undirected (node, root) edges to the smallest id in its component, omitting self-mappings.

    Each task contracts a partition of about `edges_per_task` edges into star graphs. Every iteration then redirects
    each edge to its root's root (pointer jumping) and repartitions by node, until every node has a single root with no
    parent. The edge count never grows, and edges to a high-degree root stay spread across partitions to avoid skew.
    """
    edges = materialise_as_parquet(edges.select("node", "root"), "links")
    n_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    partition_keys = ["node", "root"]
    while True:
        partitioned_edges = edges.repartitionById(
            n_partitions, F.pmod(F.hash(*partition_keys), F.lit(n_partitions))
        )
        star_edges = materialise_as_parquet(
            partitioned_edges.mapInArrow(_contract_edges, EDGE_SCHEMA), "stars"
        )
        if n_partitions == 1:
            return star_edges
        parents = star_edges.groupBy("node").agg(
            F.min("root").alias("lowest"), F.max("root").alias("highest")
        )
        parents = materialise_as_parquet(parents, "parents")
        with_grandparents = star_edges.join(
            parents.select(F.col("node").alias("root"), "lowest"), "root", "left"
        )
        if (
            parents.filter("lowest < highest").isEmpty()
            and with_grandparents.filter("lowest IS NOT NULL").isEmpty()
        ):
            return parents.select("node", F.col("lowest").alias("root"))
        edges = with_grandparents.select(
            "node", F.coalesce("lowest", "root").alias("root")
        )
        partition_keys = ["node"]


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *(np.array([batch["node"], batch["root"]]) for batch in batches),
        ]
    )
    node_ids, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(node_ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = node_ids[roots] != node_ids
    yield pa.record_batch(
        {"node": node_ids[has_parent], "root": node_ids[roots[has_parent]]}
    )
