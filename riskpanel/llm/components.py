"""Distributed connected components, with each component labeled by its smallest node id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least, lit

from riskpanel.llm.staging import Materializer
from riskpanel.operators.skew import salted_join


def connected_components(pairs: DataFrame, materializer: Materializer) -> DataFrame:
    """Return ``node`` and ``component`` for each node in the two-column edge list ``pairs``, excluding component roots.

    Edges are directed from the larger to the smaller node id. Each iteration contracts the edges within each partition
    into stars, then redirects edges to their target's smallest parent (pointer jumping), until only stars remain. A
    path converges in a logarithmic number of iterations. Edges are partitioned by their larger endpoint, so the center
    of a large star does not become a hot key.
    """
    edges = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("component")
    )
    while True:
        by_node = edges.distinct().repartition("node").sortWithinPartitions("node")
        stars = materializer(
            by_node.mapInArrow(_contract_edges, "node long, component long")
        )
        unconverged = materializer(_find_unconverged_nodes(stars))
        if unconverged.isEmpty():
            return stars
        joined = salted_join(
            stars,
            unconverged.toDF("component", "onward"),
            ["component"],
            "node",
            "left",
        )
        edges = joined.select(
            "node", coalesce("onward", "component").alias("component")
        )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` of an in-memory graph with the smallest node id in its component."""
    parents = np.arange(num_nodes)
    while src.size:
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        src, dst = parents[src], parents[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return parents


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch into stars. The last node's edge is carried over, as that node may span two batches."""
    carryover = np.zeros((2, 0), np.int64)
    for batch in batches:
        endpoints = np.hstack(
            [carryover, [column.to_numpy() for column in batch.columns]]
        )
        nodes, inverse = np.unique(endpoints, return_inverse=True)
        roots = nodes[local_connected_components(*inverse.reshape(2, -1), len(nodes))]
        stars = np.stack([nodes, roots])[:, nodes != roots]
        carryover = stars[:, -1:]
        yield pa.record_batch(list(stars[:, :-1]), ["node", "component"])
    yield pa.record_batch(list(carryover), ["node", "component"])


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have multiple parents, or both a parent and a child, each with its smallest parent."""
    endpoints = edges.union(edges.select("component", lit(None)))
    node_stats = endpoints.groupBy("node").agg(
        F.min("component").alias("onward"), count("*").alias("links")
    )
    return node_stats.filter("onward IS NOT NULL AND links > 1").select(
        "node", "onward"
    )
