"""Tests for connected components on graphs that span multiple partitions."""

import random

import pyarrow as pa

from riskpanel.llm.components import connected_components
from riskpanel.llm.staging import scratch_tables
from tests.llm.corpora import find_connected_components


def test_handles_paths_stars_and_self_loops_across_partitions_and_batches(
    scattered_spark,
):
    session = scattered_spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    nodes = random.Random(0).sample(range(-(2**61), 2**61), 700)
    edges = [
        *zip(nodes[:300], nodes[1:301]),
        *((node, max(nodes[301:])) for node in nodes[301:600]),
    ]
    edges += [(nodes[650], nodes[650]), *edges[:20]]
    edges_df = session.createDataFrame(
        pa.table(list(map(list, zip(*edges))), ["one", "other"])
    )
    with scratch_tables(session, "test") as store:
        actual = connected_components(edges_df, store).collect()
    assert sorted(actual) == sorted(
        pair
        for pair in find_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    )
