"""Test that shuffle-heavy operators return complete results when shuffle files are lost mid-job."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from riskpanel.llm import blocks, queries, queries_sql
from tests.comparison import assert_same_table, run_sql

# Spark aborts a stage on its fourth failed attempt.
NUM_SHUFFLE_LOSSES = 3


def _lose_shuffle_output(spark):
    """Simulate a lost host by unregistering all shuffle map outputs."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        spark_env.blockManager().blockManagerId().host()
    )


@pytest.mark.parametrize(
    "name", ["repeated_passages", "near_copies", "exact_copies", "embedding_copies"]
)
def test_job_recovers_from_shuffle_loss_with_multi_hop_shuffles(
    scattered_spark, sample_dir, monkeypatch, name
):
    monkeypatch.setattr(blocks, "_MAX_PARTNERS", 2)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: getattr(queries, name)(scattered_spark, sample_dir).toArrow()
        )
        for _ in range(NUM_SHUFFLE_LOSSES):
            wait([future], timeout=1.5)
            _lose_shuffle_output(scattered_spark)
    assert_same_table(
        future.result(), run_sql(getattr(queries_sql, name.upper()), sample_dir)
    )
