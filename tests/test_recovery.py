"""Tests that results depending on a global sort stay correct when completed stages are recomputed."""

import pytest

from riskpanel.queries import evaluation, evaluation_sql, statements, statements_sql
from tests.comparison import assert_same_table, run_sql


def _simulate_shuffle_loss(spark):
    """Unregister all shuffle outputs, as Spark does when their host is lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        spark_env.blockManager().blockManagerId().host()
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (evaluation.gains_curve, evaluation_sql.GAINS_CURVE),
        (evaluation.rank_score, evaluation_sql.RANK_SCORE),
        (statements.established_histories, statements_sql.ESTABLISHED_HISTORIES),
    ],
    ids=["running totals", "rank metrics", "pooled histories"],
)
def test_result_is_unchanged_after_shuffle_loss(scattered_spark, odd_dir, query, sql):
    result_df = query(scattered_spark, odd_dir)
    expected = run_sql(sql, odd_dir)
    for _ in range(2):
        _simulate_shuffle_loss(scattered_spark)
        assert_same_table(result_df.toArrow(), expected)
