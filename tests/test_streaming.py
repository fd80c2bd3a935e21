"""Test that streaming jobs match batch results regardless of delivery order and after a mid-batch failure."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from riskpanel.operators.latest import compute_lag_differences
from riskpanel.operators.running import explode_statistics
from riskpanel.plans.scoring import load_ensembles
from riskpanel.queries import inputs, streams_sql
from riskpanel.sources.tables import read_table
from riskpanel.spec import CARD_STATEMENTS, PanelSpec
from riskpanel.streaming import scores, statements
from riskpanel.streaming.replay import replay
from riskpanel.streaming.runtime import StreamConfig
from tests.comparison import assert_same_table, run_sql

EQUAL_WEIGHTS = (1 / 3,) * 3


def _run_streaming_job(job, spark, config):
    for query in job(spark, config):
        query.awaitTermination()


def test_training_log_redelivery_is_idempotent(spark, odd_dir, tmp_path):
    log_df = read_table(spark, odd_dir, "training_log")
    config = replay(
        log_df.union(log_df), scores.track_checkpoints, str(tmp_path), EQUAL_WEIGHTS
    )
    output_df = config.table(spark, ["run_id", "fold"]).read()
    assert_same_table(
        output_df.toArrow(), run_sql(streams_sql.STREAM_CHECKPOINTS, odd_dir)
    )


def test_late_statements_update_lag_differences(spark, odd_dir, tmp_path):
    input_df = inputs.read_raw_statements(spark, odd_dir, "test")
    config = replay(
        input_df, statements.track_recent_statements, str(tmp_path), EQUAL_WEIGHTS
    )
    lag_diff_df = compute_lag_differences(
        config.table(spark, ["customer_id"]).read(), CARD_STATEMENTS.families, (1, 2)
    )
    assert_same_table(
        lag_diff_df.toArrow(), run_sql(streams_sql.STREAM_RECENT_DIFFERENCES, odd_dir)
    )


def test_late_statements_update_scores(spark, odd_dir, tmp_path):
    job = partial(
        statements.rescore_customers,
        ensembles=load_ensembles(spark, odd_dir, "numeric"),
    )
    config = replay(
        inputs.read_raw_statements(spark, odd_dir, "test"),
        job,
        str(tmp_path),
        EQUAL_WEIGHTS,
    )
    output_df = (
        config.table(spark, ["customer_id", "model_kind"])
        .read()
        .drop("model_kind", "models")
    )
    assert_same_table(
        output_df.toArrow(), run_sql(streams_sql.STREAM_SCORE_CUSTOMERS, odd_dir)
    )


def test_ingestion_routes_each_statement_to_exactly_one_table(spark, odd_dir, tmp_path):
    input_df = inputs.read_raw_statements(spark, odd_dir, "test")
    config = replay(input_df, statements.take_in_statements, str(tmp_path), (0.5, 0.5))
    _run_streaming_job(statements.take_in_statements, spark, config)
    valid_df, rejected_df = (
        spark.read.parquet(f"{config.output}/{name}")
        for name in ("statements", "quarantine")
    )
    output_df = valid_df.select("load_seq").union(rejected_df.select("load_seq"))
    assert_same_table(output_df.toArrow(), input_df.select("load_seq").toArrow())
    assert {row.status for row in rejected_df.select("status").collect()} == {
        "no_customer",
        "bad_date",
    }


def test_rejects_models_with_non_incremental_features(spark, odd_dir, tmp_path):
    ensembles = replace(
        load_ensembles(spark, odd_dir),
        features=("p_2_mean", "p_2_mid", "b_30_nunique", "s_2_wk_std"),
    )
    config = StreamConfig(f"{tmp_path}/inbox", f"{tmp_path}/output")
    inputs.read_raw_statements(spark, odd_dir, "test").write.parquet(config.inbox)
    with pytest.raises(
        ValueError, match="incrementally: p_2_mid, b_30_nunique, s_2_wk_std"
    ):
        statements.rescore_customers(spark, config, ensembles)


def test_ingestion_preserves_extra_column_and_rejects_schema_drift(
    spark, odd_dir, tmp_path
):
    config = StreamConfig(f"{tmp_path}/inbox", f"{tmp_path}/output")
    input_df = inputs.read_raw_statements(spark, odd_dir, "test")
    input_df.selectExpr("*", "0.126F AS R_1").write.parquet(f"{config.inbox}/first")
    _run_streaming_job(statements.take_in_statements, spark, config)
    assert (
        spark.read.parquet(f"{config.output}/statements")
        .filter("r_1 IS DISTINCT FROM 0.13F")
        .isEmpty()
    )
    input_df.selectExpr("*", "0F AS R_1", "0F AS R_2").write.parquet(
        f"{config.inbox}/second"
    )
    with pytest.raises(ValueError, match="differs from the other files in: r_2"):
        _run_streaming_job(statements.take_in_statements, spark, config)


def test_feature_table_counts_retried_batch_exactly_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    config = StreamConfig(f"{tmp_path}/inbox", f"{tmp_path}/output")
    job = partial(statements.track_feature_table, spec=PanelSpec(payment=("p_2",)))
    input_df = read_table(spark, odd_dir, "raw_statements").select(
        "line_id", "file_name", "customer_ID", "S_2", "P_2"
    )

    def simulate_outage(*_):
        raise OSError("made-up outage")

    input_df.write.parquet(f"{config.inbox}/all")
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patcher.setattr(statements, "build_features", simulate_outage)
        _run_streaming_job(job, spark, config)
    _run_streaming_job(job, spark, config)
    statement_count = (
        config.table(spark, ["customer_id"])
        .read(["s_2_count"])
        .groupBy()
        .sum()
        .first()[0]
    )
    assert (
        statement_count + spark.read.parquet(f"{config.output}/quarantine").count()
        == input_df.count()
    )


def test_running_statistics_use_one_row_per_customer_and_no_state_store(
    scattered_spark, odd_dir, tmp_path
):
    input_df = inputs.read_raw_statements(scattered_spark, odd_dir, "train")
    config = replay(
        input_df, statements.track_history_statistics, str(tmp_path), EQUAL_WEIGHTS
    )
    output_df = config.table(scattered_spark, ["customer_id"]).read()
    expected = run_sql(streams_sql.STREAM_HISTORY_STATS, odd_dir)
    assert output_df.count() == len(expected["customer_id"].unique()) and not list(
        tmp_path.rglob("*.delta")
    )
    assert_same_table(explode_statistics(output_df).toArrow(), expected)
