"""Queries that replay a whole table through a streaming job, out of order and with restarts, and return its result."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskpanel.models.ensembles import MODEL_KIND
from riskpanel.operators.curves import RUN_ID
from riskpanel.operators.features import FeatureSet, unpivot_features_by_attribute
from riskpanel.operators.latest import unpivot_latest_values, compute_lag_differences
from riskpanel.operators.running import explode_statistics
from riskpanel.operators.statements import after_pay_difference_exprs, payment_gap_exprs
from riskpanel.plans.scoring import load_ensembles
from riskpanel.queries import inputs
from riskpanel.sources.deliveries import normalize_statements
from riskpanel.sources.tables import read_table
from riskpanel.spec import (
    CUSTOMER,
    DATE,
    FOLD,
    MODEL,
    PREDICTION,
    LOAD_SEQ,
    STATEMENT_COUNT,
)
from riskpanel.spec import CARD_STATEMENTS as SPEC
from riskpanel.streaming import scores, statements
from riskpanel.streaming.replay import StreamJob, replay
from riskpanel.streaming.runtime import StreamConfig
from riskpanel.workspace import new_scratch_path


def stream_statement_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each valid test statement exactly once and return the payment differences of its denoised values."""
    config = _replay_table(
        spark, data_dir, "test_statements", statements.take_in_statements
    )
    difference_exprs = payment_gap_exprs(SPEC, str) | after_pay_difference_exprs(
        SPEC, str
    )
    return spark.read.parquet(f"{config.output}/statements").select(
        LOAD_SEQ, CUSTOMER, DATE, *difference_exprs
    )


def stream_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the feature table as raw statements arrive, and return it with one row per attribute."""
    config = _replay_table(
        spark, data_dir, "raw_statements", statements.track_feature_table
    )
    _, spec = normalize_statements(read_table(spark, data_dir, "raw_statements"))
    return unpivot_features_by_attribute(
        config.table(spark, [CUSTOMER]).read(), FeatureSet.full(spec)
    )


def stream_latest_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every attribute of each training customer's latest statement, accounting for late-arriving data."""
    config = _replay_table(
        spark, data_dir, "train_statements", statements.track_latest_statements
    )
    return unpivot_latest_values(
        config.table(spark, [CUSTOMER]).read(), SPEC, keep=[LOAD_SEQ, DATE]
    )


def stream_history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running statistics of every numeric attribute for each training customer."""
    config = _replay_table(
        spark, data_dir, "train_statements", statements.track_history_statistics
    )
    return explode_statistics(config.table(spark, [CUSTOMER]).read())


def stream_recent_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test customer's latest family attributes and their two lag differences, updated for late data."""
    config = _replay_table(
        spark, data_dir, "test_statements", statements.track_recent_statements
    )
    return compute_lag_differences(
        config.table(spark, [CUSTOMER]).read(), SPEC.families, (1, 2)
    )


def stream_score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each test customer with the saved numeric models whenever one of their statements arrives."""
    job = partial(
        statements.rescore_customers,
        ensembles=load_ensembles(spark, data_dir, "numeric"),
    )
    config = _replay_table(spark, data_dir, "test_statements", job)
    return (
        config.table(spark, [CUSTOMER, MODEL_KIND])
        .read()
        .select(CUSTOMER, DATE, STATEMENT_COUNT, PREDICTION)
    )


def stream_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each template customer's blended prediction as the four models' scores and corrections arrive."""
    job = partial(
        scores.blend_arriving_scores, template=inputs.template(spark, data_dir)
    )
    return (
        _replay_table(spark, data_dir, "test_scores", job)
        .table(spark, [CUSTOMER])
        .read()
    )


def stream_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the progress and best checkpoint of every run and fold from the training log."""
    config = _replay_table(spark, data_dir, "training_log", scores.track_checkpoints)
    return config.table(spark, [RUN_ID, FOLD]).read()


def stream_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model's log loss against the labels as its out-of-fold predictions arrive."""
    job = partial(scores.track_log_loss, labels=inputs.labels(spark, data_dir))
    return (
        _replay_table(spark, data_dir, "holdout_scores", job)
        .table(spark, [MODEL])
        .read()
    )


def _replay_table(
    spark: SparkSession, data_dir: str, table: str, job: StreamJob
) -> StreamConfig:
    return replay(
        read_table(spark, data_dir, table),
        job,
        new_scratch_path(spark, f"{table}-stream"),
    )
