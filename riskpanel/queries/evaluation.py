"""Queries that evaluate models on out-of-fold predictions. See :mod:`riskpanel.operators.metrics` for definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide, when

from riskpanel.operators import metrics
from riskpanel.operators.approximate import select_riskiest_customers
from riskpanel.operators.summaries import count_statements
from riskpanel.queries import inputs
from riskpanel.spec import CUSTOMER, FOLD, MODEL, PREDICTION, STATEMENT_COUNT, TARGET

RANK_SCORE_COLUMNS = ("capture_rate", "gini", "rank_score")


def rank_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's customers by descending risk score, and include their rank under a perfect model."""
    return metrics.with_ranks(_read_pooled_scores(spark, data_dir), [MODEL])


def gains_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full gains curve: cumulative share of defaults against cumulative share of weight."""
    return metrics.with_gains_curve(_read_pooled_scores(spark, data_dir), [MODEL]).drop(
        TARGET, PREDICTION
    )


def top_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's riskiest customers, up to 4% of the weighted population."""
    return select_riskiest_customers(_read_pooled_scores(spark, data_dir), [MODEL])


def capture_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of defaults that each model captures in the riskiest 4% of the weighted population."""
    metrics_df = metrics.compute_rank_metrics(
        inputs.read_holdout_scores(spark, data_dir), [MODEL]
    )
    # Unlike the rank score component, the standalone capture rate is defined even when every customer defaulted.
    rate_col = try_divide("captured", "positives").alias("capture_rate")
    return metrics_df.select(
        MODEL,
        "total_weight",
        "cut_weight",
        "rows_inside",
        "captured",
        "positives",
        rate_col,
    )


def weighted_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's raw weighted Gini, the ideal Gini of a perfect ranking, and their ratio."""
    metrics_df = metrics.compute_rank_metrics(
        inputs.read_holdout_scores(spark, data_dir), [MODEL]
    )
    return metrics_df.select(
        MODEL, "positives", "negatives", "raw_gini", "ideal_gini", "gini"
    )


def rank_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank score and its components, capture rate and Gini, per model and fold."""
    metrics_df = metrics.compute_rank_metrics(
        inputs.read_holdout_scores(spark, data_dir), [MODEL, FOLD]
    )
    return metrics_df.select(MODEL, FOLD, "positives", "negatives", *RANK_SCORE_COLUMNS)


def log_loss_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the binary log loss per model and fold."""
    return metrics.log_loss(inputs.read_holdout_scores(spark, data_dir), [MODEL, FOLD])


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's mean, minimum and maximum fold score, and its pooled score across all folds."""
    return metrics.summarize_cv_scores(
        inputs.read_holdout_scores(spark, data_dir), [MODEL]
    )


def rank_score_by_history_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's rank score by statement count: ``short`` (0-2), ``partial`` (3-12) and ``full`` (13+)."""
    counts_df = count_statements(inputs.valid(spark, data_dir, "train"))
    band_col = (
        when(col(STATEMENT_COUNT) > 12, "full")
        .when(col(STATEMENT_COUNT) > 2, "partial")
        .otherwise("short")
    )
    banded_df = (
        inputs.read_holdout_scores(spark, data_dir)
        .join(counts_df, CUSTOMER, "left")
        .withColumn("history_band", band_col)
    )
    metrics_df = metrics.compute_rank_metrics(banded_df, [MODEL, "history_band"])
    return metrics_df.selectExpr(
        MODEL, "history_band", "positives + negatives AS customers", *RANK_SCORE_COLUMNS
    )


def _read_pooled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_holdout_scores(spark, data_dir).select(
        MODEL, CUSTOMER, TARGET, PREDICTION
    )
