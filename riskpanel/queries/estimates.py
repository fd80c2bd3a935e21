"""Approximate queries that accept a small, bounded error to avoid sorting their input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskpanel.operators import approximate
from riskpanel.operators.predictions import current_scores
from riskpanel.queries import inputs
from riskpanel.queries.evaluation import RANK_SCORE_COLUMNS
from riskpanel.spec import CARD_STATEMENTS, CUSTOMER, MODEL, PREDICTION


def approx_rank_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's rank score cheaply enough for frequent monitoring."""
    metrics_df = approximate.approx_rank_metrics(
        inputs.read_holdout_scores(spark, data_dir), [MODEL]
    )
    return metrics_df.select(MODEL, "positives", "negatives", *RANK_SCORE_COLUMNS)


def approx_risk_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's score threshold for the riskiest 4% of the weighted population."""
    return approximate.approx_cutoff(
        inputs.read_holdout_scores(spark, data_dir), [MODEL]
    )


def approx_rank_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each model's test scores to [0, 1] using their approximate percent rank."""
    scores_df = (
        current_scores(inputs.read_score_lines(spark, data_dir))
        .select(MODEL, CUSTOMER, PREDICTION)
        .dropna()
    )
    return approximate.with_approx_percent_rank(scores_df, [MODEL])


def approx_attribute_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 255 equal-frequency bin edges for each numeric attribute in the training statements."""
    return approximate.compute_attribute_bins(
        inputs.valid(spark, data_dir, "train"), CARD_STATEMENTS.numeric
    )
