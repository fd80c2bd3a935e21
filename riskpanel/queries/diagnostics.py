"""Diagnostic queries for attribute redundancy, drift, model calibration and correlation between blended models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskpanel.operators import diagnostics
from riskpanel.operators.blending import SUBMISSION_BLEND
from riskpanel.operators.redundancy import compute_pairwise_stats
from riskpanel.operators.statements import filter_valid_statements
from riskpanel.queries import inputs
from riskpanel.sources.deliveries import normalize_statements
from riskpanel.sources.tables import read_table
from riskpanel.spec import CARD_STATEMENTS, MODEL


def redundant_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equal-value count and correlation for each pair of numeric attributes in the raw statements."""
    statements_df, spec = normalize_statements(
        read_table(spark, data_dir, "raw_statements")
    )
    return compute_pairwise_stats(
        filter_valid_statements(statements_df), spec.numeric + spec.redundant
    )


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric attribute's distribution drift between the training and test statements."""
    train_df = inputs.valid(spark, data_dir, "train")
    test_df = inputs.valid(spark, data_dir, "test")
    return diagnostics.compute_attribute_drift(
        train_df, test_df, CARD_STATEMENTS.numeric
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean out-of-fold prediction with the observed default rate, by risk decile."""
    return diagnostics.compute_calibration(
        inputs.read_holdout_scores(spark, data_dir), [MODEL]
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise rank correlations between the blended models on the holdout customers scored by all of them."""
    return diagnostics.compute_rank_correlations(
        inputs.read_blend_panel(spark, data_dir), SUBMISSION_BLEND.models
    )
