"""Queries that score with and inspect the tree ensembles saved in the data directory. No models are trained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskpanel.models.ensembles import compute_split_importance
from riskpanel.models.evaluation import metrics_by_trees
from riskpanel.plans.scoring import (
    explain_statements,
    load_ensembles,
    read_model_inputs,
    score_statements,
)
from riskpanel.plans.submission import submit_with_saved_models
from riskpanel.queries import inputs
from riskpanel.sources.tables import read_table
from riskpanel.spec import CUSTOMER
from riskpanel.workspace import new_scratch_path

TREE_LIMITS = (1, 10, 25)
METRIC_TREE_INTERVAL = 5


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test customer with the saved fold models, average per model kind, and also write the result as CSV."""
    return score_statements(
        spark,
        inputs.statements_path(data_dir, "test"),
        data_dir,
        new_scratch_path(spark, "scores"),
    )


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's contribution to each test customer's log odds, per saved model kind."""
    return explain_statements(spark, inputs.statements_path(data_dir, "test"), data_dir)


def score_first_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test customer's margin and probability from the first 1, 10 and 25 trees of every saved model."""
    ensembles = load_ensembles(spark, data_dir)
    features_df = read_model_inputs(
        spark, inputs.statements_path(data_dir, "test"), ensembles
    )
    return ensembles.staged_predictions(
        features_df,
        [(model, num_trees) for model in ensembles.models for num_trees in TREE_LIMITS],
    )


def saved_model_round_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's log loss and rank score on the labelled training customers after every fifth tree."""
    ensembles = load_ensembles(spark, data_dir)
    features_df = read_model_inputs(
        spark, inputs.statements_path(data_dir, "train"), ensembles
    )
    step = METRIC_TREE_INTERVAL
    stages = [
        (model, num_trees)
        for model in ensembles.models
        for num_trees in range(step, model.trees + 1, step)
    ]
    return metrics_by_trees(
        ensembles,
        features_df.join(inputs.labels(spark, data_dir).hint("shuffle_hash"), CUSTOMER),
        stages,
    )


def split_count_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the splits on each feature for each saved model kind, per fold and in total."""
    return compute_split_importance(
        read_table(spark, data_dir, "fold_models"),
        read_table(spark, data_dir, "tree_nodes"),
    )


def saved_models_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the submission without training, by blending the saved models' scores with those of two external models."""
    template_df = inputs.template(spark, data_dir)
    score_lines_df = inputs.read_score_lines(spark, data_dir)
    statements_path = inputs.statements_path(data_dir, "test")
    return submit_with_saved_models(
        statements_path,
        data_dir,
        template_df,
        score_lines_df,
        new_scratch_path(spark, "submission"),
    )
