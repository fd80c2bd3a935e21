"""Helpers that read and export the tables in a data directory as inputs for the queries and jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskpanel.operators.blending import SUBMISSION_BLEND, held_out_panel
from riskpanel.operators.metrics import filter_valid_scores
from riskpanel.operators.statements import filter_valid_statements
from riskpanel.plans.feature_tables import StatementInputs
from riskpanel.session import run_concurrently
from riskpanel.sources.csv_files import write_csv, write_predictions
from riskpanel.sources.tables import read_statements, read_table, table_path
from riskpanel.spec import CUSTOMER, LINE_ID, MODEL, TARGET


def statements_path(data_dir: str, dataset: str) -> str:
    """Return the path of the ``train`` or ``test`` statements table."""
    return table_path(data_dir, f"{dataset}_statements")


def read_raw_statements(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read all ``train`` or ``test`` statements, including invalid rows."""
    statements_df, _ = read_statements(spark, statements_path(data_dir, dataset))
    return statements_df


def valid(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read the valid ``train`` or ``test`` statements."""
    return filter_valid_statements(read_raw_statements(spark, data_dir, dataset))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels."""
    return read_table(spark, data_dir, "train_labels")


def template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the submission template, which lists the customers a submission must include."""
    return read_table(spark, data_dir, "submission_template")


def read_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the test predictions, with one row per prediction file line."""
    return read_table(spark, data_dir, "test_scores")


def read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the out-of-fold predictions that are finite and have a valid label."""
    return filter_valid_scores(read_table(spark, data_dir, "holdout_scores"))


def read_blend_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled customers that have an out-of-fold prediction from every model in the blend."""
    scores_df = read_table(spark, data_dir, "holdout_scores")
    return held_out_panel(scores_df, labels(spark, data_dir), SUBMISSION_BLEND.models)


def export_label_file(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Export the labels as the CSV file that the jobs read, and return its path."""
    path = f"{output_dir}/train_labels.csv"
    write_csv(labels(spark, data_dir), path, [CUSTOMER, TARGET])
    return path


def prepare_statement_inputs(
    spark: SparkSession, data_dir: str, output_dir: str
) -> StatementInputs:
    """Export the labels to ``output_dir`` and return the inputs for the feature job."""
    train_path = statements_path(data_dir, "train")
    test_path = statements_path(data_dir, "test")
    return StatementInputs(
        train_path,
        test_path,
        export_label_file(spark, data_dir, output_dir),
        line_breaks=True,
    )


def prediction_files(
    spark: SparkSession, data_dir: str, output_dir: str, models: Sequence[str]
) -> tuple[str, dict[str, str]]:
    """Export the template and predictions as CSV in line order; return the template path and the paths by model."""
    scores_df = read_score_lines(spark, data_dir)
    dfs_by_name = {
        "template": template(spark, data_dir),
        **{model: scores_df.filter(col(MODEL) == model) for model in models},
    }
    paths = {name: f"{output_dir}/{name}.csv" for name in dfs_by_name}
    run_concurrently(
        spark,
        lambda name: write_predictions(dfs_by_name[name], paths[name], [LINE_ID]),
        dfs_by_name,
    )
    return paths.pop("template"), paths
