"""Queries that load, validate, align and export prediction files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, pmod, xxhash64

from riskpanel.operators import predictions
from riskpanel.operators.blending import SUBMISSION_BLEND
from riskpanel.plans import intake
from riskpanel.queries import inputs
from riskpanel.sources.raw_lines import FILE_NAME, write_line_files
from riskpanel.sources.tables import read_table
from riskpanel.spec import CUSTOMER, LINE_ID, MODEL, PREDICTION, TARGET
from riskpanel.workspace import new_scratch_path

NUM_DELIVERIES = 2


def load_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw prediction files and flag each non-header line as accepted (with its ID and score) or rejected."""
    scratch_dir = new_scratch_path(spark, "prediction-files")
    input_dir = f"{scratch_dir}/files"
    write_line_files(read_table(spark, data_dir, "score_file_lines"), input_dir)
    scores_df, rejected_df = intake.load_prediction_files(
        spark, input_dir, f"{scratch_dir}/scores", f"{scratch_dir}/quarantine"
    )
    accepted_df = scores_df.selectExpr(
        FILE_NAME, "true AS accepted", CUSTOMER, PREDICTION
    )
    return accepted_df.unionByName(
        rejected_df.selectExpr(FILE_NAME, "false AS accepted"), allowMissingColumns=True
    )


def export_holdout_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each model's out-of-fold predictions as CSV, then read the files back and return summary statistics."""
    exported_df = intake.export_holdout_files(
        read_table(spark, data_dir, "holdout_scores"),
        new_scratch_path(spark, "holdout"),
    )
    return exported_df.groupBy(MODEL).agg(
        count("*").alias("line_count"),
        count_if(col(TARGET) == 1).alias("positives"),
        count_if(isnull(PREDICTION)).alias("empty_predictions"),
        F.sum(PREDICTION).alias("prediction_sum"),
        F.min(CUSTOMER).alias("first_customer_id"),
        F.max(CUSTOMER).alias("last_customer_id"),
    )


def upsert_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all score lines in batches into a table with one current score per model and customer."""
    scores_df = inputs.read_score_lines(spark, data_dir)
    path = new_scratch_path(spark, "model-scores")
    batch_col = pmod(xxhash64(LINE_ID), lit(NUM_DELIVERIES))
    tables = [
        intake.upsert_scores(
            scores_df.filter(batch_col == batch_id), path, f"delivery-{batch_id}"
        )
        for batch_id in range(NUM_DELIVERIES)
    ]
    return tables[-1].read()


def prediction_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each model's prediction file against the template and report any issues."""
    return predictions.check_prediction_files(
        inputs.read_score_lines(spark, data_dir), inputs.template(spark, data_dir)
    )


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per template customer, with a score column for each of the four models."""
    models = SUBMISSION_BLEND.models
    template_df = inputs.template(spark, data_dir)
    scores_df = inputs.read_score_lines(spark, data_dir)
    aligned_df = predictions.align_by_customer(template_df, scores_df, models)
    return aligned_df.select(CUSTOMER, *models, predictions.models_present(models))


def align_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the template to each model's file by line position, showing where the customer IDs do not match."""
    return predictions.align_by_position(
        inputs.template(spark, data_dir), inputs.read_score_lines(spark, data_dir)
    )
