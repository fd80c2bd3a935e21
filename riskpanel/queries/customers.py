"""Queries on the training population: labels, input coverage, folds, samples and category levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskpanel.operators import features, folds, latest, summaries
from riskpanel.operators.coverage import compute_input_coverage
from riskpanel.queries import inputs
from riskpanel.sources.csv_files import read_labels
from riskpanel.spec import CARD_STATEMENTS, CUSTOMER, DATE, STATEMENT_COUNT
from riskpanel.workspace import new_scratch_path

DEBUG_SAMPLE_SIZE = 2000


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training customer's latest statement date and statement count, left-joined to the label file."""
    labels_df = read_labels(
        spark,
        inputs.export_label_file(spark, data_dir, new_scratch_path(spark, "labels")),
        line_breaks=True,
    )
    customers_df = summaries.compute_calendar_features(
        inputs.valid(spark, data_dir, "train")
    )
    return features.join_labels(
        customers_df.select(CUSTOMER, DATE, STATEMENT_COUNT), labels_df
    )


def input_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by which inputs they appear in: training statements, labels, test statements and template."""
    train_df = inputs.valid(spark, data_dir, "train")
    test_df = inputs.valid(spark, data_dir, "test")
    return compute_input_coverage(
        train_df,
        inputs.labels(spark, data_dir),
        test_df,
        inputs.template(spark, data_dir),
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled customer to one of five stratified folds, using a deterministic shuffle."""
    return folds.assign_stratified_folds(inputs.labels(spark, data_dir))


def fold_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/holdout split for each of five folds, covering labelled customers that have statements."""
    customer_ids_df = inputs.valid(spark, data_dir, "train").select(CUSTOMER).distinct()
    return folds.explode_fold_splits(
        folds.assign_stratified_folds(
            inputs.labels(spark, data_dir).join(customer_ids_df, CUSTOMER)
        )
    )


def debug_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of exactly 2,000 training customers for quick debug runs."""
    customers_df = summaries.count_statements(inputs.valid(spark, data_dir, "train"))
    return folds.sample_customers(
        features.join_labels(customers_df, inputs.labels(spark, data_dir)),
        DEBUG_SAMPLE_SIZE,
    )


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the category codes on customers' latest statements and flag those that appear only in the test set."""
    train_df = inputs.valid(spark, data_dir, "train")
    test_df = inputs.valid(spark, data_dir, "test")
    return latest.count_category_levels(train_df, test_df, CARD_STATEMENTS.categorical)
