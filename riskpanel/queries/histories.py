"""Queries that aggregate each customer's history: their valid statements ordered by date, then by load order.

Numeric values are not denoised here. Most results have one row per customer and attribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskpanel.operators import latest, measures, summaries
from riskpanel.operators.backfill import build_monthly_features
from riskpanel.operators.features import FeatureSet
from riskpanel.operators.layouts import pack
from riskpanel.operators.statements import to_select_exprs
from riskpanel.operators.summaries import aggregate_attributes
from riskpanel.queries import inputs
from riskpanel.spec import ATTRIBUTE, CUSTOMER, DATE, PanelSpec
from riskpanel.spec import CARD_STATEMENTS as SPEC


def customer_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense integer code to each training customer, in order of first appearance."""
    return summaries.assign_customer_codes(inputs.valid(spark, data_dir, "train"))


def latest_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every attribute of each training customer's latest statement, without forward-filling missing values."""
    packed_df = pack(
        inputs.valid(spark, data_dir, "train"), SPEC.numeric, SPEC.categorical
    )
    return latest.unpivot_latest_values(latest.get_latest_statements(packed_df), SPEC)


def latest_payment_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payments with spending, balances and arrears on each training customer's latest statement."""
    return latest.get_latest_payment_features(
        inputs.valid(spark, data_dir, "train"), SPEC
    )


def numeric_history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min, max and sample standard deviation of each numeric attribute per training customer."""
    return aggregate_attributes(
        inputs.valid(spark, data_dir, "train"), SPEC.numeric, measures.SUMMARY_MEASURES
    )


def history_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each family attribute per test customer, returning 0 if all values are missing."""
    return aggregate_attributes(
        inputs.valid(spark, data_dir, "test"), SPEC.families, [measures.SUM]
    )


def first_last_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change from the first to the last non-null value of each numeric attribute per training customer."""
    return aggregate_attributes(
        inputs.valid(spark, data_dir, "train"),
        SPEC.numeric,
        measures.FIRST_LAST_MEASURES,
    )


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate category codes per training customer: count, distinct count, stddev, first code and selected means."""
    feature_set = FeatureSet.of_categories(
        PanelSpec(categorical=SPEC.categorical, averaged_codes=SPEC.averaged_codes)
    )
    profiles_df = feature_set.profiles(inputs.valid(spark, data_dir, "train"))
    return profiles_df.selectExpr(CUSTOMER, *to_select_exprs(feature_set.expressions()))


def calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training customer's statement count, Sunday statement count and week-of-year standard deviation."""
    return summaries.compute_calendar_features(
        inputs.valid(spark, data_dir, "train")
    ).drop(DATE)


def recent_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag-1 and lag-2 differences of each family attribute at each training customer's latest statement."""
    recent_df = latest.collect_recent_statements(
        pack(inputs.valid(spark, data_dir, "train"), SPEC.families), 3
    )
    diffs_df = latest.compute_lag_differences(recent_df, SPEC.families, (1, 2))
    return diffs_df.selectExpr(
        CUSTOMER, ATTRIBUTE, "diff1 AS x_diff1", "diff2 AS x_diff2"
    )


def middle_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family attribute just after the midpoint of a training history with at least three statements."""
    return summaries.get_middle_values(
        inputs.valid(spark, data_dir, "train"), SPEC.families
    )


def extremes_vs_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each training customer's min and max spend, payment and balance values with the latest values."""
    return aggregate_attributes(
        inputs.valid(spark, data_dir, "train"),
        SPEC.money,
        measures.EXTREMES_VS_LATEST_MEASURES,
    )


def latest_vs_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each training customer's latest numeric values with that customer's historical means."""
    return aggregate_attributes(
        inputs.valid(spark, data_dir, "train"),
        SPEC.numeric,
        measures.LATEST_VS_MEAN_MEASURES,
    )


def history_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the minimum with the maximum of each numeric attribute per test customer."""
    return aggregate_attributes(
        inputs.valid(spark, data_dir, "test"), SPEC.numeric, measures.RANGE_MEASURES
    )


def monthly_feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each training customer's point-in-time payment features as of the end of each month with a statement."""
    return build_monthly_features(inputs.valid(spark, data_dir, "train"), SPEC.payment)
