"""Operators that need only each customer's most recent statements rather than the full history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    expr,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from riskpanel.functions.numbers import MISSING_SENTINEL, finite_double, quoted
from riskpanel.operators.layouts import (
    ATTRIBUTE_NO,
    CODES,
    NUMBERS,
    VALUE,
    lookup_attribute_name,
    pack,
    unpack_statements,
)
from riskpanel.operators.statements import to_select_exprs, payment_position_exprs
from riskpanel.spec import CUSTOMER, DATE, LOAD_SEQ, PanelSpec


def get_latest_statements(statements: DataFrame, limit: int = 1) -> DataFrame:
    """Return each customer's latest ``limit`` statements with all columns, plus a ``recency`` rank (1 is the latest).

    Spark also applies the limit before the shuffle, so a pooled account shuffles at most ``limit`` rows per task.
    """
    recency_window = Window.partitionBy(CUSTOMER).orderBy(desc(DATE), desc(LOAD_SEQ))
    return statements.withColumn("recency", row_number().over(recency_window)).filter(
        col("recency") <= limit
    )


def unpivot_latest_values(
    latest_df: DataFrame, spec: PanelSpec, keep: Sequence[str] = (DATE,)
) -> DataFrame:
    """Unpivot packed latest statements to a row per customer and attribute with ``latest_value`` or ``latest_code``."""
    return unpack_statements(latest_df, len(spec.numeric)).select(
        CUSTOMER,
        lookup_attribute_name(spec.attributes),
        *keep,
        col(VALUE).alias("latest_value"),
        col("code").alias("latest_code"),
    )


def get_latest_payment_features(statements: DataFrame, spec: PanelSpec) -> DataFrame:
    """Compute the payment gaps, after-pay differences and ratios from each customer's latest statement."""
    ratio_attributes = [
        attribute for _, *attributes in spec.ratios for attribute in attributes
    ]
    payment_attributes = {
        *spec.money,
        *spec.after_pay_amounts,
        *spec.after_pay_payments,
        *ratio_attributes,
    }
    input_attributes = [
        attribute for attribute in spec.numeric if attribute in payment_attributes
    ]
    cleaned_expr = f"transform({NUMBERS}, x -> {finite_double('x')}) AS cells"
    value_exprs = {
        quoted(attribute): f"get(cells, {i})"
        for i, attribute in enumerate(input_attributes)
    }
    latest_df = get_latest_statements(pack(statements, input_attributes)).selectExpr(
        CUSTOMER, cleaned_expr
    )
    return latest_df.selectExpr(
        CUSTOMER,
        *to_select_exprs(payment_position_exprs(spec, value_exprs.__getitem__)),
    )


def collect_recent_statements(packed_df: DataFrame, limit: int) -> DataFrame:
    """Collect each customer's latest ``limit`` packed statements into the ``recent`` array, latest first."""
    recent_array = sort_array(collect_list(struct(DATE, LOAD_SEQ, NUMBERS)), asc=False)
    return (
        get_latest_statements(packed_df, limit)
        .groupBy(CUSTOMER)
        .agg(recent_array.alias("recent"))
    )


def compute_lag_differences(
    recent_df: DataFrame, attributes: Sequence[str], periods: Sequence[int]
) -> DataFrame:
    """Compute ``latest_value`` and a lag difference ``diff<period>`` for each period, per customer and attribute.

    ``recent_df`` has one row per customer, with their latest packed statements in the ``recent`` array, latest first.
    """
    lag_exprs = [
        f"get(recent, {period}).{NUMBERS} AS back{period}" for period in periods
    ]
    lagged_df = recent_df.selectExpr(
        CUSTOMER, f"recent[0].{NUMBERS} AS latest", *lag_exprs
    )
    exploded_df = lagged_df.selectExpr(
        "*", f"posexplode(latest) AS ({ATTRIBUTE_NO}, {VALUE})"
    )
    latest = expr(finite_double(VALUE))
    diff_cols = [
        (latest - expr(finite_double(f"back{period}[{ATTRIBUTE_NO}]"))).alias(
            f"diff{period}"
        )
        for period in periods
    ]
    return exploded_df.select(
        CUSTOMER,
        lookup_attribute_name(attributes),
        latest.alias("latest_value"),
        *diff_cols,
    )


def count_category_levels(
    train_df: DataFrame, test_df: DataFrame, categorical: Sequence[str]
) -> DataFrame:
    """Count training and test customers per categorical code on their latest statement. Missing codes count as -1."""

    def get_latest_codes(statements: DataFrame, is_train: bool) -> DataFrame:
        latest_df = get_latest_statements(pack(statements, (), categorical))
        return latest_df.select(
            lit(is_train).alias("in_train"),
            posexplode(CODES).alias(ATTRIBUTE_NO, "code"),
        )

    codes = (
        get_latest_codes(train_df, True)
        .union(get_latest_codes(test_df, False))
        .fillna({"code": MISSING_SENTINEL})
    )
    counts = codes.groupBy(ATTRIBUTE_NO, "code").agg(
        count_if("in_train").alias("train_customers"),
        count_if(~col("in_train")).alias("test_customers"),
    )
    return counts.select(
        lookup_attribute_name(categorical),
        "code",
        "train_customers",
        "test_customers",
        (col("train_customers") == 0).alias("unseen"),
    )
