"""Point-in-time features as of each month end, for backtesting without look-ahead bias."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.numbers import finite_double
from riskpanel.spec import CUSTOMER, DATE, LOAD_SEQ, STATEMENT_COUNT

AS_OF = "as_of"

_MONTH_WINDOW_SPEC = f"PARTITION BY {CUSTOMER} ORDER BY {AS_OF}"
_CUMULATIVE_WINDOW = f"OVER ({_MONTH_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"
_PRECEDING_WINDOW = (
    f"OVER ({_MONTH_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


def build_monthly_features(
    statements: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return the cumulative statement count and attribute features for each customer and month with a statement.

    Statements are pre-aggregated by month, so the cumulative window holds one row per month even for a pooled account.
    """
    values_df = statements.selectExpr(
        CUSTOMER,
        DATE,
        LOAD_SEQ,
        f"last_day({DATE}) AS {AS_OF}",
        *(f"{finite_double(x)} AS {x}" for x in attributes),
    )
    monthly_df = _aggregate_by_month(values_df, attributes).join(
        _get_month_end_values(values_df, attributes).hint("merge"), [CUSTOMER, AS_OF]
    )
    with_deviations = monthly_df.selectExpr(
        "*", *map(_squared_deviation_increment, attributes)
    )
    feature_exprs = (expr for x in attributes for expr in _cumulative_feature_exprs(x))
    return with_deviations.selectExpr(
        CUSTOMER,
        AS_OF,
        f"sum(statements) {_CUMULATIVE_WINDOW} AS {STATEMENT_COUNT}",
        *feature_exprs,
    )


def _aggregate_by_month(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    agg_funcs = ("count", "sum", "min", "max", "var_pop")
    agg_exprs = (
        F.expr(f"{func}({x}) AS {x}_{func}") for x in attributes for func in agg_funcs
    )
    return df.groupBy(CUSTOMER, AS_OF).agg(F.count("*").alias("statements"), *agg_exprs)


def _get_month_end_values(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the attribute values from the last two statements of each customer and month."""
    recency = f"row_number() OVER (PARTITION BY {CUSTOMER}, {AS_OF} ORDER BY {DATE} DESC, {LOAD_SEQ} DESC)"
    pivot_exprs = (
        F.expr(f"max(IF(recency = {rank}, {x}, NULL)) AS {x}_end{rank}")
        for x in attributes
        for rank in (1, 2)
    )
    return (
        df.selectExpr("*", f"{recency} AS recency")
        .filter("recency <= 2")
        .groupBy(CUSTOMER, AS_OF)
        .agg(*pivot_exprs)
    )


def _squared_deviation_increment(x: str) -> str:
    """Build the SQL expression for a month's increment to the sum of squared deviations of attribute ``x``.

    The increment is the within-month term plus a correction for the shift in the mean (Chan, Golub, LeVeque). Unlike a
    running sum of squares, this is numerically stable for large values with low variance.
    """
    prior_count = f"sum({x}_count) {_PRECEDING_WINDOW}"
    mean_delta = f"try_divide({x}_sum, {x}_count) - try_divide(sum({x}_sum) {_PRECEDING_WINDOW}, {prior_count})"
    correction = f"pow({mean_delta}, 2) * {x}_count * try_divide({prior_count}, {prior_count} + {x}_count)"
    return f"{x}_var_pop * {x}_count + coalesce({correction}, 0D) AS {x}_squares"


def _cumulative_feature_exprs(x: str) -> list[str]:
    count = f"sum({x}_count) {_CUMULATIVE_WINDOW}"
    running_min = f"min({x}_min) {_CUMULATIVE_WINDOW}"
    running_max = f"max({x}_max) {_CUMULATIVE_WINDOW}"
    variance = f"try_divide(sum({x}_squares) {_CUMULATIVE_WINDOW}, {count} - 1)"
    return [
        f"{x}_end1 AS {x}",
        f"{x}_end1 - IF(statements > 1, {x}_end2, lag({x}_end1) OVER ({_MONTH_WINDOW_SPEC})) AS {x}_diff1",
        f"try_divide(sum({x}_sum) {_CUMULATIVE_WINDOW}, {count}) AS {x}_mean",
        f"{running_min} AS {x}_min",
        f"{running_max} AS {x}_max",
        f"sqrt({variance}) * IF({running_min} = {running_max}, 0D, 1D) AS {x}_std",
    ]
