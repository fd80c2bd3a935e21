"""DuckDB reference SQL for :mod:`riskpanel.queries.histories`."""

from __future__ import annotations

from collections.abc import Sequence

from riskpanel.queries.inputs_sql import (
    CleanFn,
    after_pay_sql,
    stddev_sql,
    finite,
    long_form_sql,
    payment_gaps_sql,
    valid,
)
from riskpanel.spec import CARD_STATEMENTS as SPEC


def measures_sql(
    table: str, attributes: Sequence[str], clean_fn: CleanFn = finite
) -> str:
    """Build a subquery that computes all measures per customer and attribute."""
    return long_form_measures_sql(long_form_sql(valid(table), attributes, clean_fn))


def long_form_measures_sql(relation: str) -> str:
    """Build the measures subquery from long-form input: one row per valid statement and ``attribute``, with value ``x``."""
    return f"""(
        SELECT *,
               latest - back1 AS x_diff1, latest - back2 AS x_diff2,
               x_last - x_first AS x_last_lag_sub, x_last / nullif(x_first, 0) AS x_last_lag_div,
               x_min - latest AS x_min_lag_sub, x_min / nullif(latest, 0) AS x_min_lag_div,
               x_max - latest AS x_max_lag_sub, x_max / nullif(latest, 0) AS x_max_lag_div,
               latest - x_mean AS x_minus_mean, latest / nullif(x_mean, 0) AS x_div_mean,
               x_min / nullif(x_max, 0) AS x_min_div_max, x_min - x_max AS x_min_minus_max
        FROM (
            SELECT customer_id, attribute, count(x) AS x_count, count(DISTINCT x) AS x_nunique,
                   coalesce(sum(x), 0) AS x_sum, avg(x) AS x_mean, min(x) AS x_min, max(x) AS x_max,
                   {stddev_sql("x")} AS x_std,
                   arg_min(x, place) FILTER (x IS NOT NULL) AS x_first,
                   arg_max(x, place) FILTER (x IS NOT NULL) AS x_last,
                   max(x) FILTER (place = n) AS latest,
                   max(x) FILTER (place = n - 1) AS back1,
                   max(x) FILTER (place = n - 2) AS back2,
                   max(x) FILTER (n > 2 AND place - 1 = (n + 1) // 2) AS x_mid
            FROM {relation}
            GROUP BY customer_id, attribute
        )
    )"""


def calendar_sql(table: str) -> str:
    """Build a subquery for each customer's latest date, calendar features, first ``load_seq`` and integer code."""
    return f"""(
        SELECT customer_id, max(s_2) AS s_2, count(*) AS s_2_count,
               nullif(count(*) FILTER (isodow(s_2) = 7), 0) AS s_2_sun_count, {stddev_sql("week(s_2)")} AS s_2_wk_std,
               min(load_seq) AS first_load_seq, row_number() OVER (ORDER BY min(load_seq)) - 1 AS cid
        FROM {valid(table)}
        GROUP BY customer_id
    )"""


def payment_position_sql(table: str, clean_fn: CleanFn = finite) -> str:
    """Build a query for the payment features of each customer's latest statement."""
    return f"""
        SELECT customer_id, {payment_gaps_sql(clean_fn)}, {after_pay_sql(clean_fn)},
               {clean_fn("p_2")} / nullif({clean_fn("b_9")}, 0) AS p2b9
        FROM {valid(table)}
        WHERE place = n
    """


def _select_measures_sql(columns: str, table: str, attributes: Sequence[str]) -> str:
    return f"SELECT customer_id, attribute, {columns} FROM {measures_sql(table, attributes)}"


def _category_stats_sql(name: str) -> str:
    return f"""
        count({name}) AS {name}_count, count(DISTINCT {name}) AS {name}_nunique, {stddev_sql(name)} AS {name}_std,
        arg_min({name}, place) FILTER ({name} IS NOT NULL) AS {name}_first
    """


def _running_features_sql(name: str) -> str:
    expr = finite(name)
    return f"""
        {expr} AS {name}, {expr} - lag({expr}) OVER history AS {name}_diff1, avg({expr}) OVER history AS {name}_mean,
        min({expr}) OVER history AS {name}_min, max({expr}) OVER history AS {name}_max,
        {stddev_sql(expr, "OVER history")} AS {name}_std
    """


_LATEST_STATEMENTS = f"(SELECT * FROM {valid('train_statements')} WHERE place = n)"

LATEST_VALUES = f"""
SELECT customer_id, attribute, load_seq, s_2, x AS latest_value, NULL::INT AS latest_code
FROM {long_form_sql(_LATEST_STATEMENTS, SPEC.numeric)}
UNION ALL
SELECT customer_id, attribute, load_seq, s_2, NULL, raw FROM {long_form_sql(_LATEST_STATEMENTS, SPEC.categorical)}
"""

LATEST_STATEMENT = f"SELECT * EXCLUDE (load_seq) FROM ({LATEST_VALUES})"

CUSTOMER_CODES = (
    f"SELECT customer_id, first_load_seq, cid FROM {calendar_sql('train_statements')}"
)

CALENDAR_PROFILE = f"SELECT customer_id, s_2_count, s_2_sun_count, s_2_wk_std FROM {calendar_sql('train_statements')}"

LATEST_PAYMENT_POSITION = payment_position_sql("train_statements")

NUMERIC_HISTORY_STATS = _select_measures_sql(
    "x_mean, x_min, x_max, x_std", "train_statements", SPEC.numeric
)

HISTORY_SUMS = _select_measures_sql("x_sum", "test_statements", SPEC.families)

FIRST_LAST_CHANGE = _select_measures_sql(
    "x_first, x_last, x_last_lag_sub, x_last_lag_div", "train_statements", SPEC.numeric
)

RECENT_DIFFERENCES = _select_measures_sql(
    "x_diff1, x_diff2", "train_statements", SPEC.families
)

MIDDLE_STATEMENT = _select_measures_sql("x_mid", "train_statements", SPEC.families)

EXTREMES_VS_LATEST = _select_measures_sql(
    "x_min_lag_sub, x_min_lag_div, x_max_lag_sub, x_max_lag_div",
    "train_statements",
    SPEC.money,
)

LATEST_VS_MEAN = _select_measures_sql(
    "x_minus_mean, x_div_mean", "train_statements", SPEC.numeric
)

HISTORY_RANGES = _select_measures_sql(
    "x_min_div_max, x_min_minus_max", "test_statements", SPEC.numeric
)

CATEGORY_PROFILE = f"""
SELECT customer_id, {", ".join(map(_category_stats_sql, SPEC.categorical))},
       {", ".join(f"avg({name}) AS {name}_mean" for name in SPEC.averaged_codes)}
FROM {valid("train_statements")}
GROUP BY customer_id
"""

MONTHLY_FEATURE_BACKFILL = f"""
SELECT customer_id, last_day(s_2) AS as_of, place AS s_2_count, {", ".join(map(_running_features_sql, SPEC.payment))}
FROM {valid("train_statements")}
WINDOW history AS (PARTITION BY customer_id ORDER BY place)
QUALIFY place = max(place) OVER (PARTITION BY customer_id, last_day(s_2))
"""
