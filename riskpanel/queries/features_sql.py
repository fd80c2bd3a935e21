"""DuckDB reference SQL for :mod:`riskpanel.queries.features`."""

from __future__ import annotations

from collections.abc import Sequence

from riskpanel.queries.histories_sql import (
    calendar_sql,
    measures_sql,
    long_form_measures_sql,
    payment_position_sql,
)
from riskpanel.queries.inputs_sql import (
    RAW_ROWS,
    CleanFn,
    denoised,
    unpivot_attributes_sql,
    halved,
    valid,
)
from riskpanel.spec import CARD_STATEMENTS as SPEC

# Maps each measure to the attributes it is computed for.
_ATTRIBUTES_BY_MEASURE = {
    "mean": SPEC.numeric + SPEC.averaged_codes,
    **dict.fromkeys(["min", "max"], SPEC.numeric),
    **dict.fromkeys(["std", "first"], SPEC.attributes),
    **dict.fromkeys(["diff1", "diff2", "mid"], SPEC.families),
    **dict.fromkeys(
        ["min_lag_sub", "min_lag_div", "max_lag_sub", "max_lag_div"], SPEC.money
    ),
    **dict.fromkeys(
        ["minus_mean", "div_mean", "min_div_max", "min_minus_max"], SPEC.numeric
    ),
    **dict.fromkeys(["count", "nunique"], SPEC.categorical),
}
_AFTER_PAY_FEATURES = [
    f"{amount}_minus_{payment}"
    for amount in SPEC.after_pay_amounts
    for payment in SPEC.after_pay_payments
]
_CUSTOMER_FEATURES = [
    "s_2_count",
    "s_2_sun_count",
    "s_2_wk_std",
    "p_minus_s",
    "p_minus_b",
    *_AFTER_PAY_FEATURES,
    "p2b9",
]


def _attribute_filter_sql(attributes: Sequence[str]) -> str:
    return f"attribute IN {tuple(attributes)}"


def _customer_features_sql(table: str, clean_fn: CleanFn = denoised) -> str:
    return f"(SELECT * FROM {calendar_sql(table)} JOIN ({payment_position_sql(table, clean_fn)}) USING (customer_id))"


def _attribute_features_sql(table: str, clean_fn: CleanFn = denoised) -> str:
    return f"(FROM {measures_sql(table, SPEC.numeric, clean_fn)} UNION ALL FROM {measures_sql(table, SPEC.categorical)})"


def feature_values_sql(table: str) -> str:
    """Build a subquery with one row per customer and ``feature``, with its ``value`` and an integer flag, ``whole``."""
    measure_exprs = ", ".join(
        f"CASE WHEN {_attribute_filter_sql(attributes)} THEN ('_{measure}', x_{measure}::DOUBLE) END"
        for measure, attributes in _ATTRIBUTES_BY_MEASURE.items()
    )
    return f"""(
        SELECT customer_id, attribute || cell[1] AS feature, cell[2] AS value,
               {_attribute_filter_sql(SPEC.categorical)} AND cell[1] NOT IN ('_mean', '_std') AS whole
        FROM (SELECT customer_id, attribute, unnest([('', latest), {measure_exprs}]) AS cell FROM {_attribute_features_sql(table)})
        WHERE cell IS NOT NULL
        UNION ALL
        SELECT *, feature LIKE '%count'
        FROM (
            SELECT customer_id, unnest({_CUSTOMER_FEATURES}) AS feature, unnest([{", ".join(_CUSTOMER_FEATURES)}])
            FROM {_customer_features_sql(table)}
        )
    )"""


def _feature_columns_sql() -> str:
    """Build the long-form feature select list. Attributes not in the spec are treated as ``other_numeric``."""
    is_extra_attribute = f"NOT {_attribute_filter_sql(SPEC.attributes)}"
    measure_exprs = (
        f"CASE WHEN {_attribute_filter_sql(attributes)} OR {is_extra_attribute} AND {SPEC.other_numeric[0] in attributes} THEN x_{measure} END AS x_{measure}"
        for measure, attributes in _ATTRIBUTES_BY_MEASURE.items()
    )
    return f"""
        {", ".join(_CUSTOMER_FEATURES)},
        CASE WHEN NOT {_attribute_filter_sql(SPEC.categorical)} THEN latest END AS latest_value,
        CASE WHEN {_attribute_filter_sql(SPEC.categorical)} THEN latest::INT END AS latest_code,
        {", ".join(measure_exprs)}
    """


def _feature_table_sql(dataset: str, clean_fn: CleanFn = denoised) -> str:
    table = f"{dataset}_statements"
    return f"""
        SELECT '{dataset}' AS dataset, customer_id, attribute, s_2, cid,
               {"target" if dataset == "train" else "NULL"}::TINYINT AS target, {_feature_columns_sql()}
        FROM {_attribute_features_sql(table, clean_fn)}
        JOIN {_customer_features_sql(table, clean_fn)} USING (customer_id)
        LEFT JOIN train_labels USING (customer_id)
    """


def raw_feature_table_sql() -> str:
    """Build the feature query over all attributes of the raw statements, with one row per customer and attribute."""
    unpivoted = unpivot_attributes_sql(
        valid(RAW_ROWS), "load_seq, customer_id, s_2, place, n", SPEC.redundant
    )
    cleaned = f"(SELECT *, CASE WHEN {_attribute_filter_sql(SPEC.categorical)} THEN raw ELSE {denoised('raw')} END AS x FROM {unpivoted})"
    return f"""
        SELECT customer_id, attribute, s_2, {_feature_columns_sql()}
        FROM {long_form_measures_sql(cleaned)} JOIN {_customer_features_sql(RAW_ROWS)} USING (customer_id)
    """


def _matrix_report_sql(dataset: str) -> str:
    return f"""
        SELECT '{dataset}' AS dataset, feature, CASE WHEN whole THEN 'int' ELSE 'float' END AS stored_type,
               count(*) AS customers, count(*) - count(value) AS imputed,
               min(narrowed) AS min_value, max(narrowed) AS max_value
        FROM (
            SELECT *, coalesce(CASE WHEN whole THEN value ELSE value::FLOAT::DOUBLE END, -1) AS narrowed
            FROM {feature_values_sql(f"{dataset}_statements")}
        )
        GROUP BY feature, whole
    """


BUILD_FEATURE_TABLES = (
    f"{_feature_table_sql('train')} UNION ALL {_feature_table_sql('test')}"
)

HALF_PRECISION_FEATURE_TABLES = f"{_feature_table_sql('train', halved)} UNION ALL {_feature_table_sql('test', halved)}"

PREPARE_MODEL_MATRIX = (
    f"{_matrix_report_sql('train')} UNION ALL {_matrix_report_sql('test')}"
)

REFRESH_FEATURE_TABLE = f"""
WITH loads AS (
    SELECT customer_id, loaded_at <= (SELECT max(loaded_at) FROM train_statements) - INTERVAL 30 DAY AS in_base
    FROM {valid("train_statements")}
), actions AS (
    SELECT customer_id,
           CASE WHEN bool_and(in_base) THEN 'kept' WHEN bool_or(in_base) THEN 'updated' ELSE 'inserted' END AS action
    FROM loads GROUP BY customer_id
)
SELECT customer_id, action, s_2, s_2_count, s_2_sun_count, s_2_wk_std, p_minus_s, p2b9,
       codes.x_nunique AS b_38_nunique, codes.x_first::INT AS b_38_first, payments.latest AS p_2,
       {", ".join(f"payments.x_{measure} AS p_2_{measure}" for measure, attributes in _ATTRIBUTES_BY_MEASURE.items() if "p_2" in attributes)}
FROM actions
JOIN {_customer_features_sql("train_statements")} USING (customer_id)
JOIN {measures_sql("train_statements", ["b_38"])} AS codes USING (customer_id)
JOIN {measures_sql("train_statements", ["p_2"], denoised)} AS payments USING (customer_id)
"""
