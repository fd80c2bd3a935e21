"""DuckDB SQL equivalents of the queries in :mod:`riskpanel.queries.statements`."""

from riskpanel.queries.inputs_sql import (
    RAW_ROWS,
    STATEMENT_DATE_EXPR,
    after_pay_sql,
    denoised,
    unpivot_attributes_sql,
    finite,
    halved,
    long_form_sql,
    payment_gaps_sql,
    attribute_sum_sql,
    valid,
)
from riskpanel.spec import CARD_STATEMENTS as SPEC

LOAD_STATEMENTS = f"""
SELECT dataset, load_seq, customer_id, {STATEMENT_DATE_EXPR} AS statement_date,
       CASE WHEN customer_id IS NULL THEN 'no_customer'
            WHEN statement_date IS NULL THEN 'bad_date' ELSE 'valid' END AS status,
       {" + ".join(f"({finite(name)} IS NULL)::INT" for name in SPEC.numeric)} AS missing_numerics,
       {" + ".join(f"({name} IS NULL)::INT" for name in SPEC.categorical)} AS missing_categories
FROM (SELECT 'train' AS dataset, * FROM train_statements UNION ALL SELECT 'test', * FROM test_statements)
"""

DENOISE_STATEMENTS = f"""
SELECT load_seq, attribute, customer_id, x::FLOAT AS rounded_value
FROM {long_form_sql("train_statements", SPEC.numeric, denoised)}
"""

DENOISE_HALF_PRECISION = f"""
SELECT load_seq, attribute, x::FLOAT AS rounded_value, coalesce(isfinite(raw), false) AND x IS NULL AS overflowed
FROM {long_form_sql("test_statements", SPEC.numeric, halved)}
"""

FAMILY_TOTALS = f"""
SELECT load_seq, customer_id, {attribute_sum_sql(SPEC.payment)} AS payment_total, {attribute_sum_sql(SPEC.spend)} AS spend_total,
       {attribute_sum_sql(SPEC.balance)} AS balance_total, {payment_gaps_sql()}
FROM train_statements
"""

AFTER_PAY_DIFFERENCES = (
    f"SELECT load_seq, customer_id, {after_pay_sql()} FROM test_statements"
)

STATEMENT_CALENDAR = f"""
SELECT load_seq, customer_id, s_2, (isodow(s_2) - 1)::INT AS day_of_week, week(s_2)::INT AS iso_week,
       isodow(s_2) = 7 AS is_sunday
FROM {valid("train_statements")}
"""

ESTABLISHED_HISTORIES = f"""
SELECT load_seq, customer_id, s_2, n AS s_2_count, place AS history_position
FROM {valid("train_statements")}
WHERE n > 2
"""

STATEMENT_ROW_NUMBERS = """
SELECT load_seq, customer_id, row_number() OVER (ORDER BY load_seq) - 1 AS row_id FROM train_statements
"""

IMPORT_STATEMENTS = f"""
SELECT load_seq, attribute, customer_id, s_2,
       CASE WHEN attribute NOT IN {SPEC.categorical} THEN {finite("raw")}::FLOAT END AS numeric_value,
       CASE WHEN attribute IN {SPEC.categorical} THEN raw::INT END AS code
FROM {unpivot_attributes_sql(RAW_ROWS, "load_seq, customer_id, s_2", SPEC.redundant)}
"""
