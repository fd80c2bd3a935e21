"""DuckDB reference SQL for the queries in :mod:`riskpanel.queries.customers` that do not use random sampling."""

from riskpanel.queries.histories_sql import calendar_sql
from riskpanel.queries.inputs_sql import long_form_sql, valid
from riskpanel.spec import CARD_STATEMENTS as SPEC

ATTACH_LABELS = f"""
SELECT customer_id, s_2, s_2_count, target::TINYINT AS target
FROM {calendar_sql("train_statements")} LEFT JOIN train_labels USING (customer_id)
"""

INPUT_COVERAGE_CHECK = f"""
SELECT train.s_2_count IS NOT NULL AS in_train, target IS NOT NULL AS in_labels,
       test.s_2_count IS NOT NULL AS in_test, line_id IS NOT NULL AS in_template,
       count(*) AS customers, sum(coalesce(train.s_2_count, 0) + coalesce(test.s_2_count, 0))::BIGINT AS statements
FROM {calendar_sql("train_statements")} AS train
FULL JOIN train_labels USING (customer_id)
FULL JOIN {calendar_sql("test_statements")} AS test USING (customer_id)
FULL JOIN submission_template USING (customer_id)
GROUP BY ALL
"""

CATEGORY_LEVELS = f"""
WITH latest AS (
    SELECT true AS in_train, * FROM {valid("train_statements")} WHERE place = n
    UNION ALL
    SELECT false, * FROM {valid("test_statements")} WHERE place = n
)
SELECT attribute, coalesce(raw, -1) AS code, count(*) FILTER (in_train) AS train_customers,
       count(*) FILTER (NOT in_train) AS test_customers, NOT bool_or(in_train) AS unseen
FROM {long_form_sql("latest", SPEC.categorical)}
GROUP BY ALL
"""
