"""DuckDB SQL equivalents of the queries in :mod:`riskpanel.queries.prediction_files`."""

from riskpanel.queries.inputs_sql import finite

_FINITE_PREDICTION = finite("prediction")

LOAD_PREDICTION_FILES = r"""
WITH body AS (
    SELECT file_name, regexp_replace(line_text, '\r$', '') AS line
    FROM score_file_lines
    QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name)
), split AS (
    SELECT file_name,
           [CASE WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM body
    WHERE line <> ''
)
SELECT file_name,
       coalesce(len(fields) = 2 AND fields[1] <> '' AND isfinite(TRY_CAST(fields[2] AS DOUBLE))
                AND regexp_full_match(fields[2], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
                false) AS accepted,
       CASE WHEN accepted THEN fields[1] END AS customer_id,
       CASE WHEN accepted THEN TRY_CAST(fields[2] AS DOUBLE) END AS prediction
FROM split
"""

EXPORT_HOLDOUT_FILES = f"""
SELECT model_name, count(*) AS line_count, count(*) FILTER (target = 1) AS positives,
       count(*) - count({_FINITE_PREDICTION}) AS empty_predictions, sum({_FINITE_PREDICTION}) AS prediction_sum,
       min(customer_id) AS first_customer_id, max(customer_id) AS last_customer_id
FROM holdout_scores
WHERE target IN (0, 1)
GROUP BY model_name
"""

UPSERT_MODEL_SCORES = f"""
SELECT model_name, customer_id, line_id, {_FINITE_PREDICTION} AS prediction, count(*) OVER pair AS line_count
FROM test_scores
WHERE customer_id IS NOT NULL
WINDOW pair AS (PARTITION BY model_name, customer_id)
QUALIFY line_id = max(line_id) OVER pair
"""

PREDICTION_FILE_CHECK = f"""
WITH lines AS (
    SELECT *, customer_id IN (SELECT customer_id FROM submission_template) AS listed,
           count(*) OVER (PARTITION BY model_name, customer_id) AS copies,
           (SELECT count(*) FROM submission_template) AS expected
    FROM test_scores
)
SELECT model_name, count(*) AS line_count, count(*) - count(customer_id) AS null_ids,
       count(*) - count({_FINITE_PREDICTION}) AS bad_scores,
       count(*) FILTER ({_FINITE_PREDICTION} < 0 OR {_FINITE_PREDICTION} > 1) AS out_of_range,
       count(DISTINCT customer_id) FILTER (copies > 1) AS repeated_customers,
       count(DISTINCT customer_id) FILTER (NOT listed) AS unlisted_customers,
       max(expected) - count(DISTINCT customer_id) FILTER (listed) AS absent_customers,
       null_ids + bad_scores + repeated_customers + unlisted_customers + absent_customers = 0 AS passed
FROM lines
GROUP BY model_name
"""

ALIGN_PREDICTIONS = f"""
SELECT customer_id,
       {", ".join(f"max(s.prediction) FILTER (model_name = 'model_{x}') AS model_{x}" for x in "abcd")},
       (count(s.prediction) FILTER (model_name IN ('model_a', 'model_b', 'model_c', 'model_d')))::INT AS models_present
FROM submission_template LEFT JOIN ({UPSERT_MODEL_SCORES}) AS s USING (customer_id)
GROUP BY customer_id
"""

ALIGN_BY_POSITION = f"""
WITH template AS (SELECT customer_id, row_number() OVER (ORDER BY line_id) AS line_position FROM submission_template),
expected AS (SELECT *, unnest((SELECT list(DISTINCT model_name) FROM test_scores)) AS model_name FROM template),
lines AS (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY line_id) AS line_position FROM test_scores)
SELECT model_name, line_position, expected.customer_id, lines.customer_id AS file_customer_id,
       {_FINITE_PREDICTION} AS prediction, coalesce(expected.customer_id = lines.customer_id, false) AS same_customer
FROM expected LEFT JOIN lines USING (model_name, line_position)
"""
