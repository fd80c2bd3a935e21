"""DuckDB reference SQL for :mod:`riskpanel.queries.diagnostics`."""

from riskpanel.queries.blending_sql import BLEND_PANEL
from riskpanel.queries.evaluation_sql import VALID_SCORES, ranking_sql
from riskpanel.queries.inputs_sql import (
    RAW_ROWS,
    denoised,
    unpivot_attributes_sql,
    finite,
    long_form_sql,
    valid,
)
from riskpanel.spec import CARD_STATEMENTS as SPEC

REDUNDANT_ATTRIBUTES = f"""
WITH cells AS MATERIALIZED (
    SELECT load_seq, attribute, {finite("raw")} AS x
    FROM {unpivot_attributes_sql(valid(RAW_ROWS), "load_seq, customer_id, s_2, place, n", SPEC.categorical)}
)
SELECT a.attribute AS attribute_a, b.attribute AS attribute_b, count(a.x + b.x) AS both_present,
       count(*) FILTER ((a.x IS NULL) <> (b.x IS NULL)) AS one_present, count(*) FILTER (a.x = b.x) AS equal_values,
       CASE WHEN min(a.x + 0 * b.x) < max(a.x + 0 * b.x) AND min(b.x + 0 * a.x) < max(b.x + 0 * a.x)
            THEN corr(a.x, b.x) END AS correlation
FROM cells a JOIN cells b ON a.load_seq = b.load_seq AND a.attribute < b.attribute
GROUP BY a.attribute, b.attribute
"""

ATTRIBUTE_DRIFT = f"""
WITH cells AS (
    SELECT true AS in_train, attribute, x FROM {long_form_sql(valid("train_statements"), SPEC.numeric, denoised)}
    UNION ALL
    SELECT false, attribute, x FROM {long_form_sql(valid("test_statements"), SPEC.numeric, denoised)}
), placed AS (
    SELECT *, count(x) FILTER (in_train) OVER (PARTITION BY attribute ORDER BY x)
              - count(x) FILTER (in_train) OVER (PARTITION BY attribute, x) AS below,
           count(x) FILTER (in_train) OVER (PARTITION BY attribute) AS known,
           1 / count(*) OVER (PARTITION BY attribute, in_train) AS share
    FROM cells
), bins AS (
    SELECT attribute, CASE WHEN x IS NOT NULL THEN least(below * 10 // greatest(known, 1), 9) END AS bin,
           fsum(share * in_train::INT) AS train, fsum(share * (NOT in_train)::INT) AS test
    FROM placed GROUP BY ALL
)
SELECT attribute, sum(train * (bin IS NULL)::INT) AS train_missing, sum(test * (bin IS NULL)::INT) AS test_missing,
       sum((q - p) * ln(q / p)) AS stability_index
FROM (SELECT *, greatest(train, 1e-6) AS p, greatest(test, 1e-6) AS q FROM bins)
GROUP BY attribute
"""

SCORE_CALIBRATION = f"""
SELECT model_name, ((score_rank - 1) * 10 // (positives + negatives) + 1)::INT AS risk_band, count(*) AS customers,
       min(prediction) AS min_prediction, avg(prediction) AS mean_prediction, avg(target) AS default_rate,
       sum(target) / sum(weight) AS population_default_rate
FROM {ranking_sql(VALID_SCORES, "model_name")}
GROUP BY ALL
"""

MODEL_AGREEMENT = f"""
WITH ranks AS (
    SELECT customer_id, model,
           rank() OVER (PARTITION BY model ORDER BY x) + (count(*) OVER (PARTITION BY model, x) - 1) / 2 AS place
    FROM (UNPIVOT {BLEND_PANEL} ON model_a, model_b, model_c, model_d INTO NAME model VALUE x)
)
SELECT one.model AS first_model, other.model AS second_model, corr(one.place, other.place) AS rank_correlation
FROM ranks AS one JOIN ranks AS other ON one.customer_id = other.customer_id AND one.model < other.model
GROUP BY ALL
"""
