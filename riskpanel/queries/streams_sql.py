"""DuckDB SQL equivalents of the queries in :mod:`riskpanel.queries.streams`, run as one batch over the whole table."""

from riskpanel.queries.blending_sql import FINAL_BLEND_EXPR
from riskpanel.queries.curves_sql import LOGGED_SCORES, SELECT_CHECKPOINTS
from riskpanel.queries.evaluation_sql import LOG_LOSS_EXPR
from riskpanel.queries.features_sql import raw_feature_table_sql
from riskpanel.queries.histories_sql import LATEST_VALUES, calendar_sql, measures_sql
from riskpanel.queries.inputs_sql import (
    after_pay_sql,
    denoised,
    payment_gaps_sql,
    valid,
)
from riskpanel.queries.prediction_files_sql import ALIGN_PREDICTIONS
from riskpanel.queries.saved_models_sql import SCORE_SAVED_MODELS
from riskpanel.spec import CARD_STATEMENTS as SPEC

STREAM_FEATURE_TABLE = raw_feature_table_sql()

STREAM_STATEMENT_INTAKE = f"""
SELECT load_seq, customer_id, s_2, {payment_gaps_sql(denoised)}, {after_pay_sql(denoised)} FROM {valid("test_statements")}
"""

STREAM_LATEST_STATEMENT = LATEST_VALUES

STREAM_HISTORY_STATS = f"""
SELECT customer_id, attribute, x_count AS value_count, x_mean AS mean_value, x_min AS min_value, x_max AS max_value,
       x_std AS std_value
FROM {measures_sql("train_statements", SPEC.numeric)}
"""

STREAM_RECENT_DIFFERENCES = f"""
SELECT customer_id, attribute, latest AS latest_value, x_diff1 AS diff1, x_diff2 AS diff2
FROM {measures_sql("test_statements", SPEC.families)}
"""

STREAM_SCORE_CUSTOMERS = f"""
SELECT customer_id, s_2, s_2_count, prediction
FROM ({SCORE_SAVED_MODELS}) JOIN {calendar_sql("test_statements")} USING (customer_id)
WHERE model_kind = 'numeric'
"""

STREAM_BLEND = f"""
SELECT customer_id, models_present, {FINAL_BLEND_EXPR} AS prediction
FROM ({ALIGN_PREDICTIONS})
WHERE customer_id IN (
    SELECT customer_id FROM test_scores WHERE model_name IN ('model_a', 'model_b', 'model_c', 'model_d')
)
"""

STREAM_CHECKPOINTS = f"""
SELECT *
FROM (SELECT run_id, fold, count(*) AS rounds_logged, max(boost_round) AS last_round FROM {LOGGED_SCORES} GROUP BY ALL)
LEFT JOIN (
    SELECT run_id, fold, max(boost_round) AS checkpoint_round, max(score) AS checkpoint_score
    FROM ({SELECT_CHECKPOINTS}) GROUP BY ALL
) USING (run_id, fold)
"""

STREAM_LOG_LOSS = f"""
SELECT model_name, count(*) AS customers, count(*) FILTER (target = 1) AS positives, avg({LOG_LOSS_EXPR}) AS log_loss
FROM (SELECT * EXCLUDE (target) FROM holdout_scores WHERE isfinite(prediction)) JOIN train_labels USING (customer_id)
GROUP BY model_name
"""
