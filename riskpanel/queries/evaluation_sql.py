"""DuckDB reference SQL for :mod:`riskpanel.queries.evaluation`."""

from riskpanel.queries.histories_sql import calendar_sql

VALID_SCORES = (
    "(SELECT * FROM holdout_scores WHERE target IN (0, 1) AND isfinite(prediction))"
)
LOG_LOSS_EXPR = "-ln(least(greatest(CASE WHEN target = 1 THEN prediction ELSE 1 - prediction END, 1e-15), 1))"


def ranking_sql(relation: str, group_by: str, score_col: str = "prediction") -> str:
    """The rows with their rank, weight, running totals and their group's totals."""
    return f"""(
        SELECT *, row_number() OVER down AS score_rank,
               (sum(weight) OVER down)::BIGINT AS running_weight, (sum(target) OVER down)::BIGINT AS running_positives,
               (sum(weight) OVER whole)::BIGINT AS total_weight, (sum(target) OVER whole)::BIGINT AS positives,
               (sum(1 - target) OVER whole)::BIGINT AS negatives
        FROM (SELECT *, CASE WHEN target = 0 THEN 20 ELSE 1 END AS weight FROM {relation})
        WINDOW whole AS (PARTITION BY {group_by}), down AS (PARTITION BY {group_by} ORDER BY {score_col} DESC, customer_id)
    )"""


def rank_metrics_sql(
    relation: str, group_by: str, score_col: str = "prediction"
) -> str:
    """Build a subquery that computes each group's rank metrics by summing directly over the ranked rows."""
    return f"""(
        SELECT *, raw_gini / ideal_gini AS gini, (gini + capture_rate) / 2 AS rank_score
        FROM (
            SELECT {group_by}, positives, negatives, total_weight, count(*) AS customers,
                   count(*) FILTER (running_weight <= total_weight // 25) AS rows_inside,
                   count(*) FILTER (running_weight <= total_weight // 25 AND target = 1) AS captured,
                   CASE WHEN positives > 0 AND negatives > 0 THEN 1::DOUBLE END AS defined,
                   defined * captured / positives AS capture_rate,
                   defined * fsum(weight * (running_positives / positives - running_weight / total_weight)) AS raw_gini,
                   defined * 10 * negatives * (total_weight - 19) / total_weight AS ideal_gini
            FROM {ranking_sql(relation, group_by, score_col)}
            GROUP BY {group_by}, positives, negatives, total_weight
        )
    )"""


RANK_BY_SCORE = f"""
SELECT model_name, customer_id, target, prediction, score_rank,
       row_number() OVER (PARTITION BY model_name ORDER BY target DESC, customer_id) AS ideal_rank
FROM {ranking_sql(VALID_SCORES, "model_name")}
"""

GAINS_CURVE = f"""
SELECT model_name, customer_id, weight, running_weight, running_positives,
       running_weight / total_weight AS weight_share, running_positives / nullif(positives, 0) AS positive_share
FROM {ranking_sql(VALID_SCORES, "model_name")}
"""

TOP_RISK_CUSTOMERS = f"""
SELECT model_name, customer_id, target, prediction, score_rank, running_weight
FROM {ranking_sql(VALID_SCORES, "model_name")}
WHERE running_weight <= total_weight // 25
"""

CAPTURE_RATE = f"""
SELECT model_name, total_weight, total_weight // 25 AS cut_weight, rows_inside, captured, positives,
       captured / nullif(positives, 0) AS capture_rate
FROM {rank_metrics_sql(VALID_SCORES, "model_name")}
"""

WEIGHTED_GINI = f"""
SELECT model_name, positives, negatives, raw_gini, ideal_gini, gini FROM {rank_metrics_sql(VALID_SCORES, "model_name")}
"""

RANK_SCORE = f"""
SELECT model_name, fold, positives, negatives, capture_rate, gini, rank_score
FROM {rank_metrics_sql(VALID_SCORES, "model_name, fold")}
"""

LOG_LOSS_BY_FOLD = f"""
SELECT model_name, fold, count(*) AS customers, avg({LOG_LOSS_EXPR}) AS log_loss FROM {VALID_SCORES} GROUP BY model_name, fold
"""

CV_SUMMARY = f"""
SELECT model_name, count(folds.rank_score)::INT AS folds, avg(folds.rank_score) AS mean_fold_score,
       min(folds.rank_score) AS min_fold_score, max(folds.rank_score) AS max_fold_score,
       max(pooled.rank_score) AS pooled_score
FROM ({RANK_SCORE}) AS folds JOIN {rank_metrics_sql(VALID_SCORES, "model_name")} AS pooled USING (model_name)
GROUP BY model_name
"""

RANK_SCORE_BY_HISTORY_LENGTH = f"""
WITH banded AS (
    SELECT *, CASE WHEN coalesce(s_2_count, 0) <= 2 THEN 'short'
                   WHEN s_2_count <= 12 THEN 'partial' ELSE 'full' END AS history_band
    FROM {VALID_SCORES} LEFT JOIN {calendar_sql("train_statements")} USING (customer_id)
)
SELECT model_name, history_band, customers, capture_rate, gini, rank_score
FROM {rank_metrics_sql("banded", "model_name, history_band")}
"""
