"""DuckDB reference SQL for :mod:`riskpanel.queries.blending`."""

from riskpanel.queries.evaluation_sql import rank_metrics_sql
from riskpanel.queries.prediction_files_sql import ALIGN_PREDICTIONS

FINAL_BLEND_EXPR = (
    "0.65 * (0.99 * (model_a + model_b) / 2 + 0.01 * model_c) + 0.35 * model_d"
)

BLEND_PANEL = f"""(
    SELECT customer_id, labels.target,
           {", ".join(f"max(prediction) FILTER (model_name = 'model_{x}') AS model_{x}" for x in "abcd")}
    FROM holdout_scores JOIN train_labels AS labels USING (customer_id)
    WHERE isfinite(prediction)
    GROUP BY customer_id, labels.target
    HAVING model_a + model_b + model_c + model_d IS NOT NULL
)"""


def _greedy_step_sql(step: int) -> str:
    count_exprs = ", ".join(
        f"{x} + (added_model = 'model_{x}')::INT AS {x}" for x in "abcd"
    )
    blends_sql = f"""(
        SELECT *, (a * model_a + b * model_b + c * model_c + d * model_d) / {step} AS prediction
        FROM (SELECT *, unnest((SELECT list(bag) FROM bags{step} AS bag), recursive := true) FROM panel)
    )"""
    return f"""
        bags{step} AS (
            SELECT added_model, {count_exprs}
            FROM (SELECT a, b, c, d, unnest(['model_a', 'model_b', 'model_c', 'model_d']) AS added_model
                  FROM step{step - 1})
        ),
        step{step} AS MATERIALIZED (
            SELECT {step} AS step_no, added_model, rank_score, a, b, c, d
            FROM {rank_metrics_sql(blends_sql, "added_model, a, b, c, d")}
            QUALIFY rank_score >= max(rank_score) OVER () - 1e-12
            ORDER BY added_model LIMIT 1
        )
    """


BLEND_TWO_MODELS = f"SELECT customer_id, (model_a + model_b) / 2 AS prediction FROM ({ALIGN_PREDICTIONS})"

BLEND_SUBMISSION = (
    f"SELECT customer_id, {FINAL_BLEND_EXPR} AS prediction FROM ({ALIGN_PREDICTIONS})"
)

RANK_NORMALIZED_SUBMISSION = f"""
SELECT customer_id, blended,
       CASE WHEN blended IS NOT NULL
            THEN (rank() OVER (ORDER BY blended NULLS LAST) + (count(*) OVER (PARTITION BY blended) - 1) / 2)
                 / count(*) OVER () END AS prediction
FROM (SELECT customer_id, prediction AS blended FROM ({BLEND_SUBMISSION}))
"""

BLEND_STAGE_SCORES = f"""
WITH blends AS (
    UNPIVOT (SELECT *, (model_a + model_b) / 2 AS pair, 0.99 * pair + 0.01 * model_c AS trio,
                    0.65 * trio + 0.35 * model_d AS final FROM {BLEND_PANEL})
    ON model_a, model_b, model_c, model_d, pair, trio, final INTO NAME candidate VALUE prediction
)
SELECT candidate, coalesce(customers, 0) AS customers, capture_rate, gini, rank_score
FROM (SELECT unnest(['model_a', 'model_b', 'model_c', 'model_d', 'pair', 'trio', 'final']) AS candidate)
LEFT JOIN {rank_metrics_sql("blends", "candidate")} USING (candidate)
"""

BLEND_WEIGHT_SEARCH = f"""
WITH grid AS (SELECT c_percent, unnest(range(0, 51, 5))::INT AS d_percent FROM unnest([0, 1, 10, 25]) AS c(c_percent)),
blends AS (
    SELECT *, c_percent / 100 AS c, d_percent / 100 AS d,
           (1 - d) * ((1 - c) * (model_a + model_b) / 2 + c * model_c) + d * model_d AS prediction
    FROM (SELECT *, unnest((SELECT list(grid) FROM grid), recursive := true) FROM {BLEND_PANEL})
), scores AS (
    SELECT c_percent, d_percent, rank_score, coalesce(rank_score >= max(rank_score) OVER () - 1e-12, false) AS best
    FROM grid LEFT JOIN {rank_metrics_sql("blends", "c_percent, d_percent")} USING (c_percent, d_percent)
)
SELECT c_percent, d_percent, rank_score,
       best AND row_number() OVER (PARTITION BY best ORDER BY c_percent, d_percent) = 1 AS chosen
FROM scores
"""

GREEDY_BLEND_SELECTION = f"""
WITH panel AS MATERIALIZED {BLEND_PANEL},
step0 AS (SELECT 0 AS a, 0 AS b, 0 AS c, 0 AS d),
{", ".join(_greedy_step_sql(step) for step in range(1, 11))}
SELECT step_no, added_model, rank_score, {", ".join(f"{x} / step_no AS weight_{x}" for x in "abcd")}
FROM ({" UNION ALL ".join(f"FROM step{step}" for step in range(1, 11))})
"""
