"""DuckDB SQL equivalents of the queries in :mod:`riskpanel.queries.saved_models`."""

from riskpanel.queries.blending_sql import FINAL_BLEND_EXPR
from riskpanel.queries.evaluation_sql import LOG_LOSS_EXPR, rank_metrics_sql
from riskpanel.queries.features_sql import feature_values_sql
from riskpanel.queries.prediction_files_sql import ALIGN_PREDICTIONS


def _tree_traversal_sql(table: str) -> str:
    """Build the ``features`` CTE and the recursive ``walk`` CTE, which lists the nodes on each customer's decision paths."""
    return f"""
        WITH RECURSIVE features AS MATERIALIZED (
            SELECT customer_id, feature, coalesce(value, -1) AS value FROM {feature_values_sql(table)}
        ), walk AS (
            SELECT unnest((SELECT list(DISTINCT customer_id) FROM features)) AS customer_id, model_id, tree_no, node_no,
                   -1 AS parent_no
            FROM tree_nodes WHERE node_no = 0
            UNION ALL
            SELECT customer_id, model_id, tree_no,
                   CASE WHEN (node_kind = 'numeric' AND value < threshold)
                          OR (node_kind = 'category' AND list_contains(left_codes, value))
                        THEN left_no ELSE right_no END,
                   node_no
            FROM walk JOIN tree_nodes USING (model_id, tree_no, node_no) JOIN features USING (customer_id, feature)
            WHERE node_kind <> 'leaf'
        )
    """


def _predictions_sql(table: str, tree_counts: str) -> str:
    """Build a subquery of each customer's margin and probability per model, for each count in ``tree_counts``."""
    return f"""(
        {_tree_traversal_sql(table)}, stops AS (
            SELECT *, unnest({tree_counts})::INT AS trees
            FROM fold_models
            JOIN (SELECT model_id, max(tree_no) + 1 AS tree_count FROM tree_nodes GROUP BY model_id) USING (model_id)
        )
        SELECT customer_id, model_id, model_kind, trees,
               base_margin::DOUBLE + sum(leaf_value::DOUBLE) AS margin, 1 / (1 + exp(-margin)) AS prediction
        FROM walk JOIN tree_nodes USING (model_id, tree_no, node_no) JOIN stops USING (model_id)
        WHERE node_kind = 'leaf' AND tree_no < trees
        GROUP BY customer_id, model_id, model_kind, trees, base_margin
    )"""


SCORE_SAVED_MODELS = f"""
SELECT customer_id, model_kind, count(*)::INT AS models, avg(prediction) AS prediction
FROM {_predictions_sql("test_statements", "[tree_limit]")}
GROUP BY customer_id, model_kind
"""

EXPLAIN_SCORES = f"""
{_tree_traversal_sql("test_statements")}, passed AS MATERIALIZED (
    SELECT walk.*, model_kind, feature,
           max(leaf_value::DOUBLE) FILTER (node_kind = 'leaf')
               OVER (PARTITION BY customer_id, model_id, tree_no) AS reached
    FROM walk JOIN tree_nodes USING (model_id, tree_no, node_no) JOIN fold_models USING (model_id)
    WHERE tree_no < tree_limit
), worths AS (
    SELECT model_id, tree_no, node_no, feature, avg(reached) AS worth FROM passed GROUP BY ALL
), credits AS (
    SELECT customer_id, model_kind, parent.feature, child.worth - parent.worth AS credit
    FROM passed
    JOIN worths child USING (model_id, tree_no, node_no)
    JOIN (SELECT * RENAME (node_no AS parent_no) FROM worths) parent USING (model_id, tree_no, parent_no)
)
SELECT customer_id, model_kind, feature, value AS feature_value, sum(credit) / any_value(models) AS contribution
FROM credits
JOIN features USING (customer_id, feature)
JOIN (SELECT model_kind, count(*) AS models FROM fold_models GROUP BY ALL) USING (model_kind)
GROUP BY ALL
"""

SCORE_FIRST_TREES = f"""
SELECT customer_id, model_id, trees, margin, prediction FROM {_predictions_sql("test_statements", "[1, 10, 25]")}
"""

SAVED_MODEL_ROUND_METRICS = f"""
WITH scored AS MATERIALIZED (
    SELECT * FROM {_predictions_sql("train_statements", "range(5, tree_count + 1, 5)")}
    JOIN train_labels USING (customer_id)
)
SELECT model_id, trees, customers, log_loss, rank_score
FROM (SELECT model_id, trees, avg({LOG_LOSS_EXPR}) AS log_loss FROM scored GROUP BY model_id, trees)
JOIN {rank_metrics_sql("scored", "model_id, trees", "margin")} USING (model_id, trees)
"""

SPLIT_COUNT_IMPORTANCE = f"""
SELECT model_kind, feature, {", ".join(f"count(*) FILTER (fold = {fold}) AS splits_fold{fold}" for fold in range(5))},
       count(*) AS total_splits, sum(gain) AS total_gain,
       (row_number() OVER (PARTITION BY model_kind ORDER BY count(*) DESC, feature))::INT AS importance_rank
FROM tree_nodes JOIN fold_models USING (model_id)
WHERE node_kind <> 'leaf'
GROUP BY model_kind, feature
"""

SAVED_MODELS_SUBMISSION = f"""
WITH own AS (
    SELECT customer_id, max(prediction) FILTER (model_kind = 'categorical') AS model_a,
           max(prediction) FILTER (model_kind = 'numeric') AS model_c
    FROM ({SCORE_SAVED_MODELS})
    GROUP BY customer_id
)
SELECT customer_id, model_a, model_b, model_c, model_d, {FINAL_BLEND_EXPR} AS prediction
FROM (SELECT customer_id, model_b, model_d FROM ({ALIGN_PREDICTIONS})) LEFT JOIN own USING (customer_id)
"""
