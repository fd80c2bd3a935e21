"""DuckDB reference SQL for :mod:`riskpanel.queries.curves`."""

LOGGED_SCORES = """(
    SELECT DISTINCT run_id, fold, boost_round, metric_value AS score
    FROM training_log
    WHERE data_split = 'valid' AND metric_name = 'rank_score' AND isfinite(metric_value)
)"""

BEST_ROUNDS = f"""
WITH progress AS (
    SELECT now.run_id, now.fold, now.boost_round, max(past.score) AS best_score,
           first(past.boost_round ORDER BY past.score DESC, past.boost_round) AS best_round
    FROM {LOGGED_SCORES} AS now JOIN {LOGGED_SCORES} AS past
      ON past.run_id = now.run_id AND past.fold = now.fold AND past.boost_round <= now.boost_round
    GROUP BY ALL
)
SELECT run_id, fold, patience, best_round, best_score,
       CASE WHEN boost_round - best_round >= patience THEN boost_round END AS stop_round
FROM (SELECT *, unnest([100, 600]) AS patience FROM progress)
QUALIFY row_number() OVER (PARTITION BY run_id, fold, patience ORDER BY stop_round NULLS LAST, boost_round DESC) = 1
"""

SELECT_CHECKPOINTS = f"""
WITH candidates AS (SELECT * FROM {LOGGED_SCORES} WHERE boost_round % 50 = 0)
SELECT *, (row_number() OVER (PARTITION BY run_id, fold ORDER BY boost_round))::INT AS checkpoint_no
FROM candidates AS now
WHERE score > 0.7931::DOUBLE AND NOT EXISTS (
    SELECT 1 FROM candidates AS past
    WHERE past.run_id = now.run_id AND past.fold = now.fold
      AND past.boost_round < now.boost_round AND past.score >= now.score
)
"""

RUN_LEADERBOARD = f"""
SELECT *, CASE WHEN folds = 5
               THEN row_number() OVER (PARTITION BY folds ORDER BY round(mean_score, 9) DESC, run_id) END AS place
FROM (
    SELECT run_id, count(*)::INT AS folds, avg(best_score) AS mean_score, avg(best_round) AS mean_best_round
    FROM ({BEST_ROUNDS})
    WHERE patience = 600
    GROUP BY run_id
)
"""
