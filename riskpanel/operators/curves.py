"""Learning curve analysis: early stopping, checkpoint selection and run ranking.

A curve table has the ``by`` columns, ``boost_round`` and a ``score`` where higher is better. Rounds are unique within a
curve, so its length is bounded by the maximum number of boosting rounds and it fits in one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    row_number,
    when,
)

from riskpanel.functions.numbers import is_finite
from riskpanel.operators.folds import NUM_FOLDS, VALIDATION
from riskpanel.operators.ordering import with_row_number
from riskpanel.spec import BOOST_ROUND, FOLD, SPLIT

RUN_ID = "run_id"
SCORE = "score"
EARLY_STOPPING_PATIENCE = 600
CHECKPOINT_INTERVAL = 50
CHECKPOINT_MIN_SCORE = 0.7931


def get_validation_curves(
    training_log: DataFrame, metric_name: str = "rank_score"
) -> DataFrame:
    """Extract the finite, deduplicated validation values of one metric from a training log, per run and fold."""
    entries = training_log.filter(
        (col(SPLIT) == VALIDATION) & (col("metric_name") == metric_name)
    )
    finite_entries = entries.filter(is_finite("metric_value"))
    return finite_entries.select(
        RUN_ID, FOLD, BOOST_ROUND, col("metric_value").alias(SCORE)
    ).distinct()


def find_best_rounds(
    curves: DataFrame,
    by: Sequence[str],
    patiences: Sequence[int] = (EARLY_STOPPING_PATIENCE,),
) -> DataFrame:
    """Simulate early stopping per curve and ``patience``, returning ``best_round``, ``best_score`` and ``stop_round``.

    Training stops at the first round that does not improve the best score and is at least ``patience`` rounds after the
    last improvement. ``stop_round`` is null if early stopping never triggers.
    """
    running_window = (
        Window.partitionBy(*by)
        .orderBy(BOOST_ROUND)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_best = _with_improvement_flag(curves, by).select(
        *by,
        BOOST_ROUND,
        "is_record",
        F.max(when(col("is_record"), col(BOOST_ROUND)))
        .over(running_window)
        .alias("best_round"),
        F.max(SCORE).over(running_window).alias("best_score"),
    )
    rounds_since_best = col(BOOST_ROUND).cast("bigint") - col("best_round")
    stop_round = when(
        ~col("is_record") & (rounds_since_best >= col("patience")), col(BOOST_ROUND)
    )
    best_at_stop = [
        coalesce(min_by(name, stop_round), F.max(name)).alias(name)
        for name in ("best_round", "best_score")
    ]
    with_patience = running_best.withColumn("patience", explode(lit(list(patiences))))
    return with_patience.groupBy(*by, "patience").agg(
        *best_at_stop, F.min(stop_round).alias("stop_round")
    )


def is_checkpoint_candidate(
    interval: int = CHECKPOINT_INTERVAL, min_score: float = CHECKPOINT_MIN_SCORE
) -> Column:
    """Return whether a round is a multiple of ``interval`` and scores above ``min_score``."""
    return (col(BOOST_ROUND) % interval == 0) & (col(SCORE) > min_score)


def select_checkpoints(
    curves: DataFrame,
    by: Sequence[str],
    interval: int = CHECKPOINT_INTERVAL,
    min_score: float = CHECKPOINT_MIN_SCORE,
) -> DataFrame:
    """Return the candidate rounds that outscore their curve's earlier candidates, with a 1-based ``checkpoint_no``."""
    improvements = _with_improvement_flag(
        curves.filter(is_checkpoint_candidate(interval, min_score)), by
    ).filter("is_record")
    checkpoint_no = row_number().over(Window.partitionBy(*by).orderBy(BOOST_ROUND))
    return improvements.select(
        *by, BOOST_ROUND, SCORE, checkpoint_no.alias("checkpoint_no")
    )


def build_leaderboard(
    curves: DataFrame,
    num_folds: int = NUM_FOLDS,
    patience: int = EARLY_STOPPING_PATIENCE,
) -> DataFrame:
    """Average each run's early-stopped score and round over its folds. Only runs with all folds get a ``place``."""
    runs = (
        find_best_rounds(curves, [RUN_ID, FOLD], [patience])
        .groupBy(RUN_ID)
        .agg(
            count("*").cast("int").alias("folds"),
            avg("best_score").alias("mean_score"),
            avg("best_round").alias("mean_best_round"),
        )
    )
    is_complete = col("folds") == num_folds
    # Round the mean so that floating-point summation order does not break ties between runs.
    ranked_df = with_row_number(
        runs, "place", [is_complete.desc(), F.round("mean_score", 9).desc(), RUN_ID]
    )
    return ranked_df.withColumn("place", when(is_complete, col("place")))


def _with_improvement_flag(curves: DataFrame, by: Sequence[str]) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(BOOST_ROUND)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return curves.withColumn(
        "is_record",
        coalesce(col(SCORE) > F.max(SCORE).over(preceding_window), lit(True)),
    )
