"""Streaming jobs for incoming predictions and training logs. Each job starts and returns its queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, when
from pyspark.sql.streaming import StreamingQuery

from riskpanel.functions.numbers import is_finite
from riskpanel.functions.scores import row_log_loss
from riskpanel.operators.blending import SUBMISSION_BLEND, Blend
from riskpanel.operators.curves import (
    RUN_ID,
    SCORE,
    get_validation_curves,
    is_checkpoint_candidate,
)
from riskpanel.operators.predictions import models_present, scores_side_by_side
from riskpanel.sources.tables import (
    HOLDOUT_SCHEMA,
    SCORE_LINES_SCHEMA,
    TRAINING_LOG_SCHEMA,
)
from riskpanel.spec import BOOST_ROUND, CUSTOMER, FOLD, MODEL, PREDICTION, TARGET
from riskpanel.streaming.runtime import StreamConfig


def blend_arriving_scores(
    spark: SparkSession,
    setup: StreamConfig,
    template: DataFrame,
    blend: Blend = SUBMISSION_BLEND,
) -> list[StreamingQuery]:
    """Maintain the blended score of each customer in ``template`` who has a score line.

    For duplicate lines, the one with the highest line ID is used, regardless of arrival order.
    """
    scores_df = scores_side_by_side(setup.read(spark, SCORE_LINES_SCHEMA), blend.models)
    blended_df = scores_df.select(
        CUSTOMER, models_present(blend.models), blend.column()
    )
    return [
        setup.upsert(
            blended_df,
            [CUSTOMER],
            lambda batch_df: batch_df.join(template, CUSTOMER, "left_semi"),
        )
    ]


def track_log_loss(
    spark: SparkSession, setup: StreamConfig, labels: DataFrame
) -> list[StreamingQuery]:
    """Maintain each model's log loss against ``labels``, ignoring the target column of the prediction rows."""
    labeled_df = (
        setup.read(spark, HOLDOUT_SCHEMA)
        .drop(TARGET)
        .filter(is_finite(PREDICTION))
        .join(labels, CUSTOMER)
    )
    losses_df = labeled_df.groupBy(MODEL).agg(
        count("*").alias("customers"),
        count_if(col(TARGET) == 1).alias("positives"),
        avg(row_log_loss()).alias("log_loss"),
    )
    return [setup.upsert(losses_df, [MODEL])]


def track_checkpoints(spark: SparkSession, setup: StreamConfig) -> list[StreamingQuery]:
    """Maintain each fold's training progress and best model checkpoint.

    Deduplication state never expires, so duplicate log entries are dropped no matter how late they arrive.
    """
    best_checkpoint = F.max(
        when(
            is_checkpoint_candidate(),
            struct(SCORE, (-col(BOOST_ROUND)).alias("earliness")),
        )
    )
    progress_df = (
        get_validation_curves(setup.read(spark, TRAINING_LOG_SCHEMA))
        .groupBy(RUN_ID, FOLD)
        .agg(
            count("*").alias("rounds_logged"),
            F.max(BOOST_ROUND).alias("last_round"),
            (-best_checkpoint["earliness"]).alias("checkpoint_round"),
            best_checkpoint[SCORE].alias("checkpoint_score"),
        )
    )
    return [setup.upsert(progress_df, [RUN_ID, FOLD])]
