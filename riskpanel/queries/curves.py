"""Queries on the validation rank scores logged by previous training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskpanel.operators import curves
from riskpanel.sources.tables import read_table
from riskpanel.spec import FOLD

PATIENCE_ROUNDS = (100, 600)


def best_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best round per run and fold under early stopping, with a patience of 100 and of 600 rounds."""
    return curves.find_best_rounds(
        _read_validation_curves(spark, data_dir), [curves.RUN_ID, FOLD], PATIENCE_ROUNDS
    )


def select_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select every 50th round per run and fold whose score exceeds 0.7931 and all earlier candidate rounds."""
    return curves.select_checkpoints(
        _read_validation_curves(spark, data_dir), [curves.RUN_ID, FOLD]
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the training runs by the mean of their early-stopped fold scores."""
    return curves.build_leaderboard(_read_validation_curves(spark, data_dir))


def _read_validation_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.get_validation_curves(read_table(spark, data_dir, "training_log"))
