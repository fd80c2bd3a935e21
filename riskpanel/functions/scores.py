"""Row-level expressions for predictions and evaluation metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, exp, greatest, least, lit, log, when, xxhash64

from riskpanel.spec import CUSTOMER, PREDICTION, TARGET

# Non-defaulting customers are downsampled to 1 in 20, so each gets a weight of 20.
NEGATIVE_CLASS_WEIGHT = 20
MIN_PROBABILITY = 1e-15


def class_weight() -> Column:
    """Return the row's sample weight, which corrects for negative downsampling."""
    return when(col(TARGET) == 0, NEGATIVE_CLASS_WEIGHT).otherwise(1)


def total_weight(positives: Column, negatives: Column) -> Column:
    """Return the total sample weight for the given positive and negative row counts."""
    return positives + NEGATIVE_CLASS_WEIGHT * negatives


def probability(margin: Column) -> Column:
    """Convert log odds to a probability with the sigmoid function."""
    return 1 / (1 + exp(-margin))


def row_log_loss() -> Column:
    """Return the per-row log loss, clipping the probability so that the loss is finite and non-negative."""
    true_class_prob = when(col(TARGET) == 1, col(PREDICTION)).otherwise(
        1 - col(PREDICTION)
    )
    return -log(least(greatest(true_class_prob, lit(MIN_PROBABILITY)), lit(1.0)))


def random_sort_key(seed: int) -> Column:
    """Return a pseudo-random key per customer. Unlike ``rand``, it is stable across repartitioning and task retries."""
    return xxhash64(lit(seed), CUSTOMER)
