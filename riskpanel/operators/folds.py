"""Reproducible cross-validation folds and random samples of customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, when

from riskpanel.functions.scores import random_sort_key
from riskpanel.operators.ordering import with_row_number
from riskpanel.spec import CUSTOMER, FOLD, SPLIT, TARGET

NUM_FOLDS = 5
SEED = 42
TRAIN = "train"
VALIDATION = "valid"


def assign_stratified_folds(
    labelled_df: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Return ``customer_id``, ``target`` and a stratified ``fold`` for each labelled customer.

    Customers are randomly ordered within their class and assigned round-robin, one class after the other, so fold
    sizes differ by at most one, both within each class and overall.
    """
    customers = labelled_df.select(
        CUSTOMER, col(TARGET).cast("tinyint"), random_sort_key(seed).alias("lot")
    )
    numbered_df = with_row_number(customers, "turn", [TARGET, "lot", CUSTOMER], start=0)
    return numbered_df.select(
        CUSTOMER, TARGET, (col("turn") % num_folds).cast("int").alias(FOLD)
    )


def get_training_rows(folds_df: DataFrame, fold: int) -> DataFrame:
    """Return the training set for ``fold``: the customers in all other folds."""
    return folds_df.filter(col(FOLD) != fold)


def data_split_for_fold(fold: Column | int) -> Column:
    """Return a column marking each customer as training (``train``) or validation (``valid``) data for ``fold``."""
    return when(col(FOLD) == fold, VALIDATION).otherwise(TRAIN).alias(SPLIT)


def explode_fold_splits(folds_df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Return one row per customer and fold, with the customer's ``data_split`` for that fold."""
    exploded_df = folds_df.withColumn(
        "model_fold", explode(sequence(lit(0), lit(num_folds - 1)))
    )
    model_fold = col("model_fold")
    return exploded_df.select(
        model_fold.alias(FOLD),
        *folds_df.drop(FOLD).columns,
        data_split_for_fold(model_fold),
    )


def sample_customers(customers: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Uniformly sample exactly ``size`` rows, or all if there are fewer. Expects one row per customer."""
    return customers.orderBy(random_sort_key(seed), CUSTOMER).limit(size)
