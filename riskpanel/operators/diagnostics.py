"""Model diagnostics: input drift, calibration and rank correlation between models."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    inline,
    isnull,
    lit,
    log,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from riskpanel.functions.numbers import denoised, quoted
from riskpanel.functions.scores import class_weight
from riskpanel.operators.layouts import (
    ATTRIBUTE_NO,
    VALUE,
    lookup_attribute_name,
    unpivot_attributes,
)
from riskpanel.operators.metrics import descending_risk_order
from riskpanel.operators.ordering import (
    with_average_rank,
    with_row_number,
    with_running_totals,
)
from riskpanel.spec import CUSTOMER, MODEL, PREDICTION, TARGET

DECILES = 10

# Lower bound on a bin's fraction, which keeps the stability index finite when the bin is empty in one dataset.
MIN_BIN_FRACTION = 1e-6

_DATASET_NAMES = ("train", "test")


def compute_attribute_drift(
    train: DataFrame,
    test: DataFrame,
    attributes: Sequence[str],
    num_bins: int = DECILES,
) -> DataFrame:
    """Return each attribute's missing-value rates and population ``stability_index`` (PSI) of test against train.

    A PSI above 0.1 is commonly read as drift, and above 0.25 as severe drift. The bins are the exact quantiles of the
    denoised training values, plus one bin for missing values. They are computed from distinct-value counts, which each
    task pre-aggregates before the sort.
    """

    def unpivot_and_denoise(statements: DataFrame, in_train: bool) -> DataFrame:
        denoised_values = unpivot_attributes(statements, attributes).withColumn(
            VALUE, expr(denoised(VALUE))
        )
        return denoised_values.withColumn("in_train", lit(in_train))

    value_counts = (
        unpivot_and_denoise(train, True)
        .union(unpivot_and_denoise(test, False))
        .groupBy(ATTRIBUTE_NO, VALUE)
        .agg(
            count_if("in_train").alias("train"),
            count_if(~col("in_train")).alias("test"),
        )
        .withColumn("known", when(isnull(VALUE), 0).otherwise(col("train")))
    )
    cumulative_df = with_running_totals(
        value_counts,
        {name: name for name in ("train", "test", "known")},
        [VALUE],
        [ATTRIBUTE_NO],
    )
    quantile_bin = expr(
        f"least((running_known - known) * {num_bins} div greatest(total_known, 1), {num_bins - 1})"
    )
    bin_fractions = cumulative_df.groupBy(
        ATTRIBUTE_NO, when(~isnull(VALUE), quantile_bin).alias("bin")
    ).agg(
        *(
            try_divide(F.sum(dataset), F.max(f"total_{dataset}")).alias(dataset)
            for dataset in _DATASET_NAMES
        )
    )
    expected, actual = (
        when(col(dataset) < MIN_BIN_FRACTION, MIN_BIN_FRACTION).otherwise(col(dataset))
        for dataset in _DATASET_NAMES
    )
    missing_rates = (
        F.sum(isnull("bin").cast("int") * col(dataset)).alias(f"{dataset}_missing")
        for dataset in _DATASET_NAMES
    )
    psi = F.sum((actual - expected) * log(actual / expected)).alias("stability_index")
    return bin_fractions.groupBy(lookup_attribute_name(attributes)).agg(
        *missing_rates, psi
    )


def compute_calibration(
    scored_df: DataFrame, by: Sequence[str] = (), num_bands: int = DECILES
) -> DataFrame:
    """Return the mean prediction and observed default rate per equal-sized ``risk_band``, where 1 is the riskiest.

    ``population_default_rate`` corrects for the downsampling of customers who did not default.
    """
    ranked_df = with_row_number(
        scored_df, "place", descending_risk_order(), by, start=0, group_size="size"
    )
    return ranked_df.groupBy(
        *by, expr(f"int(place * {num_bands} div size) + 1").alias("risk_band")
    ).agg(
        count("*").alias("customers"),
        F.min(PREDICTION).alias("min_prediction"),
        avg(PREDICTION).alias("mean_prediction"),
        avg(TARGET).alias("default_rate"),
        (F.sum(TARGET) / F.sum(class_weight())).alias("population_default_rate"),
    )


def compute_rank_correlations(panel: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute Spearman's correlation for each pair of model columns. Less correlated models gain more from blending."""
    scores = panel.unpivot(
        CUSTOMER, [quoted(model) for model in models], MODEL, PREDICTION
    )
    ranked_df = with_average_rank(scores, "rank", PREDICTION, CUSTOMER, by=[MODEL])
    wide_ranks = ranked_df.groupBy(CUSTOMER).agg(
        *(F.max(when(col(MODEL) == m, col("rank"))).alias(m) for m in models)
    )

    def build_correlation_struct(first_model: str, second_model: str) -> Column:
        x, y = quoted(first_model), quoted(second_model)
        correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)).alias(
            "rank_correlation"
        )
        return struct(
            lit(first_model).alias("first_model"),
            lit(second_model).alias("second_model"),
            correlation,
        )

    correlations = array(
        *(build_correlation_struct(*pair) for pair in combinations(models, 2))
    )
    return wide_ranks.agg(correlations.alias("results")).select(inline("results"))
