"""Approximations that aggregate rows into fixed-size summaries to avoid a full sort or shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    min_by,
    percentile_approx,
    pmod,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from riskpanel.functions.arrays import array_literal
from riskpanel.functions.numbers import is_finite
from riskpanel.functions.scores import (
    NEGATIVE_CLASS_WEIGHT,
    class_weight,
    random_sort_key,
    total_weight,
)
from riskpanel.operators.layouts import (
    ATTRIBUTE_NO,
    VALUE,
    lookup_attribute_name,
    unpivot_attributes,
)
from riskpanel.operators.metrics import (
    TOP_PERCENT,
    cut_weight,
    with_gains_curve,
    with_rank_metrics,
)
from riskpanel.operators.ordering import with_bucket_indices
from riskpanel.operators.skew import lookup_join
from riskpanel.spec import CUSTOMER, PREDICTION, TARGET
from riskpanel.workspace import checkpoint_dataframe

NUM_QUANTILES = 2000
NUM_RANKING_EDGES = 4095

# The bin edges of one group take up to 0.5 MB.
_MAX_BROADCAST_GROUPS = 200
# At 128 or more sketches per task, Spark falls back to sort-based aggregation.
_SKETCHES_PER_SCAN = 96


def approx_rank_metrics(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate the rank metrics from a histogram of the ranking that counts every row.

    The bin edges are about 4,000 defaults sampled by hash, so each bin holds about 0.025% of all defaults, which bounds
    the error of both metrics. Edges include the customer ID as a tiebreaker, so they also split long runs of ties.
    """
    keyed_df = scored_df.withColumn(
        "place", struct((-col(PREDICTION)).alias("safety"), CUSTOMER)
    )
    sampled_defaults = (
        keyed_df.filter(col(TARGET) == 1)
        .groupBy(*by, pmod(random_sort_key(0), lit(NUM_RANKING_EDGES)))
        .agg(min_by("place", random_sort_key(1)).alias("place"))
    )
    edges = sampled_defaults.groupBy(*by).agg(
        sort_array(collect_list("place")).alias("edges")
    )
    with_edges = lookup_join(
        keyed_df,
        checkpoint_dataframe(edges),
        by,
        CUSTOMER,
        "left",
        _MAX_BROADCAST_GROUPS,
    )
    histogram = (
        with_bucket_indices(with_edges, "edges", NUM_RANKING_EDGES, {"bin": "<= place"})
        .groupBy(*by, "bin")
        .agg(
            count_if(col(TARGET) == 1).alias("hits"),
            count_if(col(TARGET) == 0).alias("misses"),
        )
    )
    return with_rank_metrics(_interpolate_counts(histogram, by))


def approx_cutoff(
    scored_df: DataFrame, by: Sequence[str], fraction: float = TOP_PERCENT / 100
) -> DataFrame:
    """Return each group's exact ``total_weight`` and the ``cutoff`` score for its top ``fraction``, within 0.07%.

    Spark's quantile sketch does not support weights, so each class is sketched separately and the quantiles are merged
    by weight.
    """
    class_stats = scored_df.groupBy(*by, TARGET).agg(
        F.sum(class_weight()).alias("weight"),
        _approx_quantiles(PREDICTION, NUM_QUANTILES),
    )
    candidates = class_stats.withColumn(
        "total_weight", F.sum("weight").over(Window.partitionBy(*by))
    ).select(*by, "total_weight", "weight", explode("quantiles").alias("cutoff"))
    cumulative_weight = F.sum(col("weight") / NUM_QUANTILES).over(
        Window.partitionBy(*by).orderBy(desc("cutoff"))
    )
    eligible = candidates.withColumn(
        "reached", cumulative_weight >= fraction * col("total_weight")
    ).filter("reached")
    return eligible.groupBy(*by, "total_weight").agg(F.max("cutoff").alias("cutoff"))


def select_riskiest_customers(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return exactly the riskiest 4% of customers by weight, with ``score_rank`` and ``running_weight``.

    Rows are prefiltered on an approximate cutoff with a safety margin, so only the top of the ranking is sorted.
    """
    cutoffs = checkpoint_dataframe(
        approx_cutoff(scored_df, by, (TOP_PERCENT + 0.5) / 100)
    )
    candidates = lookup_join(scored_df, cutoffs, by, CUSTOMER).filter(
        col(PREDICTION) >= col("cutoff")
    )
    curve = with_gains_curve(
        candidates.select(*scored_df.columns, cut_weight("total_weight").alias("cut")),
        by,
    )
    rank = expr(
        f"running_positives + (running_weight - running_positives) div {NEGATIVE_CLASS_WEIGHT}"
    )
    return curve.filter("running_weight <= cut").select(
        *scored_df.columns, rank.alias("score_rank"), "running_weight"
    )


def with_approx_percent_rank(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``rank_share``: the fraction of the group's scores that are lower, counting ties as half, within 0.07%."""
    quantiles = scores.groupBy(*by).agg(_approx_quantiles(PREDICTION, NUM_QUANTILES))
    joined_df = lookup_join(
        scores,
        checkpoint_dataframe(quantiles),
        by,
        CUSTOMER,
        max_rows=_MAX_BROADCAST_GROUPS,
    )
    predicates = {"below": f"< {PREDICTION}", "upto": f"<= {PREDICTION}"}
    bucketed_df = with_bucket_indices(joined_df, "quantiles", NUM_QUANTILES, predicates)
    return bucketed_df.select(
        *scores.columns,
        ((col("below") + col("upto")) / (2 * NUM_QUANTILES)).alias("rank_share"),
    )


def compute_attribute_bins(
    statements: DataFrame, attributes: Sequence[str], num_bins: int = 256
) -> DataFrame:
    """Return each attribute's ``value_count`` and inner equal-frequency bin edges, with rank error within 0.1%."""

    def compute_edges(batch: Sequence[str]) -> DataFrame:
        values = unpivot_attributes(statements, batch).filter(is_finite(VALUE))
        sketches = values.groupBy(ATTRIBUTE_NO).agg(
            count("*").alias("value_count"), _approx_quantiles(VALUE, num_bins)
        )
        edges = sketches.select(
            "*",
            posexplode(F.slice("quantiles", 1, num_bins - 1)).alias("index", "edge"),
        )
        edge_no = (col("index") + 1).alias("edge_no")
        return edges.select(
            lookup_attribute_name(batch),
            edge_no,
            "value_count",
            col("edge").cast("double"),
        )

    return reduce(
        DataFrame.union, map(compute_edges, batched(attributes, _SKETCHES_PER_SCAN))
    )


def _approx_quantiles(column: str, num_quantiles: int) -> Column:
    """Estimate evenly spaced quantiles from ``1 / num_quantiles`` to 1, with a rank error of a quarter step."""
    probabilities = array_literal(
        (i / num_quantiles for i in range(1, num_quantiles + 1)), "double"
    )
    return percentile_approx(column, probabilities, 4 * num_quantiles).alias(
        "quantiles"
    )


def _interpolate_counts(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate the counts needed for the rank metrics from a histogram.

    Each bin after bin 0 starts with the default that defines its edge. The remaining positives and negatives are
    assumed to be uniformly distributed within the bin.
    """
    positives = col("hits")
    negatives = col("misses")
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_df = histogram.withColumns(
        {
            "misses_before": coalesce(
                F.sum(negatives).over(preceding_window), lit(0)
            ).cast("double"),
            "weight_before": coalesce(
                F.sum(total_weight(positives, negatives)).over(preceding_window), lit(0)
            ),
            "weight": F.sum(total_weight(positives, negatives)).over(
                Window.partitionBy(*by)
            ),
        }
    )
    edge_positives = least(col("bin"), lit(1))
    inner_positives = (positives - edge_positives).cast("double")
    remaining_weight = cut_weight("weight") - col("weight_before") - edge_positives
    inner_captured = inner_positives * least(
        try_divide(remaining_weight, total_weight(inner_positives, negatives)), lit(1.0)
    )
    return cumulative_df.groupBy(*by).agg(
        F.sum(positives).alias("positives"),
        F.sum(negatives).alias("negatives"),
        F.sum(positives * col("misses_before") + inner_positives * negatives / 2).alias(
            "misordered"
        ),
        F.sum(
            when(remaining_weight >= 0, edge_positives + inner_captured).otherwise(0.0)
        ).alias("captured"),
    )
