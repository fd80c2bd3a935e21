"""Exact evaluation metrics for scored customers, computed per group for groups of any size.

Customers are ranked by descending score, with ties broken by ascending ID. Negatives (non-defaults) have weight 20 and
positives (defaults) have weight 1. The *rank score* is the mean of the normalized weighted Gini coefficient and the
*capture rate*, the share of positives in the top 4% of the ranking by weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    shiftright,
    size,
    sort_array,
    try_divide,
    when,
)

from riskpanel.functions.numbers import is_finite
from riskpanel.functions.scores import (
    NEGATIVE_CLASS_WEIGHT,
    class_weight,
    row_log_loss,
    total_weight,
)
from riskpanel.operators.ordering import (
    SORT_POSITION,
    range_partition_and_sort,
    with_row_number,
    with_running_totals,
)
from riskpanel.spec import CUSTOMER, FOLD, PREDICTION, TARGET
from riskpanel.workspace import checkpoint_dataframe

TOP_PERCENT = 4

# A run is a block of up to 2^16 consecutive rows in a ranking.
_RUN_BITS = 16
# Pair counts overflow 64-bit integers at a few billion customers.
_PAIR_COUNT_TYPE = "decimal(28, 0)"


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Return the rows with a binary target and a finite prediction."""
    return scores_df.filter(f"{TARGET} IN (0, 1) AND {is_finite(PREDICTION)}")


def descending_risk_order(score_col: str = PREDICTION) -> list[Column]:
    """Return the sort order for a ranking: descending score, then ascending customer ID."""
    return [desc(score_col), asc(CUSTOMER)]


def cut_weight(weight_col: str) -> Column:
    """Return the weight cutoff: ``TOP_PERCENT`` percent of the total weight, rounded down."""
    return expr(f"{weight_col} * {TOP_PERCENT} div 100")


def with_ranks(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add each customer's ``score_rank``, and their ``ideal_rank`` in a ranking with all positives first."""
    ranked_df = with_row_number(
        scored_df, "score_rank", descending_risk_order(), group_cols
    )
    return with_row_number(
        ranked_df, "ideal_rank", descending_risk_order(TARGET), group_cols
    )


def with_gains_curve(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``weight``, the cumulative weight and positives in rank order, and both as shares of their totals."""
    weighted_df = scored_df.withColumn("weight", class_weight())
    cumulative_df = with_running_totals(
        weighted_df,
        {"weight": "weight", "positives": TARGET},
        descending_risk_order(),
        group_cols,
    )
    share_cols = {
        "weight_share": col("running_weight") / col("total_weight"),
        "positive_share": try_divide("running_positives", "total_positives"),
    }
    return cumulative_df.withColumns(share_cols).drop("total_weight", "total_positives")


def compute_rank_metrics(
    scored_df: DataFrame, group_cols: Sequence[str] = (), score_col: str = PREDICTION
) -> DataFrame:
    """Compute the metrics of :func:`with_rank_metrics` and their underlying counts for each group.

    Rows are globally sorted once and immediately aggregated into runs, each with its counts and the offsets of its
    positives. The counts alone determine the Gini coefficient and which run contains the 4% cutoff; offsets are only
    inspected for that run. No task processes more of a group than one range partition, or one row per run.
    """
    runs = checkpoint_dataframe(
        _aggregate_runs(
            scored_df.select(*group_cols, score_col, CUSTOMER, TARGET),
            group_cols,
            score_col,
        )
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("first_slot").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_df = runs.drop("hit_places").withColumns(
        {
            "hits_before": coalesce(F.sum("hits").over(preceding_window), lit(0)),
            "misses_before": coalesce(F.sum("misses").over(preceding_window), lit(0)),
            "positives": F.sum("hits").over(group_window),
            "negatives": F.sum("misses").over(group_window),
        }
    )
    weighted_df = cumulative_df.withColumns(
        {
            "misordered": F.sum(
                expr(f"CAST(hits * misses_before + misordered AS {_PAIR_COUNT_TYPE})")
            ).over(group_window),
            "total_weight": total_weight(col("positives"), col("negatives")),
        }
    ).withColumn(
        "room",
        cut_weight("total_weight")
        - total_weight(col("hits_before"), col("misses_before")),
    )
    cutoff_runs = weighted_df.filter(
        col("room").between(0, total_weight(col("hits"), col("misses")) - 1)
    )
    captured_offsets = F.filter(
        "hit_places", lambda offset, i: total_weight(i + 1, offset - i) <= col("room")
    )
    counts_df = (
        cutoff_runs.hint("shuffle_hash")
        .join(runs.select("first_slot", "hit_places"), "first_slot")
        .select(
            *group_cols,
            "positives",
            "negatives",
            "misordered",
            (col("hits_before") + size(captured_offsets)).alias("captured"),
        )
    )
    return with_rank_metrics(counts_df)


def with_rank_metrics(counts_df: DataFrame) -> DataFrame:
    """Derive the ranking metrics from ``positives``, ``negatives``, ``captured`` and ``misordered``.

    ``misordered`` counts discordant pairs, in which a positive is ranked below a negative; each reduces the Gini sum
    by the same amount. Adds ``total_weight``, ``cut_weight`` and ``rows_inside``. Also adds ``capture_rate``,
    ``raw_gini``, ``ideal_gini``, ``gini`` and ``rank_score``, which are null unless both classes are present.
    """
    weight = NEGATIVE_CLASS_WEIGHT
    both_classes = "IF(positives > 0 AND negatives > 0, 1D, NULL)"
    return (
        counts_df.withColumn(
            "total_weight", total_weight(col("positives"), col("negatives"))
        )
        .withColumn("cut_weight", cut_weight("total_weight"))
        .selectExpr(
            "*",
            f"captured + (cut_weight - bigint(captured)) div {weight} AS rows_inside",
            f"try_divide({both_classes} * captured, positives) AS capture_rate",
            f"{both_classes} * {weight} / 2 * negatives * (total_weight - {weight - 1}) / total_weight AS ideal_gini",
        )
        .selectExpr(
            "*",
            f"ideal_gini - try_divide({weight} * double(misordered), positives) AS raw_gini",
        )
        .selectExpr(
            "*",
            "raw_gini / ideal_gini AS gini",
            "(raw_gini / ideal_gini + capture_rate) / 2 AS rank_score",
        )
        .drop("misordered")
    )


def log_loss(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the number of ``customers`` and their mean ``log_loss`` for each group."""
    return scored_df.groupBy(*group_cols).agg(
        count("*").alias("customers"), avg(row_log_loss()).alias("log_loss")
    )


def summarize_cv_scores(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's unweighted mean, min and max of the fold rank scores, and the score of all folds pooled."""
    exploded_df = scored_df.withColumn(FOLD, explode(array(FOLD, lit(None))))
    fold_score = when(col(FOLD).isNotNull(), col("rank_score"))
    return (
        compute_rank_metrics(exploded_df, [*group_cols, FOLD])
        .groupBy(*group_cols)
        .agg(
            count(fold_score).cast("int").alias("folds"),
            avg(fold_score).alias("mean_fold_score"),
            F.min(fold_score).alias("min_fold_score"),
            F.max(fold_score).alias("max_fold_score"),
            F.max(when(col(FOLD).isNull(), col("rank_score"))).alias("pooled_score"),
        )
    )


def _aggregate_runs(
    scored_df: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Aggregate the ranking into one row per run.

    Each row has the counts of positives (``hits``), negatives (``misses``) and discordant pairs (``misordered``), and
    the 0-based offsets of the positives within the run (``hit_places``).
    """
    sorted_df = range_partition_and_sort(
        scored_df, [*group_cols, *descending_risk_order(score_col)]
    )
    runs = sorted_df.groupBy(*group_cols, shiftright(SORT_POSITION, _RUN_BITS)).agg(
        F.min(SORT_POSITION).alias("first_slot"),
        count_if(col(TARGET) == 1).alias("hits"),
        count_if(col(TARGET) == 0).alias("misses"),
        sort_array(collect_list(when(col(TARGET) == 1, col(SORT_POSITION)))).alias(
            "hit_slots"
        ),
    )
    return runs.selectExpr(
        *group_cols,
        "first_slot",
        "hits",
        "misses",
        "transform(hit_slots, slot -> int(slot - first_slot)) AS hit_places",
        "aggregate(hit_slots, 0L, (sum, slot) -> sum + (slot - first_slot)) - hits * (hits - 1) div 2 AS misordered",
    )
