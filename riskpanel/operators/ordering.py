"""Row numbers, running totals and ranks over groups of any size.

A window sends each of its groups through one task. Here the rows are instead divided into sorted ranges, so a large
group spans many tasks; only the totals of each range are brought together to find where the next one starts.

``order`` must be unique within a group, and the ``by`` columns must not be null.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from riskpanel.operators.bounded import broadcast_if_small
from riskpanel.workspace import checkpoint_dataframe

SORT_POSITION = "_slot"
_PARTITION_ID = "_range"
_ROWS_PER_TIE_BUCKET = 65_536


def range_partition_and_sort(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort globally and add ``_slot``, an ID that increases in sort order and is consecutive within a partition.

    Spark resamples the range boundaries for every action, so checkpoint the result before reading it more than once.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_df.withColumn(SORT_POSITION, monotonically_increasing_id())


def with_row_number(
    df: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    start: int = 1,
    group_size: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers per group from ``start``; ``group_size`` names an optional row count column."""
    sorted_df = checkpoint_dataframe(_sort_with_partition_id(df, [*by, *order]))
    partition_stats = sorted_df.groupBy(*by, _PARTITION_ID).agg(
        count("*").alias("rows"), F.min(SORT_POSITION).alias("first_slot")
    )
    size_cols = (
        [F.sum("rows").over(Window.partitionBy(*by)).alias(group_size)]
        if group_size
        else []
    )
    offset = _sum_preceding_partitions("rows", by) + start - col("first_slot")
    offsets_df = broadcast_if_small(
        partition_stats.select(*by, _PARTITION_ID, offset.alias("_shift"), *size_cols)
    )
    numbered_df = sorted_df.join(offsets_df, [*by, _PARTITION_ID]).withColumn(
        output_col, col(SORT_POSITION) + col("_shift")
    )
    return numbered_df.select(
        *df.columns, output_col, *([group_size] if group_size else [])
    )


def with_running_totals(
    df: DataFrame,
    sum_cols: Mapping[str, str],
    order: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """For each ``name: column``, add the inclusive cumulative sum ``running_<name>`` and group total ``total_<name>``.

    The columns must hold integers. Sums are computed within the sorted partitions, so the rows are shuffled only once.
    """
    cumsum_cols = [f"_in_range_{name}" for name in sum_cols]
    addends = (
        coalesce(col(column).cast("long"), lit(0)) for column in sum_cols.values()
    )

    def compute_cumulative_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(cumsum_cols, 0)
        for batch in batches:
            for name in cumsum_cols:
                sums = pc.cumulative_sum_checked(batch[name], start=totals[name])
                batch, totals[name] = (
                    batch.set_column(batch.schema.get_field_index(name), name, sums),
                    sums[-1],
                )
            yield batch

    sorted_df = _sort_with_partition_id(df, [*by, *order]).withColumns(
        dict(zip(cumsum_cols, addends))
    )
    cumsum_df = checkpoint_dataframe(
        sorted_df.mapInArrow(compute_cumulative_sums, sorted_df.schema)
    )
    last_cumsums = (
        max_by(f"_in_range_{name}", SORT_POSITION).alias(f"_end_{name}")
        for name in sum_cols
    )
    partition_stats = cumsum_df.groupBy(*by, _PARTITION_ID).agg(
        *last_cumsums, *(F.sum(sum_cols[name]).alias(name) for name in sum_cols)
    )
    inclusive_totals = {
        name: _sum_preceding_partitions(name, by) + coalesce(name, lit(0))
        for name in sum_cols
    }
    offsets_df = partition_stats.select(
        *by,
        _PARTITION_ID,
        *(
            (inclusive_totals[name] - col(f"_end_{name}")).alias(f"_shift_{name}")
            for name in sum_cols
        ),
        *(
            F.sum(name).over(Window.partitionBy(*by)).alias(f"total_{name}")
            for name in sum_cols
        ),
    )
    running_cols = (
        expr(f"_shift_{name} + _in_range_{name} AS running_{name}") for name in sum_cols
    )
    joined_df = cumsum_df.join(broadcast_if_small(offsets_df), [*by, _PARTITION_ID])
    return joined_df.select(
        *df.columns, *running_cols, *(f"total_{name}" for name in sum_cols)
    )


def with_average_rank(
    df: DataFrame, output_col: str, value_col: str, key_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based ascending rank of ``value_col``. Ties get their average rank, and nulls get a null rank.

    To avoid skew, the unique ``key_col`` splits frequent values across partitions, and ranks are joined back by bucket.
    """
    numbered_df = with_row_number(
        df, "_place", [asc_nulls_last(value_col), key_col], by
    )
    bucketed_df = numbered_df.withColumn(
        "_piece", expr(f"_place div {_ROWS_PER_TIE_BUCKET}")
    )
    bounds_df = bucketed_df.groupBy(*by, value_col, "_piece").agg(
        F.min("_place").alias("first"), F.max("_place").alias("last")
    )
    tie_window = Window.partitionBy(*by, value_col)
    ranks_df = bounds_df.select(
        *by,
        value_col,
        "_piece",
        ((F.min("first").over(tie_window) + F.max("last").over(tie_window)) / 2).alias(
            output_col
        ),
    )
    return bucketed_df.join(ranks_df, [*by, value_col, "_piece"], "left").select(
        *df.columns, output_col
    )


def with_bucket_indices(
    df: DataFrame, edges: str, max_edges: int, conditions: Mapping[str, str]
) -> DataFrame:
    """For each ``name: condition``, count the leading elements of the sorted array ``edges`` that satisfy it.

    A condition is a SQL fragment appended to the element, such as ``"< prediction"``. The binary search is unrolled
    into a chain of projections, which stays within Spark's generated code and never copies the array.
    """
    columns = [f"`{column}`" for column in df.columns]
    df = df.selectExpr(*columns, *(f"0 AS {name}" for name in conditions))
    for power in reversed(range(max_edges.bit_length())):
        step = 1 << power
        index_exprs = (
            f"IF(get({edges}, {name} + {step - 1}) {condition}, {name} + {step}, {name}) AS {name}"
            for name, condition in conditions.items()
        )
        df = df.selectExpr(*columns, *index_exprs)
    return df


def _sort_with_partition_id(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    return range_partition_and_sort(df, order).withColumn(
        _PARTITION_ID, spark_partition_id()
    )


def _sum_preceding_partitions(column: str, by: Sequence[str]) -> Column:
    """Sum ``column`` over a group's preceding partitions. The window has at most one row per shuffle partition."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(_PARTITION_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(preceding_window), lit(0))
