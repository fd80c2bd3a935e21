"""Running statistics of every numeric attribute, stored as one row per customer and updated incrementally."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline, struct

from riskpanel.functions.arrays import array_literal
from riskpanel.operators import measures
from riskpanel.operators.histories import Histories
from riskpanel.operators.summaries import compute_profiles
from riskpanel.spec import ATTRIBUTE, CUSTOMER

# The array columns of each row. The mean is derived from count and sum, which merge without accumulating rounding errors.
_RUNNING_MEASURES = {
    "value_count": measures.COUNT,
    "sum_value": measures.SUM,
    "min_value": measures.MIN,
    "max_value": measures.MAX,
    "std_value": measures.STD,
}


def compute_running_statistics(
    packed: DataFrame,
    attributes: Sequence[str],
    previous_stats: DataFrame | None = None,
) -> DataFrame:
    """Return one array per statistic for each customer in ``packed``, merged with their ``previous_stats`` if any."""
    running_measures = list(_RUNNING_MEASURES.values())
    histories = Histories.of(packed).clustered()

    def build_array_expr(offset: int, name: str) -> str:
        elements = (
            f"get(profile, {attribute_idx * (1 + len(running_measures)) + offset})"
            for attribute_idx in range(len(attributes))
        )
        return f"CAST(array({', '.join(elements)}) AS array<{'bigint' if name == 'value_count' else 'double'}>) AS {name}"

    def aggregate_statements(statements: DataFrame) -> DataFrame:
        array_exprs = (
            build_array_expr(offset, name)
            for offset, name in enumerate(_RUNNING_MEASURES, 1)
        )
        return compute_profiles(
            statements, running_measures, len(attributes)
        ).selectExpr(CUSTOMER, *array_exprs)

    stats = histories.apply(aggregate_statements)
    if previous_stats is not None:
        stats = _merge_statistics(stats, previous_stats)
    return stats.withColumn(ATTRIBUTE, array_literal(attributes, "string"))


def explode_statistics(stats: DataFrame) -> DataFrame:
    """Explode the result of :func:`compute_running_statistics` to one row per customer and attribute."""
    exploded_df = stats.select(
        CUSTOMER, inline(arrays_zip(ATTRIBUTE, *_RUNNING_MEASURES))
    )
    mean = "IF(min_value = max_value, min_value, try_divide(sum_value, value_count)) AS mean_value"
    return exploded_df.selectExpr(
        CUSTOMER, ATTRIBUTE, "value_count", mean, "min_value", "max_value", "std_value"
    )


def _merge_statistics(stats: DataFrame, previous_stats: DataFrame) -> DataFrame:
    """Merge new and previous statistics. Variances follow Chan, Golub and LeVeque (1979), stable for large means."""
    count = "(a.value_count + b.value_count)"
    least = "least(a.min_value, b.min_value)"
    greatest = "greatest(a.max_value, b.max_value)"
    delta = "(try_divide(a.sum_value, a.value_count) - try_divide(b.sum_value, b.value_count))"
    within_squares = " + ".join(
        f"coalesce({x}.std_value * {x}.std_value * ({x}.value_count - 1), 0D)"
        for x in "ab"
    )
    squares = f"({within_squares} + coalesce({delta} * {delta} * a.value_count * b.value_count / {count}, 0D))"
    std = f"CASE WHEN {count} < 2 THEN NULL WHEN {least} = {greatest} THEN 0D ELSE sqrt({squares} / ({count} - 1)) END"
    stat_exprs = [count, "a.sum_value + b.sum_value", least, greatest, std]
    fields = (f"{sql} AS {name}" for name, sql in zip(_RUNNING_MEASURES, stat_exprs))

    previous_df = previous_stats.select(
        CUSTOMER, struct(*_RUNNING_MEASURES).alias("before")
    )
    old = f"arrays_zip({', '.join(f'before.{name}' for name in _RUNNING_MEASURES)})"
    new = f"arrays_zip({', '.join(_RUNNING_MEASURES)})"
    merge_expr = f"IF(before IS NULL, {new}, zip_with({old}, {new}, (a, b) -> struct({', '.join(fields)}))) AS cells"
    merged_df = stats.join(previous_df.hint("merge"), CUSTOMER, "left").selectExpr(
        CUSTOMER, merge_expr
    )
    return merged_df.select(CUSTOMER, *(f"cells.{name}" for name in _RUNNING_MEASURES))
