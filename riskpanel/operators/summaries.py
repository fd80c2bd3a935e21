"""Aggregations over each customer's full statement history. All functions expect validated statements."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    flatten,
    inline,
    sort_array,
    stddev_samp,
    weekofyear,
    when,
)

from riskpanel.functions.dates import is_day_of_week
from riskpanel.functions.numbers import finite_double
from riskpanel.operators.histories import Histories
from riskpanel.operators.layouts import (
    ATTRIBUTE_NO,
    ALL_VALUES_EXPR,
    VALUE,
    lookup_attribute_name,
    pack,
    unpack_statements,
)
from riskpanel.operators.measures import (
    COUNT_DISTINCT,
    MIDDLE_POSITION,
    POSITION,
    Measure,
)
from riskpanel.operators.ordering import with_row_number
from riskpanel.operators.statements import ValueExprFn
from riskpanel.spec import CUSTOMER, CUSTOMER_CODE, DATE, LOAD_SEQ, STATEMENT_COUNT

CALENDAR_FEATURES = (STATEMENT_COUNT, "s_2_sun_count", "s_2_wk_std")

_ATTRIBUTES_PER_GROUP = 4
# With all measures for four attributes, the generated method exceeds the JVM's 8,000-byte JIT compilation limit.
_ATTRIBUTES_PER_PROFILE_GROUP = 3


def prepare_histories(histories: Histories, measures: Sequence[Measure]) -> Histories:
    """Return numbered histories if any measure depends on statement order, otherwise clustered histories."""
    return (
        histories.numbered()
        if any(measure.ordered for measure in measures)
        else histories.clustered()
    )


def compute_measures(
    packed: DataFrame,
    measures: Sequence[Measure],
    numeric_count: int,
    categorical_count: int = 0,
    clean_fn: ValueExprFn = finite_double,
) -> DataFrame:
    """Compute every measure per customer and ``attribute_no`` from packed statements, in batch or streaming mode.

    One wide aggregation over all attributes exceeds the JIT compilation limit and runs several times slower than
    exploding them into separate groups. Each group costs a key lookup, though, so a few attributes share one group.
    """

    def build_result_expr(attribute_no: str, value: str) -> str:
        return f"struct({attribute_no} AS {ATTRIBUTE_NO}, {', '.join(measure.over(value) for measure in measures)})"

    aggregated_df = _aggregate_attribute_groups(
        packed,
        measures,
        numeric_count,
        categorical_count,
        clean_fn,
        build_result_expr,
        _ATTRIBUTES_PER_GROUP,
    )
    return aggregated_df.select(CUSTOMER, inline("results")).filter(
        col(ATTRIBUTE_NO) < numeric_count + categorical_count
    )


def compute_profiles(
    packed: DataFrame,
    measures: Sequence[Measure],
    numeric_count: int,
    categorical_count: int = 0,
    clean_fn: ValueExprFn = finite_double,
) -> DataFrame:
    """Compute one ``profile`` array of doubles per customer, holding each attribute's index followed by its measures.

    The last attribute group is padded, so the array may contain extra trailing elements.
    """

    def build_result_expr(attribute_no: str, value: str) -> str:
        return ", ".join(
            [
                f"double({attribute_no})",
                *(f"double({measure.of(value)})" for measure in measures),
            ]
        )

    aggregated_df = _aggregate_attribute_groups(
        packed,
        measures,
        numeric_count,
        categorical_count,
        clean_fn,
        build_result_expr,
        _ATTRIBUTES_PER_PROFILE_GROUP,
    )
    return aggregated_df.groupBy(CUSTOMER).agg(
        flatten(sort_array(collect_list("results"))).alias("profile")
    )


def aggregate_attributes(
    statements: DataFrame, attributes: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Return one row per customer and numeric attribute, with an ``x_<measure>`` column for each measure."""
    histories = prepare_histories(Histories.of(pack(statements, attributes)), measures)
    measures_df = histories.apply(
        lambda packed: compute_measures(packed, measures, len(attributes))
    )
    measure_cols = (
        col(measure.name).alias(f"x_{measure.name}") for measure in measures
    )
    return measures_df.select(
        CUSTOMER, lookup_attribute_name(attributes), *measure_cols
    )


def get_middle_values(statements: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return ``x_mid``, the middle statement's value, per customer and attribute; null if the history is too short.

    Only one statement per customer is unpacked. Short histories use their last statement so they still produce rows.
    """

    def select_middle_values(numbered_df: DataFrame) -> DataFrame:
        values_df = unpack_statements(
            numbered_df.filter(
                f"{POSITION} = least({MIDDLE_POSITION}, {STATEMENT_COUNT})"
            ),
            len(attributes),
        )
        middle_value = expr(
            f"IF({POSITION} = {MIDDLE_POSITION}, {VALUE}, NULL) AS x_mid"
        )
        return values_df.select(
            CUSTOMER, lookup_attribute_name(attributes), middle_value
        )

    return (
        Histories.of(pack(statements, attributes))
        .numbered()
        .apply(select_middle_values)
    )


def filter_by_history_length(
    statements: DataFrame, min_statements: int = 3
) -> DataFrame:
    """Keep the statements of customers with at least ``min_statements``; add ``s_2_count`` and ``history_position``."""
    return (
        Histories.of(statements)
        .numbered()
        .apply()
        .filter(col(STATEMENT_COUNT) >= min_statements)
    )


def compute_calendar_features(statements: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each customer's latest date, statement count, Sunday count (null if none) and ISO week stddev."""
    week = weekofyear(DATE)
    return statements.groupBy(CUSTOMER).agg(
        F.max(DATE).alias(DATE),
        count("*").alias(STATEMENT_COUNT),
        F.sum(when(is_day_of_week(DATE), 1)).alias("s_2_sun_count"),
        (stddev_samp(week) * (F.min(week) < F.max(week)).cast("int")).alias(
            "s_2_wk_std"
        ),
        *extra_aggs,
    )


def count_statements(statements: DataFrame) -> DataFrame:
    """Return each customer's statement count as ``s_2_count``."""
    return statements.groupBy(CUSTOMER).agg(count("*").alias(STATEMENT_COUNT))


def assign_customer_codes(statements: DataFrame) -> DataFrame:
    """Assign dense 0-based codes in order of first arrival, so later statements never change an existing code."""
    first_seen_df = statements.groupBy(CUSTOMER).agg(
        F.min(LOAD_SEQ).alias("first_load_seq")
    )
    return with_row_number(first_seen_df, CUSTOMER_CODE, ["first_load_seq"], start=0)


def _aggregate_attribute_groups(
    packed: DataFrame,
    measures: Sequence[Measure],
    numeric_count: int,
    categorical_count: int,
    clean_fn: ValueExprFn,
    build_result_expr: Callable[[str, str], str],
    group_size: int,
) -> DataFrame:
    """Build a ``results`` array per customer and attribute group from ``build_result_expr(attribute_no, value)``."""
    # Distinct counts over several columns would make Spark replicate every row once per column.
    width = 1 if COUNT_DISTINCT in measures else group_size
    input_exprs, result_exprs = [], []
    for offset in range(width):
        attribute_no = f"first_no + {offset}"
        value = f"value{offset}"
        element = f"get(cells, {attribute_no})"
        is_numeric = f"{attribute_no} < {numeric_count}"
        input_exprs.append(
            f"IF({is_numeric}, {clean_fn(element)}, {element}) AS {value}"
        )
        result_exprs.append(build_result_expr(attribute_no, value))
    return (
        packed.selectExpr("*", f"{ALL_VALUES_EXPR} AS cells")
        .selectExpr(
            "*",
            f"explode(sequence(0, {numeric_count + categorical_count - 1}, {width})) AS first_no",
        )
        .selectExpr("*", *input_exprs)
        .groupBy(CUSTOMER, "first_no")
        .agg(expr(f"array({', '.join(result_exprs)}) AS results"))
    )
