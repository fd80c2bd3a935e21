"""Conversions between statement layouts: wide (a column per attribute), packed (arrays) and long (a row per value)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from riskpanel.functions.arrays import array_literal
from riskpanel.functions.numbers import array_of, finite_double
from riskpanel.spec import ATTRIBUTE, CUSTOMER, DATE, LOAD_SEQ

NUMBERS = "numbers"
CODES = "codes"
ATTRIBUTE_NO = "attribute_no"
VALUE = "value"

# All attributes of a packed statement as one array, indexed by ``attribute_no``.
ALL_VALUES_EXPR = (
    f"concat(CAST({NUMBERS} AS array<double>), CAST({CODES} AS array<double>))"
)


def pack(
    statements: DataFrame, numeric: Sequence[str], categorical: Sequence[str] = ()
) -> DataFrame:
    """Pack each statement into its key columns and two arrays, ``numbers`` and ``codes``.

    Spark disables whole-stage codegen above 100 columns; packing into five keeps it enabled for all downstream steps.
    """
    numbers_expr = array_of(numeric) if numeric else "CAST(array() AS array<float>)"
    codes_expr = f"CAST({array_of(categorical)} AS array<int>)"
    return statements.selectExpr(
        CUSTOMER,
        DATE,
        LOAD_SEQ,
        f"{numbers_expr} AS {NUMBERS}",
        f"{codes_expr} AS {CODES}",
    )


def unpack_statements(packed_df: DataFrame, numeric_count: int) -> DataFrame:
    """Explode packed statements to one row per statement and attribute.

    Each row has an ``attribute_no`` and either a finite numeric ``value`` or a categorical ``code``.
    """
    is_numeric = f"{ATTRIBUTE_NO} < {numeric_count}"
    return packed_df.selectExpr(
        "*", f"posexplode({ALL_VALUES_EXPR}) AS ({ATTRIBUTE_NO}, cell)"
    ).selectExpr(
        *packed_df.drop(NUMBERS, CODES).columns,
        ATTRIBUTE_NO,
        f"IF({is_numeric}, {finite_double('cell')}, NULL) AS {VALUE}",
        f"IF({is_numeric}, NULL, int(cell)) AS code",
    )


def unpivot_attributes(
    statements: DataFrame, attributes: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per statement and attribute, with ``keep_cols``, ``attribute_no`` and the raw ``value``.

    This multiplies the row count by about 100, so an input with too few partitions to use the cluster's cores is
    repartitioned first.
    """
    packed_df = statements.selectExpr(*keep_cols, f"{array_of(attributes)} AS packed")
    parallelism = statements.sparkSession.sparkContext.defaultParallelism
    if statements.select().rdd.getNumPartitions() * 2 < parallelism:
        packed_df = packed_df.repartition(parallelism)
    return packed_df.selectExpr(
        *keep_cols, f"posexplode(packed) AS ({ATTRIBUTE_NO}, {VALUE})"
    )


def lookup_attribute_name(attributes: Sequence[str]) -> Column:
    """Map ``attribute_no`` to its ``attribute`` name. Indices are cheaper to group and shuffle than names."""
    return array_literal(attributes, "string")[col(ATTRIBUTE_NO)].alias(ATTRIBUTE)
