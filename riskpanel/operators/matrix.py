"""Model inputs: features downcast to 32 bits, with missing values imputed as -1."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get
from pyspark.sql.types import IntegralType

from riskpanel.functions.arrays import array_literal
from riskpanel.functions.numbers import array_of, imputed, quoted
from riskpanel.operators.layouts import ATTRIBUTE_NO, lookup_attribute_name
from riskpanel.spec import CUSTOMER, NON_FEATURE_COLUMNS, TARGET, require_columns

FEATURES = "features"


def feature_names(df: DataFrame) -> list[str]:
    """Return the names of the columns in a feature table that can be used as model inputs."""
    return [name for name in df.columns if name not in NON_FEATURE_COLUMNS]


def require_same_features(train_df: DataFrame, test_df: DataFrame) -> None:
    """Raise ``ValueError`` unless both feature tables have the same features in the same order."""
    if feature_names(train_df) != feature_names(test_df):
        mismatched = sorted(set(feature_names(train_df)) ^ set(feature_names(test_df)))
        raise ValueError(
            f"training and test features differ in: {', '.join(mismatched) or 'their order'}"
        )


def build_model_matrix(feature_df: DataFrame) -> DataFrame:
    """Select the ID, the target if present, and every feature imputed and downcast. The target is never imputed."""
    key_cols = [name for name in (CUSTOMER, TARGET) if name in feature_df.columns]
    exprs = (
        f"{imputed(quoted(name), dtype)} AS {quoted(name)}"
        for name, dtype in _get_downcast_types(feature_df).items()
    )
    return feature_df.selectExpr(*key_cols, *exprs)


def build_imputation_report(feature_df: DataFrame, matrix_df: DataFrame) -> DataFrame:
    """Report the type, row count, range and number of ``imputed`` values for each ``feature`` of a model matrix."""
    names = feature_names(matrix_df)
    dtypes = dict(matrix_df.dtypes)
    aggs = [
        F.sum("rows").alias("customers"),
        F.min("least").alias("min_value"),
        F.max("greatest").alias("max_value"),
    ]
    matrix_stats = (
        _summarize_partitions(matrix_df, names).groupBy(ATTRIBUTE_NO).agg(*aggs)
    )
    imputed_counts = (
        _summarize_partitions(feature_df, names)
        .groupBy(ATTRIBUTE_NO)
        .agg(F.sum("gaps").alias("imputed"))
    )
    report_df = matrix_stats.join(imputed_counts, ATTRIBUTE_NO)
    stored_type = array_literal(map(dtypes.get, names), "string")[
        col(ATTRIBUTE_NO)
    ].alias("stored_type")
    feature = lookup_attribute_name(names).alias("feature")
    return report_df.select(
        feature, stored_type, "customers", "imputed", "min_value", "max_value"
    )


def feature_array_expr(expressions: Iterable[str], stored_type: str = "float") -> str:
    """Return SQL that assembles the imputed values of ``expressions`` into the ``features`` array read by models."""
    array_expr = f"CAST(array({', '.join(expressions)}) AS array<double>)"
    return f"transform({array_expr}, x -> {imputed('x', stored_type)}) AS {FEATURES}"


def select_features_at(indices: Iterable[int]) -> Column:
    """Select the elements of the ``features`` array at the given indices, preserving their original order.

    Do not reference the array inside the lambda, as Spark would recompute it for every element.
    """
    selected = set(indices)
    mask = array_literal(
        (i in selected for i in range(max(selected, default=0) + 1)), "boolean"
    )
    return F.filter(FEATURES, lambda _, i: get(mask, i))


def assemble_features(feature_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the ID, the target if present, and an array of the named features. Raises an error if one is missing."""
    require_columns(feature_df.columns, names, "the feature table")
    key_cols = [name for name in (CUSTOMER, TARGET) if name in feature_df.columns]
    return feature_df.selectExpr(*key_cols, feature_array_expr(map(quoted, names)))


def _summarize_partitions(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute ``rows``, ``gaps`` (null or non-finite count), min and max per partition and column (``attribute_no``).

    Uses vectorized column reductions, whereas a Spark aggregation would need one row per value.
    """

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        num_rows, num_valid, num_finite, mins, maxs = 0, 0, 0, np.nan, -np.inf
        first_zero = np.full(len(names), np.nan)
        for batch in batches:
            flattened = batch[0].flatten()
            values = flattened.to_numpy(zero_copy_only=False).reshape(
                len(batch), len(names)
            )
            is_valid = (
                flattened.is_valid()
                .to_numpy(zero_copy_only=False)
                .reshape(values.shape)
            )
            num_rows = num_rows + len(batch)
            num_valid = num_valid + is_valid.sum(0)
            num_finite = num_finite + np.isfinite(values).sum(0)
            # Match Spark semantics: NaN is greater than any number, and ties between 0.0 and -0.0 keep the first seen.
            zero_candidate = values[(values == 0).argmax(0), np.arange(len(names))]
            first_zero = np.where(
                np.isnan(first_zero) & (zero_candidate == 0), zero_candidate, first_zero
            )
            mins = np.fmin(mins, np.fmin.reduce(values))
            maxs = np.maximum(maxs, values.max(0, initial=-np.inf, where=is_valid))
        if num_rows:
            mins, maxs = (
                np.where(bound == 0, first_zero, bound) for bound in (mins, maxs)
            )
            counts = {
                ATTRIBUTE_NO: np.arange(len(names), dtype=np.int32),
                "rows": np.full(len(names), num_rows),
            }
            bounds = {
                "least": pa.array(mins, mask=num_valid == 0),
                "greatest": pa.array(maxs, mask=num_valid == 0),
            }
            yield pa.record_batch({**counts, "gaps": num_rows - num_finite, **bounds})

    schema = f"{ATTRIBUTE_NO} int, rows long, gaps long, least double, greatest double"
    return df.selectExpr(
        f"CAST({array_of(names)} AS array<double>) AS cells"
    ).mapInArrow(summarize_batches, schema)


def _get_downcast_types(df: DataFrame) -> dict[str, str]:
    feature_fields = (
        field for field in df.schema if field.name not in NON_FEATURE_COLUMNS
    )
    return {
        field.name: "int" if isinstance(field.dataType, IntegralType) else "float"
        for field in feature_fields
    }
