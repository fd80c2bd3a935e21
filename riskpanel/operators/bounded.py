"""Size guards for broadcasting DataFrames and collecting them to the driver."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    count,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Return whether ``df`` is within ``max_rows`` and 32 MB. Only the boolean result is collected to the driver."""
    return df.limit(max_rows + 1).agg(_within_broadcast_limits(max_rows)).first()[0]


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` if it is within ``max_rows`` and 32 MB; otherwise return it unchanged for a shuffle join.

    Spark cannot estimate the size of an aggregate, so without a hint it would shuffle the large side before learning
    the size. The rows are computed once, and are collected to the driver only if they are within both limits.
    """
    rows_if_small = when(_within_broadcast_limits(max_rows), collect_list(struct("*")))
    collected = (
        df.limit(max_rows + 1)
        .agg(rows_if_small.alias("rows"))
        .toArrow()["rows"]
        .combine_chunks()
    )
    if collected.null_count:
        return df
    return broadcast(
        df.sparkSession.createDataFrame(
            pa.Table.from_struct_array(collected.flatten()), df.schema
        )
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small metadata table, such as a job's models. Raise ``ValueError`` if it exceeds ``limit`` rows."""
    collected = df.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"found more than {limit} {description}")
    return collected


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, which avoids the Python workers that a plain list would start."""
    return spark.createDataFrame(to_arrow_table(records, schema))


def to_arrow_table(records: Iterable[Mapping[str, Any]], schema: str) -> pa.Table:
    """Convert records to an Arrow table with a Spark DDL schema. Extra fields are dropped and missing ones are null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(schema))
    )


def _within_broadcast_limits(max_rows: int) -> Column:
    """Check the row and byte limits. Size is measured as JSON, which supports every type and tends to overestimate."""
    size_bytes = coalesce(F.sum(octet_length(to_json(struct("*")))), lit(0))
    return (count("*") <= max_rows) & (size_bytes <= MAX_BROADCAST_BYTES)
