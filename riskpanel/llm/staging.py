"""Materialize DataFrames in the shared folder to truncate lineage, so executor loss does not force recomputation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from riskpanel.workspace import new_scratch_path, scratch_folder

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new scratch table and read it back. The table persists until the shared folder is cleaned up."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    table_ids = count()
    with scratch_folder(spark, purpose) as folder:
        yield lambda df: _write_and_reload(df, f"{folder}/{next(table_ids)}")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. Its shuffle files are never reused, so they are cleaned up eagerly."""
    spark = df.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(df.schema).parquet(path)
