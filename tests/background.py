"""Run a test module's queries concurrently. On small data, query planning is the bottleneck, not executor cores."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


@contextmanager
def started(
    spark: SparkSession, data_dir: str, queries: Iterable[Query]
) -> Iterator[dict[Query, Future[pa.Table]]]:
    """Submit the queries to a thread pool and yield their futures. Queries still queued on exit are cancelled."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            query: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
            for query in queries
        }
    finally:
        pool.shutdown(cancel_futures=True)
