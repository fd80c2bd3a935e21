"""Helpers for creating Spark sessions and running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def create_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session for experiments and tests. On a cluster, ``spark-submit`` supplies the settings."""
    defaults = {
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("riskpanel")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of ``spark`` plus ``settings``, so that they do not affect other jobs."""
    session = spark.newSession()
    runtime_overrides = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for name, value in {**runtime_overrides, **settings}.items():
        session.conf.set(name, value)
    return session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, a proxy for the job size the cluster is configured for."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run ``job`` on each item in a thread pool, so that the cluster stays busy while one job waits between stages.

    The threads inherit the caller's job group and scheduler pool. Results are returned in input order.
    """
    with ThreadPoolExecutor(max(1, min(max_workers, MAX_CONCURRENT_JOBS))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
