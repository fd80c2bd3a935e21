"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from riskpanel.session import create_local_session
from tests import made_up_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # No test runs long enough for the JVM's optimizing compiler to pay off.
    jvm_options = (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.extraJavaOptions": jvm_options,
    }
    session = create_local_session(8, spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def scattered_spark(spark: SparkSession) -> SparkSession:
    """Return a session that exercises large-data code paths on small data.

    Partition coalescing and automatic broadcast joins are disabled, and the pooled-account threshold is lowered.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    session.conf.set("spark.riskpanel.pooledAccountRows", "50")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of synthetic tables containing edge-case rows."""
    return made_up_tables.write_all_tables(tmp_path_factory.mktemp("odd-tables"))
