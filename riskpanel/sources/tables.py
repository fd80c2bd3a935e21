"""Parquet table readers and writers, and the schemas of incoming files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskpanel.session import run_concurrently
from riskpanel.sources.storage import replacing
from riskpanel.spec import CARD_STATEMENTS, PanelSpec

SCORE_LINES_SCHEMA = (
    "line_id bigint, model_name string, customer_id string, prediction double"
)
HOLDOUT_SCHEMA = (
    "customer_id string, model_name string, fold int, target tinyint, prediction double"
)
TRAINING_LOG_SCHEMA = "run_id bigint, fold int, boost_round int, data_split string, metric_name string, metric_value double"

_MAX_DICTIONARY_COLUMNS = 500


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_statements(
    spark: SparkSession, path: str, spec: PanelSpec = CARD_STATEMENTS
) -> tuple[DataFrame, PanelSpec]:
    """Return the statements and the spec extended with their extra columns. Raises if required columns are missing."""
    statements_df = spark.read.parquet(path)
    return statements_df, spec.fitted_to(statements_df.columns)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at the path and return a DataFrame that reads it back.

    Dictionary encoding is disabled for wide feature tables: their values rarely repeat, and a thousand dictionaries
    per task cost more memory and time than they save.
    """
    use_dictionary = len(df.schema) <= _MAX_DICTIONARY_COLUMNS
    with replacing(df.sparkSession, path) as write_path:
        df.write.option("parquet.enable.dictionary", use_dictionary).parquet(
            write_path, mode="append"
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Write multiple tables concurrently, given a mapping of output path to DataFrame."""
    return run_concurrently(spark, lambda path: write_table(tables[path], path), tables)
