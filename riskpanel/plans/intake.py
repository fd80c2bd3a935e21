"""Jobs that ingest deliveries, quarantine invalid records and export results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskpanel.functions.numbers import finite
from riskpanel.operators.ordering import with_row_number
from riskpanel.operators.predictions import current_scores, merge_scores, parse_lines
from riskpanel.operators.statements import (
    clean_numeric_attributes,
    filter_rejected_statements,
    filter_valid_statements,
)
from riskpanel.sources import csv_files
from riskpanel.sources.deliveries import normalize_statements, read_with_load_metadata
from riskpanel.sources.keyed_table import KeyedTable
from riskpanel.sources.raw_lines import FILE_NAME, LINE_TEXT, read_body_lines
from riskpanel.sources.tables import read_statements, write_table, write_tables
from riskpanel.spec import (
    CARD_STATEMENTS,
    CUSTOMER,
    MODEL,
    PREDICTION,
    ROW_ID,
    LOAD_SEQ,
    TARGET,
    PanelSpec,
)


def load_statements(
    spark: SparkSession,
    delivery_path: str,
    valid_path: str,
    quarantine_path: str,
    spec: PanelSpec = CARD_STATEMENTS,
) -> tuple[DataFrame, DataFrame]:
    """Write typed, cleaned valid statements and quarantine the rest unchanged with a status; return both tables."""
    raw_df, spec = read_statements(spark, delivery_path, spec)
    outputs = {
        valid_path: clean_numeric_attributes(filter_valid_statements(raw_df), spec),
        quarantine_path: filter_rejected_statements(raw_df),
    }
    valid_df, rejected_df = write_tables(spark, outputs)
    return valid_df, rejected_df


def import_statements(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    spec: PanelSpec = CARD_STATEMENTS,
) -> DataFrame:
    """Import raw Parquet files into a statement table for downstream jobs, and return the written table.

    Column names are lower-cased, extra columns become numeric attributes, and rows are numbered by file position.
    Invalid rows are kept. A file is rejected if it lacks a required column or its schema differs from the others.
    """
    statements, _ = normalize_statements(
        read_with_load_metadata(spark, source_path), spec
    )
    return write_table(statements, output_path)


def write_in_arrival_order(statements: DataFrame, path: str) -> DataFrame:
    """Write statements in arrival order, and return their keys with a consecutive 0-based ``row_id``.

    ``row_id`` increases with ``load_seq``, so the wide rows are sorted by ``load_seq`` and only the keys are numbered.
    """
    write_table(statements.orderBy(LOAD_SEQ), path)
    return with_row_number(
        statements.select(LOAD_SEQ, CUSTOMER), ROW_ID, [LOAD_SEQ], start=0
    )


def load_prediction_files(
    spark: SparkSession, delivery_dir: str, scores_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write a directory's well-formed lines as scores and quarantine the rest as raw text; return both tables."""
    lines = parse_lines(read_body_lines(spark, delivery_dir), LINE_TEXT)
    outputs = {
        scores_path: lines.filter("accepted").select(FILE_NAME, CUSTOMER, PREDICTION),
        quarantine_path: lines.filter("NOT accepted").select(FILE_NAME, LINE_TEXT),
    }
    accepted_df, rejected_df = write_tables(spark, outputs)
    return accepted_df, rejected_df


def upsert_scores(lines: DataFrame, table_path: str, delivery_id: str) -> KeyedTable:
    """Upsert a delivery of score lines into the current scores table. Handles duplicate and out-of-order deliveries."""
    table = KeyedTable(lines.sparkSession, table_path, [MODEL, CUSTOMER])
    updates_df = current_scores(lines)
    if table.exists():
        updates_df = merge_scores(updates_df.unionByName(table.rows_for(updates_df)))
    table.upsert(updates_df, delivery_id)
    return table


def export_holdout_files(
    scores: DataFrame, output_dir: str, single_file: bool = False
) -> DataFrame:
    """Write each model's predictions for labelled customers as CSV, and return the rows read back from the files."""
    labelled_df = scores.filter(f"{TARGET} IN (0, 1)")
    export_df = labelled_df.selectExpr(
        CUSTOMER, TARGET, f"{finite(PREDICTION)} AS {PREDICTION}", MODEL
    )
    csv_files.write_csv_per_model(export_df, output_dir, single_file)
    return csv_files.read_csv_per_model(
        scores.sparkSession, output_dir, csv_files.OUT_OF_FOLD_SCHEMA
    )
