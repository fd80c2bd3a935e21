"""Read and write raw statement files, which may have mixed-case column names, narrow types and extra attributes."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    lpad,
    replace,
    spark_partition_id,
    split,
    url_decode,
)
from pyspark.sql.types import StructType

from riskpanel.functions.numbers import quoted
from riskpanel.operators.ordering import with_row_number, with_running_totals
from riskpanel.operators.skew import lookup_join
from riskpanel.session import run_concurrently
from riskpanel.sources.raw_lines import FILE_NAME
from riskpanel.spec import (
    CARD_STATEMENTS,
    LINE_ID,
    LOADED_AT,
    LOAD_SEQ,
    PanelSpec,
    require_columns,
)

_ZERO_PAD_WIDTH = 12


def list_parquet_files(spark: SparkSession, *paths: str) -> list[str]:
    """Recursively list the data files under the given paths, in sorted order."""
    df = spark.read.schema("unread int").parquet(
        *map(_escape_glob, paths), recursiveFileLookup=True
    )
    return sorted(df.inputFiles())


def resolve_common_schema(
    spark: SparkSession, files: Sequence[str], expected: StructType | None = None
) -> StructType:
    """Return ``expected``, defaulting to the widest file's schema. Raise if any file has different columns or types.

    Every file's footer is checked because Spark would silently read a column missing from one file as nulls, and
    ignore a column that only some files have.
    """
    schemas = run_concurrently(
        spark,
        lambda file: spark.read.parquet(_escape_glob(unquote(file))).schema,
        files,
    )
    if expected is None and not schemas:
        raise FileNotFoundError("no statement file has been delivered")
    expected = max(schemas, key=len) if expected is None else expected
    for file, schema in zip(files, schemas):
        actual_types, expected_types = (
            {field.name.lower(): field.dataType for field in struct}
            for struct in (schema, expected)
        )
        require_columns(actual_types, expected_types, file)
        if mismatched_cols := [
            name
            for name in actual_types
            if actual_types[name] != expected_types.get(name)
        ]:
            raise ValueError(
                f"{file} differs from the other files in: {', '.join(mismatched_cols)}"
            )
    return expected


def normalize_statements(
    raw_df: DataFrame, spec: PanelSpec = CARD_STATEMENTS
) -> tuple[DataFrame, PanelSpec]:
    """Lowercase the column names, cast attributes to floats or integer codes, and extend the spec with extra columns.

    If the input has ``file_name`` and ``line_id`` but no ``load_seq``, a struct of the two defines the arrival order.
    """
    df = raw_df.toDF(*map(str.lower, raw_df.columns))
    if LOAD_SEQ not in df.columns and {FILE_NAME, LINE_ID} <= set(df.columns):
        df = df.select(F.struct(FILE_NAME, LINE_ID).alias(LOAD_SEQ), "*").drop(
            FILE_NAME, LINE_ID
        )
    spec = spec.fitted_to(df.columns)
    target_types = dict.fromkeys(
        spec.numeric + spec.redundant, "float"
    ) | dict.fromkeys(spec.categorical, "int")
    cast_exprs = (
        f"{target_types.get(name, '')}({quoted(name)}) AS {quoted(name)}"
        for name in df.columns
    )
    return df.selectExpr(*cast_exprs), spec


def read_with_load_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under ``path``, adding ``load_seq`` and ``loaded_at`` if they are missing.

    ``load_seq`` is the zero-based row number across all files in path order. It is derived from each row's index in its
    file, which avoids sorting the rows. ``loaded_at`` is the file's modification time.
    """
    schema = resolve_common_schema(spark, list_parquet_files(spark, path))
    source_df = spark.read.schema(schema).parquet(
        _escape_glob(path), recursiveFileLookup=True
    )
    path_segments = split(url_decode(replace("file_path", lit("+"), lit("%2B"))), "/")
    row_counts_df = (
        source_df.groupBy(F.col("_metadata.file_path"))
        .count()
        .withColumn("names", path_segments)
    )
    running_counts_df = with_running_totals(row_counts_df, {"rows": "count"}, ["names"])
    offsets_df = running_counts_df.selectExpr(
        "file_path AS _file", "running_rows - count AS _rows_before"
    )

    with_metadata_df = source_df.selectExpr(
        "*",
        "_metadata.file_path AS _file",
        "_metadata.row_index AS _row",
        "_metadata.file_modification_time AS _time",
    )
    metadata_exprs = {
        LOAD_SEQ: "_rows_before + _row",
        LOADED_AT: "CAST(_time AS timestamp_ntz)",
    }
    missing_col_exprs = (
        f"{sql} AS {name}"
        for name, sql in metadata_exprs.items()
        if name not in map(str.lower, source_df.columns)
    )
    return lookup_join(with_metadata_df, offsets_df, ["_file"], "_row").selectExpr(
        *missing_col_exprs, *map(quoted, source_df.columns)
    )


def write_statement_files(df: DataFrame, output_dir: str) -> None:
    """Recreate statement files from rows keyed by ``file_name`` and ``line_id``, omitting those two columns.

    Large files are split into chunks so that several tasks can write them. Output paths sort by file name and position.
    """
    data_cols = list(map(quoted, df.drop(FILE_NAME, LINE_ID).columns))
    if df.isEmpty():
        df.select(data_cols).write.parquet(output_dir)
        return
    file_ids_df = with_row_number(df.select(FILE_NAME).distinct(), "file", [FILE_NAME])
    partitioned_df = lookup_join(
        df, file_ids_df, [FILE_NAME], LINE_ID
    ).repartitionByRange("file", LINE_ID)
    partition_cols = {"file": F.col("file"), "piece": spark_partition_id()}
    chunked_df = partitioned_df.withColumns(
        {name: lpad(col, _ZERO_PAD_WIDTH, "0") for name, col in partition_cols.items()}
    )
    chunked_df.sortWithinPartitions(*partition_cols, LINE_ID).select(
        *partition_cols, *data_cols
    ).write.partitionBy(*partition_cols).parquet(output_dir)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)
