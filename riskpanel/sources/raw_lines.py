"""Read and write raw text files line by line, so that malformed lines can be preserved verbatim."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
)

from riskpanel.operators.bounded import broadcast_if_small
from riskpanel.operators.skew import lookup_join
from riskpanel.spec import LINE_ID
from riskpanel.workspace import checkpoint_dataframe

FILE_NAME = "file_name"
LINE_TEXT = "line_text"


def read_body_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``file_name`` and ``line_text`` for every line of the files in ``input_dir``, skipping each header line.

    A large file may arrive in chunks, each with its own header, under a ``file_name=NAME`` partition directory.
    """
    text_df = spark.read.schema(f"{LINE_TEXT} string").text(input_dir, lineSep="\n")
    if FILE_NAME in text_df.columns:
        # Declare the partition column as a string, or Spark would infer a name such as "007" as a number.
        text_df = spark.read.schema(f"{LINE_TEXT} string, {FILE_NAME} string").text(
            input_dir, lineSep="\n"
        )
        file_name_col = coalesce(FILE_NAME, lit(""))
    else:
        file_name_col = col("_metadata.file_name")
    indexed_df = text_df.select(
        file_name_col.alias(FILE_NAME),
        LINE_TEXT,
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )
    # Row IDs depend on how the scan is partitioned, so checkpoint to get headers and body lines from the same scan.
    lines_df = checkpoint_dataframe(indexed_df)
    headers_df = (
        lines_df.filter("file_block_start = 0")
        .groupBy("file_path")
        .agg(F.min("row").alias("row"))
        .select("row")
    )
    return lines_df.join(broadcast_if_small(headers_df), "row", "left_anti").select(
        FILE_NAME, LINE_TEXT
    )


def write_line_files(lines_df: DataFrame, output_dir: str) -> None:
    """Recreate text files from a table of their lines, in chunks so that several tasks can write a large file."""
    num_chunks = lines_df.sparkSession.sparkContext.defaultParallelism
    headers_df = lines_df.groupBy(FILE_NAME).agg(F.min(LINE_ID).alias("header_line"))
    all_chunk_ids = sequence(lit(0), lit(num_chunks - 1))
    hashed_chunk_id = array(pmod(F.hash(LINE_ID), lit(num_chunks)))
    chunked_df = lookup_join(lines_df, headers_df, [FILE_NAME], LINE_ID).withColumn(
        "piece",
        explode(
            when(col(LINE_ID) == col("header_line"), all_chunk_ids).otherwise(
                hashed_chunk_id
            )
        ),
    )
    sorted_df = chunked_df.repartition(
        num_chunks, FILE_NAME, "piece"
    ).sortWithinPartitions(FILE_NAME, "piece", LINE_ID)
    sorted_df.select(FILE_NAME, "piece", LINE_TEXT).write.partitionBy(
        FILE_NAME, "piece"
    ).text(output_dir, lineSep="\n")
