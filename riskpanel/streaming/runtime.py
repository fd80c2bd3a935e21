"""Shared streaming infrastructure: directory configuration, the file source and the upsert sink.

No job sets a watermark, because late data must never be dropped. The statement jobs keep a fixed-size aggregate per
customer, so their state grows with the number of customers rather than the number of statements.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from riskpanel.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class StreamConfig:
    """Input, output and trigger settings for a streaming job.

    Attributes:
        inbox: Input directory. Parquet files, or directories of them, are moved here once fully written.
        output: Directory for the job's tables and checkpoints. Restarting with the same directory resumes the job.
        interval: Trigger interval, such as ``"10 minutes"``. If unset, the job processes the available files and stops.
        max_bytes_per_batch: Approximate size limit used to split a backlog into micro-batches.
    """

    inbox: str
    output: str
    interval: str | None = None
    max_bytes_per_batch: int = 1 << 40

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Return a streaming DataFrame over the Parquet files in the inbox."""
        reader = spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", self.max_bytes_per_batch
        )
        return reader.parquet(self.inbox, recursiveFileLookup=True)

    def writer(self, df: DataFrame, checkpoint_name: str) -> DataStreamWriter:
        """Return a stream writer that uses the configured trigger and checkpoints under the given name."""
        writer = df.writeStream.option(
            "checkpointLocation", f"{self.output}/_progress/{checkpoint_name}"
        )
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )

    def table(self, spark: SparkSession, key_columns: Sequence[str]) -> KeyedTable:
        """Return the table that holds the job's current result."""
        return KeyedTable(spark, f"{self.output}/current", key_columns)

    def upsert(
        self,
        updates_df: DataFrame,
        key_columns: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        in_place: bool = False,
    ) -> StreamingQuery:
        """Start a query that applies ``transform`` to each micro-batch's changed rows and upserts them idempotently."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self.table(batch_df.sparkSession, key_columns).upsert(
                transform(batch_df), "batch", batch_id, in_place
            ):
                # Spark commits a micro-batch's state only when the batch is fully consumed.
                batch_df.write.format("noop").mode("overwrite").save()

        return (
            self.writer(updates_df, "current")
            .outputMode("update")
            .foreachBatch(upsert_batch)
            .start()
        )
