"""Streaming source for statement files that enforces the schema of the first delivery."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskpanel.operators.statements import filter_valid_statements
from riskpanel.sources.deliveries import (
    normalize_statements,
    resolve_common_schema,
    list_parquet_files,
)
from riskpanel.sources.storage import CommitLog, list_folder, make_folder
from riskpanel.spec import PanelSpec
from riskpanel.streaming.runtime import StreamConfig


class StatementInbox:
    """Provides a job's ``statements`` stream and the ``spec`` extended with any extra attributes.

    The schema of the first delivery is persisted with the job's output, so the same schema is enforced after a restart.
    """

    def __init__(
        self, spark: SparkSession, config: StreamConfig, spec: PanelSpec
    ) -> None:
        self._spark = spark
        self._setup = config
        schema_log = CommitLog(spark, f"{config.output}/_columns")
        stored_schema = schema_log.last()
        first_file = (
            [] if stored_schema else list_parquet_files(spark, config.inbox)[:1]
        )
        self._schema = (
            StructType.fromJson(stored_schema)
            if stored_schema
            else resolve_common_schema(spark, first_file)
        )
        self.statements, self.spec = normalize_statements(
            config.read(spark, self._schema), spec
        )
        self.check_new_files()
        if not stored_schema:
            schema_log.append(self._schema.jsonValue())

    def valid(self) -> DataFrame:
        """Return the stream of valid statements."""
        return filter_valid_statements(self.statements)

    def check_new_files(self) -> None:
        """Raise if a new file in the inbox has a mismatched schema. Deliveries that pass are not checked again."""
        spark = self._spark
        inbox_dir = self._setup.inbox
        marker_dir = f"{self._setup.output}/_checked"
        unchecked = set(list_folder(spark, inbox_dir)) - set(
            list_folder(spark, marker_dir)
        )
        if deliveries := [
            name for name in unchecked if not name.startswith(("_", "."))
        ]:
            resolve_common_schema(
                spark,
                list_parquet_files(
                    spark, *(f"{inbox_dir}/{name}" for name in deliveries)
                ),
                self._schema,
            )
        for name in deliveries:
            make_folder(spark, f"{marker_dir}/{name}")

    def upsert(
        self,
        updates_df: DataFrame,
        key_columns: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        in_place: bool = False,
    ) -> StreamingQuery:
        """Like :meth:`StreamConfig.upsert`, but validate the schema of new files before writing each micro-batch."""

        def validate_and_transform(batch_df: DataFrame) -> DataFrame:
            self.check_new_files()
            return transform(batch_df)

        return self._setup.upsert(
            updates_df, key_columns, validate_and_transform, in_place
        )
