"""File system helpers and a small commit log for tracking completed writes.

All operations use the Hadoop FileSystem API, so paths can point to any storage that Spark can read.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUPERSEDED = "_superseded"

_SPARK_OUTPUT_PATTERN = re.compile(r"part-|_temporary|\.spark-staging|\w+=")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an empty location to write to; the output ends up at ``path`` if the block succeeds.

    Existing output is never deleted. It stays readable until the new output is complete and is then archived in a
    sibling ``_superseded`` directory, which readers of the parent directory ignore. Raises ``FileExistsError`` if
    ``path`` contains anything other than Spark output.
    """
    names = list_folder(spark, path)
    if not names:
        yield path
        return
    non_spark_names = [name for name in names if not _SPARK_OUTPUT_PATTERN.match(name)]
    if non_spark_names and "_SUCCESS" not in names:
        raise FileExistsError(
            f"will not replace {path}, which holds {non_spark_names[0]}"
        )

    fs, hadoop_path = resolve_hadoop_path(spark, path)
    parent = fs.makeQualified(hadoop_path).getParent().toString().rstrip("/")
    archive_path = f"{parent}/{SUPERSEDED}/{hadoop_path.getName()}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{archive_path}.draft"
    try:
        yield staging_path
    except Exception:
        fs.delete(resolve_hadoop_path(spark, staging_path)[1], True)
        raise
    move(spark, path, archive_path)
    move(spark, staging_path, path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory so that it appears atomically to readers. The destination must not exist."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, destination_path = resolve_hadoop_path(spark, destination)
    fs.mkdirs(destination_path.getParent())
    if fs.exists(destination_path) or not fs.rename(source_path, destination_path):
        raise FileExistsError(f"cannot move {source} to {destination}")


class CommitLog:
    """An append-only directory of versioned JSON records, where the latest record is the current state.

    Each record is written atomically. Jobs append a record after writing their data, so data without a commit record
    is known to be a partial write. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def last(self) -> dict[str, Any] | None:
        """Return the latest record, or ``None`` if the log is empty."""
        file_names = self._names()
        if not file_names:
            return None
        fs, hadoop_path = resolve_hadoop_path(
            self._spark, f"{self._folder}/{file_names[-1]}"
        )
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def append(self, record: dict[str, Any]) -> int:
        """Append a record and return its version number, starting from 1."""
        file_names = self._names()
        version = int(file_names[-1].removesuffix(".json")) + 1 if file_names else 1
        staging_path = f"{self._folder}/{uuid.uuid4().hex}.draft"
        fs, hadoop_path = resolve_hadoop_path(self._spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        move(self._spark, staging_path, f"{self._folder}/{version:010d}.json")
        return version

    def _names(self) -> list[str]:
        return [
            name
            for name in list_folder(self._spark, self._folder)
            if name.endswith(".json")
        ]
