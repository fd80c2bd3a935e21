"""Replay a stored table through a streaming job, to backfill its state or to test it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, rand
from pyspark.sql.streaming import StreamingQuery

from riskpanel.sources.storage import list_folder, move
from riskpanel.streaming.runtime import StreamConfig

StreamJob = Callable[[SparkSession, StreamConfig], Sequence[StreamingQuery]]

# An initial backlog, followed by two deliveries of the typical size for late-arriving statements.
DEFAULT_DELIVERY_FRACTIONS = (0.94, 0.03, 0.03)


def replay(
    df: DataFrame,
    job: StreamJob,
    work_dir: str,
    fractions: Sequence[float] = DEFAULT_DELIVERY_FRACTIONS,
) -> StreamConfig:
    """Split ``df`` into deliveries by ``fractions``, run the job on them in a new directory, and return its config.

    Rows are assigned to deliveries at random, so they arrive out of order. The job stops after each delivery and
    resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    config = StreamConfig(inbox=f"{work_dir}/inbox", output=f"{work_dir}/output")
    for index, delivery_dir in enumerate(
        _write_deliveries(df, f"{work_dir}/outbox", fractions)
    ):
        move(spark, delivery_dir, f"{config.inbox}/delivery-{index}")
        for query in job(spark, config):
            query.awaitTermination()
    return config


def _write_deliveries(
    df: DataFrame, staging_dir: str, fractions: Sequence[float]
) -> list[str]:
    """Write random splits of ``df`` and return the non-empty ones' paths. Empty input produces one empty delivery."""
    delivery_index = sum(
        ((col("lot") >= bound).cast("int") for bound in accumulate(fractions[:-1])),
        lit(0),
    )
    assigned_df = (
        df.withColumn("lot", rand(seed=0))
        .withColumn("delivery", delivery_index)
        .drop("lot")
    )
    assigned_df.write.partitionBy("delivery").parquet(staging_dir)
    delivery_dirs = [
        f"{staging_dir}/{name}"
        for name in list_folder(df.sparkSession, staging_dir)
        if name.startswith("delivery=")
    ]
    if not delivery_dirs:
        delivery_dirs = [f"{staging_dir}/delivery=0"]
        df.write.parquet(delivery_dirs[0])
    return delivery_dirs
