"""Skew-aware partitioning of statements by customer.

Nearly all histories consist of about a dozen statements, each in a different file. Map-side aggregation would only
inflate the shuffle, so the raw rows are shuffled once and all later steps run within partitions. A pooled account is a
hot key that may hold a large share of all statements. The same scan and shuffle spread it across all tasks using salted
IDs. It then follows a separate branch, where it is numbered by a distributed sort and aggregated through partial
aggregates. Both branches produce the same results.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    isnull,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from riskpanel.operators.measures import POSITION
from riskpanel.operators.ordering import with_row_number
from riskpanel.operators.skew import lookup_join
from riskpanel.session import get_shuffle_partitions
from riskpanel.spec import CUSTOMER, DATE, LOAD_SEQ, STATEMENT_COUNT
from riskpanel.workspace import checkpoint_dataframe

POOLED_SIZE_SETTING = "spark.riskpanel.pooledAccountRows"
DEFAULT_POOLED_SIZE = 10_000

# Any account outside the largest 10,000 holds under 1/10,000 of the statements, which a single task can handle.
MAX_POOLED_ACCOUNTS = 10_000

# A task holds aggregation buffers, sorted profiles and feature rows at once: about 300 MB for this many statements.
STATEMENTS_PER_TASK = 50_000
_MAX_TASKS = 200_000

# Expected number of sampled rows for an account at the pooled size threshold.
_SIGHTINGS = 200

_ACCOUNT = "_pooled_account"
_KEYS = [CUSTOMER, DATE, LOAD_SEQ]


@dataclass(frozen=True)
class SizeEstimate:
    """The pooled accounts (hot keys) and the approximate total statement count of all other customers.

    The estimate only determines each account's branch and the partition count; every statement is processed regardless.
    """

    pooled_accounts: list[str]
    ordinary_statements: float

    @classmethod
    def of(cls, statements: DataFrame) -> SizeEstimate:
        """Count a sample of the id column. An account is pooled from ``spark.riskpanel.pooledAccountRows`` rows on."""
        threshold = int(
            statements.sparkSession.conf.get(
                POOLED_SIZE_SETTING, str(DEFAULT_POOLED_SIZE)
            )
        )
        sample_threshold = min(threshold, _SIGHTINGS)
        counts = (
            statements.select(CUSTOMER)
            .sample(fraction=sample_threshold / threshold, seed=0)
            .rollup(CUSTOMER)
            .count()
        )
        top_counts = (
            counts.filter(col("count") >= sample_threshold)
            .orderBy(desc("count"))
            .limit(1 + MAX_POOLED_ACCOUNTS)
        )
        pooled_counts = dict(top_counts.collect())
        total_sampled = pooled_counts.pop(None, 0)
        return cls(
            list(pooled_counts),
            (total_sampled - sum(pooled_counts.values()))
            * threshold
            / sample_threshold,
        )


@dataclass(frozen=True)
class Histories:
    """Valid statements, split into a branch for ordinary customers and one for pooled accounts, if there are any.

    ``pooled_keys`` holds the key columns of the pooled statements, read directly from the input to bypass the shuffle.
    """

    ordinary: DataFrame
    pooled: DataFrame | None = None
    pooled_keys: DataFrame | None = None

    @classmethod
    def of(cls, statements: DataFrame, customers: DataFrame | None = None) -> Histories:
        """Build the histories of all customers, or only of those in ``customers``."""
        estimate = SizeEstimate.of(statements)
        if customers is not None:
            customer_ids = checkpoint_dataframe(customers.select(CUSTOMER).distinct())
            statements = lookup_join(
                statements, customer_ids, [CUSTOMER], LOAD_SEQ, "left_semi"
            )
        if not estimate.pooled_accounts:
            return cls(
                _repartition_by_customer(statements, estimate.ordinary_statements)
            )

        is_pooled = col(CUSTOMER).isin(estimate.pooled_accounts)
        salted_id = when(is_pooled, xxhash64(LOAD_SEQ).cast("string")).otherwise(
            col(CUSTOMER)
        )
        salted_df = statements.withColumns(
            {_ACCOUNT: when(is_pooled, col(CUSTOMER)), CUSTOMER: salted_id}
        )
        partitioned_df = _repartition_by_customer(
            salted_df, estimate.ordinary_statements
        )
        ordinary = _filter_without_pushdown(partitioned_df, isnull(_ACCOUNT))
        pooled = _filter_without_pushdown(
            partitioned_df, isnotnull(_ACCOUNT)
        ).withColumn(CUSTOMER, col(_ACCOUNT))
        return cls(
            ordinary.drop(_ACCOUNT),
            pooled.drop(_ACCOUNT),
            statements.filter(is_pooled).select(_KEYS),
        )

    def clustered(self) -> Histories:
        """Sort ordinary statements by customer within partitions to keep aggregation buffers in the CPU cache."""
        return replace(self, ordinary=self.ordinary.sortWithinPartitions(CUSTOMER))

    def numbered(self) -> Histories:
        """Add the 1-based ``history_position``, by date then load order, and the history length, ``s_2_count``."""
        ordered_window = Window.partitionBy(CUSTOMER).orderBy(DATE, LOAD_SEQ)
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ordinary = self.ordinary.withColumns(
            {
                POSITION: row_number().over(ordered_window).cast("bigint"),
                STATEMENT_COUNT: count("*").over(full_window),
            }
        )
        if self.pooled is None:
            return Histories(ordinary)
        positions_df = with_row_number(
            self.pooled_keys,
            POSITION,
            _KEYS[1:],
            [CUSTOMER],
            group_size=STATEMENT_COUNT,
        )
        return replace(
            self,
            ordinary=ordinary,
            pooled=self.pooled.join(positions_df.hint("merge"), _KEYS),
        )

    def apply(
        self, func: Callable[..., DataFrame] = lambda df: df, *others: Histories
    ) -> DataFrame:
        """Apply ``func`` to each branch, along with the matching branch of any ``others``, and union the results.

        ``func`` may group and join by customer, which adds no shuffle for ordinary customers. It must not apply a
        window function to a customer's statements or collect them into a list.
        """
        result = func(*(histories.ordinary for histories in (self, *others)))
        return (
            result
            if self.pooled is None
            else result.unionByName(
                func(*(histories.pooled for histories in (self, *others)))
            )
        )


def _filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows while blocking predicate pushdown, which would give each branch its own scan and shuffle."""
    return df.filter(when(spark_partition_id() >= 0, condition))


def _repartition_by_customer(statements: DataFrame, estimated_rows: float) -> DataFrame:
    """Repartition by customer, exceeding the session's shuffle partition count if the later aggregation would spill."""
    num_partitions = min(math.ceil(estimated_rows / STATEMENTS_PER_TASK), _MAX_TASKS)
    if num_partitions > get_shuffle_partitions(statements.sparkSession):
        return statements.repartition(num_partitions, CUSTOMER)
    return statements.repartition(CUSTOMER)
