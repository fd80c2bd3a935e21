"""Joins that handle arbitrarily skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from riskpanel.operators.bounded import MAX_BROADCAST_ROWS, fits_broadcast
from riskpanel.session import get_shuffle_partitions

_SALT = "_salt"


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_source_col: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner, left or semi join against a lookup table of any size that has few rows per key.

    Hashing ``salt_source_col`` distributes each key's rows across all partitions. Lookup rows are replicated only for
    the salt values that occur with their key, so rare keys add no replication overhead.
    """
    salted_df = df.withColumn(
        _SALT,
        pmod(xxhash64(salt_source_col), lit(get_shuffle_partitions(df.sparkSession))),
    )
    replicated_df = (
        salted_df.select(*keys, _SALT).distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_source_col: str,
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is small, otherwise :func:`salted_join`. ``lookup_df`` is read twice."""
    if fits_broadcast(lookup_df, max_rows):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, salt_source_col, how)
