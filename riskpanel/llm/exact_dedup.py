"""Exact deduplication by tree-merging sorted runs of digests, using only DataFrame functions.

Each input partition becomes a run of entries sorted by digest, with one entry per distinct text. The leading bits of a
digest determine its root partition. In each shuffle round, a run sends every entry to whichever of its ``fan_in``
partner partitions matches the entry's root in one more digit, and each partition merges the entries it receives. Every
digest is thus aggregated along its own binomial tree, which avoids skew: partitions stay balanced at every level, and a
text with billions of duplicates reaches its root as ``fan_in`` entries. The texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    replace,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    xxhash64,
)

from riskpanel.llm.documents import DOC_ID, TEXT, WHITESPACE, doc_id, sanitized_text
from riskpanel.llm.staging import materialize
from riskpanel.session import get_shuffle_partitions

# Guard against digest collisions: entries are merged only if a second, independent hash (witness) also matches.
_DEDUP_KEY = ("digest", "witness")


def without_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace characters from the text."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text)


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as a lowercase hex string."""
    return sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_whitespace,
    digest: Callable[[Column], Column] = sha256,
    fan_in: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the hex ``digest`` for each row of ``docs``.

    Texts are duplicates if they are identical after normalization. They are matched by digest and verified with a
    second, independent hash that includes their length. Each group keeps the text with the most code points, breaking
    ties by smallest id.

    Null texts are treated as empty, and empty texts are duplicates of each other. Null ids rank last in ties. Duplicate
    rows each count towards the group size and get the same result. Empty input returns no rows.
    """
    if fan_in < 2 or fan_in & (fan_in - 1):
        raise ValueError("fan_in must be a power of two")
    width = 1 << (get_shuffle_partitions(docs.sparkSession) - 1).bit_length()
    entries = materialize(
        _build_digest_entries(docs, normalize, digest, width), "digests"
    )

    rank = struct(
        (-col("length")).alias("brevity"), isnull(DOC_ID).alias("nameless"), DOC_ID
    )
    leaf_runs = _merge_entries(
        entries.select("run", *_DEDUP_KEY, rank.alias("keeper"), lit(1).alias("copies"))
    )
    duplicate_groups = (
        _tree_merge_runs(leaf_runs, width, fan_in).filter("copies > 1").drop("run")
    )

    # Join back per source run to avoid skew: the rows of a large group stay as evenly distributed as in the input.
    groups_by_run = leaf_runs.select("run", *_DEDUP_KEY).join(
        duplicate_groups, list(_DEDUP_KEY)
    )
    best_rank = coalesce("keeper", rank)
    return entries.join(groups_by_run, ["run", *_DEDUP_KEY], "left").select(
        DOC_ID,
        best_rank[DOC_ID].alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        (best_rank == rank).alias("kept"),
        lower(F.hex("digest")).alias("digest"),
    )


def _build_digest_entries(
    docs: DataFrame,
    normalize: Callable[[Column], Column],
    digest: Callable[[Column], Column],
    width: int,
) -> DataFrame:
    texts = docs.select(doc_id(), sanitized_text())
    normalized = texts.select(
        DOC_ID, length(TEXT).alias("length"), normalize(col(TEXT)).alias("normal")
    )
    return normalized.select(
        DOC_ID,
        "length",
        unhex(digest(col("normal"))).alias("digest"),
        xxhash64(octet_length("normal"), "normal").alias("witness"),
        (spark_partition_id() % width).alias("run"),
    )


def _tree_merge_runs(runs: DataFrame, width: int, fan_in: int) -> DataFrame:
    """Shuffle and merge runs until every entry is in the root partition determined by its digest."""
    digest_prefix = conv(F.hex(substring("digest", 1, 4)), 16, 10).cast("long")
    stride = 1
    while stride < width:
        digit_mask = (fan_in - 1) * stride & (width - 1)
        target_run = (
            col("run")
            .bitwiseAND(~digit_mask)
            .bitwiseOR(digest_prefix.bitwiseAND(digit_mask))
            .cast("int")
        )
        shuffled = runs.withColumn("run", target_run).repartitionById(width, "run")
        runs = _merge_entries(shuffled.sortWithinPartitions("run", *_DEDUP_KEY))
        stride *= fan_in
    return runs


def _merge_entries(entries: DataFrame) -> DataFrame:
    """Aggregate to one entry per run and text. Spark takes a struct minimum by sort aggregation, a single-pass merge."""
    return entries.groupBy("run", *_DEDUP_KEY).agg(
        F.min("keeper").alias("keeper"), F.sum("copies").alias("copies")
    )
