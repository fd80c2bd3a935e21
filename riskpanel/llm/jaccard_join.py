"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Uses prefix filtering as in PPJoin+ (Xiao, Wang, Lin and Yu, 2008). With shingles ordered from rare to frequent, two
similar sets must share a shingle in their prefixes. Sets are joined on prefix shingles, and the candidate pairs are
pruned by the length and positional filters, deduplicated, pruned by the suffix filter and then verified once each.

Duplicate groups are never expanded into all of their pairs. Sets that differ in at most a few shingles unique to them
are merged before the join. Each set is then compared with one hub per prefix shingle, which connects most of a group
with a linear number of pairs, so the full join only has to pair sets that are not yet connected. Frequent shingles are
split into tiles of bounded size to limit skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from riskpanel.llm.blocks import BLOCK_BYTES, TextBlocks
from riskpanel.llm.components import connected_components
from riskpanel.llm.documents import DOC_ID
from riskpanel.llm.shingles import frequency_upper_bound, build_shingle_sets
from riskpanel.llm.staging import Materializer, scratch_tables, materialize
from riskpanel.operators.skew import salted_join
from riskpanel.session import get_shuffle_partitions

TILE_SIZE = 1000

_PAIR_COLUMNS = ["first", "second"]
_SUFFIX_FILTER_DEPTH = 2


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) for each row of ``docs``.

    ASCII letters are lowercased. A document's set contains its distinct shingles of ``shingle_size`` words, or the whole
    text if it is shorter. Two documents are linked if their Jaccard similarity is at least ``threshold``, compared
    without rounding.

    A text that is null or has no words has an empty set and no links. Rows that share an id count as a single graph
    node. A row with a null id takes the component of an identical set that has an id, and otherwise has none. Empty
    input returns no rows.
    """
    with scratch_tables(docs.sparkSession, "jaccard-join") as store:
        join = _JaccardJoin(
            TextBlocks.of(docs, block_bytes),
            shingle_size,
            threshold,
            tile,
            store,
            merge_twins=True,
        )
        hub_pairs = store(join.hub_pairs())
        components = connected_components(
            join.verified(hub_pairs).select(_PAIR_COLUMNS), store
        )
        remaining_pairs = store(
            join.pairs_across(components).join(hub_pairs, _PAIR_COLUMNS, "left_anti")
        )
        new_edges = (
            remaining_pairs
            if remaining_pairs.isEmpty()
            else store(join.verified(remaining_pairs).select(_PAIR_COLUMNS))
        )
        if not new_edges.isEmpty():
            components = connected_components(new_edges.union(components), store)
        return materialize(join.members(components, "component_id"), "near-duplicates")


def find_similar_pairs(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
    tile: int = TILE_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    Similarity is defined as in :func:`find_near_duplicate_groups`. A set is identified by its smallest document id. The
    first DataFrame has the set ids ``first`` and ``second`` and their ``similarity``; it is quadratic in the size of a
    near-duplicate group. The second has ``doc_id``, ``n_shingles`` and ``set_id``.
    """
    with scratch_tables(docs.sparkSession, "jaccard-join") as store:
        join = _JaccardJoin(
            TextBlocks.of(docs, block_bytes),
            shingle_size,
            threshold,
            tile,
            store,
            merge_twins=False,
        )
        empty_components = docs.sparkSession.range(0).select(
            col("id").alias("node"), col("id").alias("component")
        )
        similar_pairs = join.verified(store(join.pairs_across(empty_components)))
        return materialize(similar_pairs, "similar-sets"), materialize(
            join.members(empty_components, "set_id"), "set-members"
        )


class _JaccardJoin:
    """Stages of the similarity join over a corpus's distinct shingle sets, each of which is a graph ``node``."""

    def __init__(
        self,
        blocks: TextBlocks,
        shingle_size: int,
        threshold: float,
        tile: int,
        store: Materializer,
        merge_twins: bool,
    ) -> None:
        if shingle_size < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._tile = tile
        self._store = store
        self._documents = store(
            build_shingle_sets(blocks, shingle_size, self._threshold, merge_twins)
        )
        by_fingerprint = self._documents.dropna(subset=[DOC_ID, "fingerprint"]).groupBy(
            "fingerprint"
        )
        agg_exprs = (first(name).alias(name) for name in ("size", "tokens"))
        self._sets = store(by_fingerprint.agg(F.min(DOC_ID).alias("node"), *agg_exprs))

    def hub_pairs(self) -> DataFrame:
        """Pair each set with the hub of each of its prefix shingles: the set in which that shingle occurs earliest."""
        postings = self._postings(self._sets)
        hub_rank = struct(
            col("set.rest") / col("set.size"), bitwise_not("set.node"), "set"
        )
        hubs = postings.groupBy("token").agg(F.max(hub_rank)["set"].alias("hub"))
        candidates = self._with_token_facts(postings, hubs)
        return self._distinct_pairs(
            candidates.filter("set.node <> hub.node"), col("set"), col("hub")
        )

    def pairs_across(self, components: DataFrame) -> DataFrame:
        """Return all pairs that pass the prefix, length and positional filters and are not in the same component.

        For each shingle, the sets in its largest component are never joined with each other.
        """
        postings = self._postings(self._grouped(components))
        component_sizes = postings.groupBy("token", "set.component").count()
        token_stats = component_sizes.groupBy("token").agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            ceil(F.max("count") / self._tile).alias("inside_tiles"),
            ceil((F.sum("count") - F.max("count")) / self._tile).alias("outside_tiles"),
        )
        inside_tiles = col("inside_tiles")
        outside_tiles = col("outside_tiles")
        entries = self._store(
            self._with_token_facts(postings, token_stats.filter(outside_tiles > 0))
        )

        inside_largest = entries.filter("set.component = largest")
        outside_largest = entries.filter("set.component <> largest")
        candidates = self._tiled(
            outside_largest, outside_tiles, entries, inside_tiles + outside_tiles
        ).union(
            self._tiled(inside_largest, inside_tiles, outside_largest, outside_tiles)
        )
        return self._distinct_pairs(
            candidates.filter("small.component <> large.component"),
            col("small"),
            col("large"),
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with their ``similarity``. Joins are salted to spread hot keys."""
        threshold = self._threshold
        num_salts = get_shuffle_partitions(pairs.sparkSession)
        salted = pairs.withColumn(
            "salt", pmod(xxhash64(*_PAIR_COLUMNS), lit(num_salts))
        )
        join_keys = salted.select(
            explode(array(*_PAIR_COLUMNS)).alias("node"), "salt"
        ).distinct()
        replicated_sets = join_keys.join(self._sets, "node").select(
            "node", "salt", struct("size", "tokens")
        )
        for side in _PAIR_COLUMNS:
            salted = salted.join(
                replicated_sets.toDF(side, "salt", f"{side}_set"), [side, "salt"]
            )
        schema = "first long, second long, similarity double"
        return salted.mapInArrow(
            lambda batches: _verify_candidate_pairs(batches, threshold), schema
        )

    def members(self, components: DataFrame, output_col: str) -> DataFrame:
        """Return each document with its shingle count and, in ``output_col``, the smallest id in its component."""
        labels = self._grouped(components).select("fingerprint", "component")
        labelled = salted_join(
            self._documents.drop("tokens"), labels, ["fingerprint"], DOC_ID, "left"
        )
        return labelled.select(
            DOC_ID,
            col("size").alias("n_shingles"),
            coalesce("component", DOC_ID).alias(output_col),
        )

    def _grouped(self, components: DataFrame) -> DataFrame:
        return self._sets.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Return one posting per prefix ``token`` of each set. ``set.rest`` counts the tokens from that one onwards."""
        min_overlap = expr(
            f"(size * {self._threshold.numerator} - 1) div {self._threshold.denominator} + 1"
        )
        prefix = F.slice("tokens", 1, (size("tokens") - min_overlap + 1).cast("int"))
        metadata_cols = [
            name for name in ("size", "node", "component") if name in sets.columns
        ]
        prefixes = sets.select(
            *metadata_cols, size("tokens").alias("listed"), prefix.alias("prefix")
        )
        exploded = prefixes.select(
            *metadata_cols, "listed", posexplode("prefix").alias("place", "token")
        )
        return exploded.select(
            "token",
            struct(*metadata_cols, (col("listed") - col("place")).alias("rest")).alias(
                "set"
            ),
        )

    def _with_token_facts(
        self, postings: DataFrame, token_attrs: DataFrame
    ) -> DataFrame:
        """Join per-token attributes to the postings, salting each token in proportion to its frequency."""
        num_salts = ceil(frequency_upper_bound(col("token")) / self._tile)
        replicated_attrs = token_attrs.withColumn(
            "piece", explode(sequence(lit(0), num_salts - 1))
        )
        salted_postings = postings.withColumn(
            "piece", pmod(xxhash64("set.node"), num_salts)
        )
        return salted_postings.join(replicated_attrs, ["token", "piece"]).drop("piece")

    def _tiled(
        self,
        smaller: DataFrame,
        grid_rows: Column,
        larger: DataFrame,
        grid_columns: Column,
    ) -> DataFrame:
        """Join postings on their token over a grid of tiles. The smaller set of a pair can use a shorter prefix."""

        def assign_tiles(
            num_buckets: Column, num_replicas: Column, aliases: tuple[str, str]
        ) -> list[Column]:
            replica_id = explode(sequence(lit(0), num_replicas - 1))
            return [
                pmod(xxhash64("set.node"), num_buckets).alias(aliases[0]),
                replica_id.alias(aliases[1]),
            ]

        indexed = smaller.filter(self._may_reach(col("set.rest"), 2 * col("set.size")))
        left = indexed.select(
            "token",
            col("set").alias("small"),
            *assign_tiles(grid_rows, grid_columns, ("row", "column")),
        )
        right = larger.select(
            "token",
            col("set").alias("large"),
            *assign_tiles(grid_columns, grid_rows, ("column", "row")),
        )
        return (
            left.join(right, ["token", "row", "column"])
            .filter("small < large")
            .select("small", "large")
        )

    def _distinct_pairs(
        self, candidates: DataFrame, one: Column, other: Column
    ) -> DataFrame:
        """Apply the length and positional filters and deduplicate. A similar pair passes both at its first common token."""
        sizes = (one["size"], other["size"])
        nodes = (one["node"], other["node"])
        length_filter = (
            least(*sizes) * self._threshold.denominator
            >= greatest(*sizes) * self._threshold.numerator
        )
        positional_filter = self._may_reach(
            least(one["rest"], other["rest"]), one["size"] + other["size"]
        )
        return (
            candidates.filter(length_filter & positional_filter)
            .select(least(*nodes), greatest(*nodes))
            .toDF(*_PAIR_COLUMNS)
            .distinct()
        )

    def _may_reach(self, overlap: Column, size_sum: Column) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap.cast("long") * (numerator + denominator) >= size_sum * numerator


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    numerator, denominator = threshold.as_integer_ratio()
    for batch in batches:
        sets = [batch[f"{side}_set"] for side in _PAIR_COLUMNS]
        size_sum = sum(set_array.field("size").to_numpy() for set_array in sets)
        min_overlap = -(-size_sum * numerator // (numerator + denominator))
        tokens = (
            set_array.field("tokens").to_numpy(zero_copy_only=False)
            for set_array in sets
        )
        overlap = np.fromiter(
            map(overlap_if_enough, *tokens, min_overlap), np.int64, len(batch)
        )
        scored = batch.select(_PAIR_COLUMNS).append_column(
            "similarity", pa.array(overlap / (size_sum - overlap))
        )
        yield scored.filter(overlap >= min_overlap)


def overlap_if_enough(one: np.ndarray, other: np.ndarray, needed: int) -> int:
    """Return the intersection size of two sorted arrays, or 0 if the suffix filter proves it is below ``needed``."""
    if (
        _hamming_lower_bound(one, other, _SUFFIX_FILTER_DEPTH)
        > len(one) + len(other) - 2 * needed
    ):
        return 0
    return np.count_nonzero(other.take(other.searchsorted(one), mode="clip") == one)


def _hamming_lower_bound(one: np.ndarray, other: np.ndarray, depth: int) -> int:
    """Return a lower bound on the symmetric difference size, recursively splitting both arrays at ``other``'s median."""
    if not (depth and len(one) and len(other)):
        return abs(len(one) - len(other))
    middle = len(other) // 2
    split_idx = int(one.searchsorted(other[middle]))
    pivot_found = int(split_idx < len(one) and one[split_idx] == other[middle])
    left_bound = _hamming_lower_bound(one[:split_idx], other[:middle], depth - 1)
    return (
        left_bound
        + 1
        - pivot_found
        + _hamming_lower_bound(
            one[split_idx + pivot_found :], other[middle + 1 :], depth - 1
        )
    )
