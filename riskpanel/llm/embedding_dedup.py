"""Exact cosine similarity self-join of embeddings using dual-tree traversal of cover trees.

The distinct vectors of each label are sorted for locality and split into cells of bounded size, and a cover tree is
built per cell. Spark groups the trees' root balls into a hierarchy and self-joins it level by level with equi-joins,
pruning pairs of balls that are too far apart to contain a match. The remaining tree pairs are traversed within tasks,
so no task has to hold all the vectors of a label.

Pruning is data-dependent: it is ineffective for uniformly distributed high-dimensional vectors, where the cost becomes
quadratic in the number of vectors per label, as for any exact metric method.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    hypot,
    isnotnull,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from riskpanel.llm.components import connected_components, local_connected_components
from riskpanel.llm.cover_tree import (
    SLACK,
    CoverTree,
    Ranges,
    build_tree_layout,
    cosine_to_distance,
    find_candidate_ranges,
    get_leaf_level,
)
from riskpanel.llm.staging import Materializer, scratch_tables, materialize
from riskpanel.llm.words import (
    to_contiguous_array,
    sum_overlapping_ranges,
    find_runs,
    expand_ranges,
)
from riskpanel.operators.ordering import with_row_number
from riskpanel.operators.skew import salted_join

VEC_ID = "vec_id"
TREE_SIZE = 1024

_SPACE = ["label", "dimensions"]
_FAN_OUT = 32
_TREES_PER_TILE_SIDE = 8
_SORTED_SIGNS = 32


def near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.98, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings``.

    Two rows are linked if they have the same ``label`` and the cosine similarity of their ``embedding``, in double
    precision, is at least ``threshold``; identical vectors always qualify. ``component_id`` is the smallest id in the
    connected component, and that row is kept. Links are counted per index range, so a group of duplicates is never
    expanded into all of its pairs.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros, or contains a null or
    non-finite value. Vectors of different lengths are never linked. Duplicate rows are linked to each other and get
    the same result. Empty input returns no rows.
    """
    with scratch_tables(embeddings.sparkSession, "cover-trees") as store:
        keyed = _with_vector_key(embeddings)
        points = _build_cover_trees(keyed, threshold, tree_size, store)
        tiles = _group_into_tiles(points, threshold, store)
        schema = "key string, node long, links long, reached long"
        tile_summaries = store(
            tiles.applyInArrow(lambda rows: _Tile(rows, threshold).summary(), schema)
        )

        components = connected_components(
            tile_summaries.select("node", "reached"), store
        )
        link_counts = tile_summaries.groupBy("key").agg(F.sum("links").alias("links"))
        vector_stats = (
            points.select("key", "node", "copies")
            .join(link_counts, "key", "left")
            .join(components, "node", "left")
        )
        members = salted_join(
            keyed.select(VEC_ID, "key"), vector_stats, ["key"], VEC_ID, "left"
        )
        n_links = coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0))
        component_id = coalesce("component", "node", VEC_ID)
        is_kept = component_id.eqNullSafe(col(VEC_ID))
        result = members.select(
            VEC_ID,
            n_links.alias("n_links"),
            component_id.alias("component_id"),
            is_kept.alias("kept"),
        )
        return materialize(result, "near-duplicate-vectors")


def similar_vectors(
    embeddings: DataFrame, threshold: float = 0.98, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return the pairs of distinct vectors that :func:`near_duplicate_vectors` links, with ``first`` < ``second``.

    Identical vectors are represented by their smallest id. The output is quadratic in the size of a near-duplicate group.
    """

    def find_tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _Tile(pa.Table.from_batches(batches), threshold).pairs()

    with scratch_tables(embeddings.sparkSession, "cover-trees") as store:
        tiles = _group_into_tiles(
            _build_cover_trees(
                _with_vector_key(embeddings), threshold, tree_size, store
            ),
            threshold,
            store,
        )
        return materialize(
            tiles.applyInArrow(find_tile_pairs, "first long, second long"),
            "similar-vectors",
        )


def _with_vector_key(embeddings: DataFrame) -> DataFrame:
    """Add ``key``, a 128-bit hash of the label and vector. It is null for rows that cannot be linked."""
    rows = embeddings.select(
        col(VEC_ID).cast("long"),
        col("label").cast("string"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        isnotnull(VEC_ID)
        & isnotnull("label")
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    hashes = (F.hex(xxhash64(lit(seed), "label", "vector")) for seed in range(2))
    return rows.withColumn("key", when(is_valid, concat_ws("-", *hashes)))


def _build_cover_trees(
    keyed: DataFrame, threshold: float, tree_size: int, store: Materializer
) -> DataFrame:
    """Return each distinct vector with its ``tree`` id, position (``place``), ``level`` and the tree's ``radius``."""
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must be a cosine")
    leaf_level = get_leaf_level(threshold)

    def build_tree(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        order, levels = build_tree_layout(_to_vector_matrix(rows), leaf_level)
        rows = rows.take(order).drop_columns("place")
        radius = CoverTree(_to_vector_matrix(rows), levels, leaf_level).radii[0][0]
        tree_columns = {
            "place": np.arange(len(rows)),
            "level": levels,
            "radius": np.full(len(rows), radius),
        }
        return pa.table({**dict(zip(rows.column_names, rows.columns)), **tree_columns})

    agg_exprs = [
        F.min(VEC_ID).alias("node"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    ]
    vectors = store(keyed.dropna(subset="key").groupBy("label", "key").agg(*agg_exprs))
    signs = transform(F.slice("vector", 1, _SORTED_SIGNS), lambda value: value > 0)
    with_sort_keys = vectors.withColumns({"dimensions": size("vector"), "signs": signs})
    numbered = with_row_number(
        with_sort_keys, "place", ["signs", "key"], _SPACE, start=0
    ).drop("signs")
    cells = numbered.withColumn("tree", expr(f"place div {tree_size}"))
    schema = (
        "label string, key string, node long, copies long, vector array<double>, dimensions int, tree long, "
        "place long, level long, radius double"
    )
    return store(cells.groupBy(*_SPACE, "tree").applyInArrow(build_tree, schema))


def _group_into_tiles(
    points: DataFrame, threshold: float, store: Materializer
) -> GroupedData:
    """Partition candidate tree pairs into square tiles, so that each shuffled tree is reused across several pairs."""
    roots = points.filter("place = 0").select(
        *_SPACE, col("tree").alias("ball"), _l2_normalize("vector"), "radius"
    )
    pairs = _find_candidate_ball_pairs(
        store(roots), cosine_to_distance(threshold), store
    )
    tile = struct(
        *(
            expr(f"{side} div {_TREES_PER_TILE_SIDE}").alias(side)
            for side in ("one", "other")
        )
    )
    endpoints = pairs.select(
        *_SPACE,
        tile.alias("tile"),
        "one",
        "other",
        explode(array("one", "other")).alias("tree"),
    )
    partners = collect_set(when(col("tree") == col("one"), col("other")))
    tile_trees = endpoints.groupBy(*_SPACE, "tile", "tree").agg(
        partners.alias("partners")
    )
    tile_points = points.drop("radius").join(tile_trees, [*_SPACE, "tree"])
    return tile_points.withColumn(
        "partners", when(col("place") == 0, col("partners"))
    ).groupBy(*_SPACE, "tile")


def _find_candidate_ball_pairs(
    balls: DataFrame, max_distance: float, store: Materializer
) -> DataFrame:
    """Return ball pairs (``one`` <= ``other``) that may contain points within ``max_distance``, recursing on parents."""
    if balls.filter("ball > 0").isEmpty():
        return balls.select(
            *_SPACE, col("ball").alias("one"), col("ball").alias("other")
        )
    siblings = sort_array(collect_list(struct("ball", "centre", "radius")))
    sibling_groups = balls.groupBy(
        *_SPACE, expr(f"ball div {_FAN_OUT}").alias("parent")
    ).agg(siblings.alias("children"))
    first_child = col("children")[0]
    radius = array_max(
        transform(
            "children",
            lambda child: _euclidean_distance(first_child, child) + child["radius"],
        )
    )
    parents = store(
        sibling_groups.withColumns(
            {"ball": col("parent"), "centre": first_child["centre"], "radius": radius}
        )
    )

    pairs = _find_candidate_ball_pairs(
        parents.drop("parent", "children"), max_distance, store
    )
    for side in ("one", "other"):
        children = parents.select(
            *_SPACE, col("ball").alias(side), col("children").alias(f"{side}_children")
        )
        pairs = pairs.join(children, [*_SPACE, side])
    child_pairs = pairs.withColumn("one", explode("one_children")).withColumn(
        "other", explode("other_children")
    )
    left, right = col("one"), col("other")
    within_distance = (
        _euclidean_distance(left, right) - left["radius"] - right["radius"]
        <= max_distance + SLACK
    )
    candidates = child_pairs.filter((left["ball"] <= right["ball"]) & within_distance)
    return candidates.select(
        *_SPACE, left["ball"].alias("one"), right["ball"].alias("other")
    )


def _l2_normalize(vector_col: str) -> Column:
    norm = aggregate(vector_col, lit(0.0), hypot)
    return zip_with(
        vector_col,
        array_repeat(norm, size(vector_col)),
        lambda value, divisor: value / divisor,
    ).alias("centre")


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = zip_with(
        left["centre"], right["centre"], lambda x, y: (x - y) * (x - y)
    )
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _to_vector_matrix(points: pa.Table) -> np.ndarray:
    return (
        to_contiguous_array(points["vector"])
        .flatten()
        .to_numpy()
        .reshape(len(points), -1)
    )


class _Tile:
    """The cover trees of one tile, processed within a task. Each root row lists the trees to compare its tree with."""

    def __init__(self, rows: pa.Table, threshold: float) -> None:
        self._rows = rows.sort_by([("tree", "ascending"), ("place", "ascending")])
        self._nodes = self._rows["node"].to_numpy()
        self._threshold = threshold

    def summary(self) -> pa.Table:
        """Return each linked point's count of linked rows (``links``) and local component representative (``reached``)."""
        num_points = len(self._nodes)
        copies = self._rows["copies"].to_numpy()
        cumulative_copies = np.append(0, np.cumsum(copies))
        link_counts = np.zeros(num_points)
        components = np.arange(num_points)
        for left, right, same_tree in self._close_ranges():
            for (starts, stops), (match_starts, match_stops) in [
                (left, right),
                (right, left),
            ][: 1 if same_tree else 2]:
                link_counts += sum_overlapping_ranges(
                    starts,
                    stops,
                    num_points,
                    cumulative_copies[match_stops] - cumulative_copies[match_starts],
                )
            is_self_pair = left[0] == right[0]
            link_counts -= copies * sum_overlapping_ranges(
                left[0][is_self_pair], left[1][is_self_pair], num_points
            )

            # To keep two fully linked ranges connected, one edge between them and a path along each range are enough.
            starts, stops = (np.concatenate(bounds) for bounds in zip(left, right))
            path_sources = np.flatnonzero(
                sum_overlapping_ranges(starts, stops - 1, num_points)
            )
            edges = np.append(left[0], path_sources), np.append(
                right[0], path_sources + 1
            )
            components = local_connected_components(
                components[edges[0]], components[edges[1]], num_points
            )[components]
        columns = {
            "links": link_counts.astype(np.int64),
            "reached": self._nodes[components],
        }
        return pa.table(
            {"key": self._rows["key"], "node": self._nodes, **columns}
        ).filter(link_counts > 0)

    def pairs(self) -> Iterator[pa.RecordBatch]:
        """Yield each pair of linked points exactly once."""
        for (
            (starts, stops),
            (match_starts, match_stops),
            same_tree,
        ) in self._close_ranges():
            match_starts, match_counts = (
                np.repeat(values, stops - starts)
                for values in (match_starts, match_stops - match_starts)
            )
            left_idx = np.repeat(expand_ranges(starts, stops - starts), match_counts)
            right_idx = expand_ranges(match_starts, match_counts)
            edges = self._nodes[
                np.stack([left_idx, right_idx])[
                    :, (left_idx < right_idx) | (not same_tree)
                ]
            ]
            yield pa.record_batch(
                {"first": edges.min(axis=0), "second": edges.max(axis=0)}
            )

    def _close_ranges(self) -> Iterator[tuple[Ranges, Ranges, bool]]:
        tree_ids = self._rows["tree"].to_numpy()
        leaf_level = get_leaf_level(self._threshold)
        trees = {}
        for start, stop in zip(*find_runs(tree_ids, tree_ids)):
            points = self._rows[start:stop]
            trees[tree_ids[start]] = start, CoverTree(
                _to_vector_matrix(points), points["level"].to_numpy(), leaf_level
            )
        for start, tree in trees.values():
            for partner_start, partner_tree in map(
                trees.get, self._rows["partners"][start].as_py()
            ):
                for left, right in find_candidate_ranges(
                    tree, partner_tree, self._threshold
                ):
                    if left[0].size:
                        left_ranges = (left[0] + start, left[1] + start)
                        right_ranges = (
                            right[0] + partner_start,
                            right[1] + partner_start,
                        )
                        yield left_ranges, right_ranges, tree is partner_tree
