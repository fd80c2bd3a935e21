"""Walking decision trees over a batch of rows inside a task.

As SQL, an ensemble would be thousands of nested ``CASE`` expressions, too many to compile; as joins, it would shuffle
every customer once per tree and level. With arrays, all rows of a batch descend all trees one level at a time.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Tasks receive this module with their closure, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows times trees that are walked at once, chosen so that the working arrays stay in the processor's cache.
_CELLS_PER_BLOCK = 1 << 18


class Forest:
    """Whole trees of one or more models as flat arrays, ordered by model and tree number."""

    def __init__(self, nodes: pa.Table, features: Sequence[str]) -> None:
        nodes = nodes.sort_by(
            [(name, "ascending") for name in ("model_id", "tree_no", "node_no")]
        )
        node_no = nodes["node_no"].to_numpy()
        kind = nodes["node_kind"].to_numpy()
        self.roots = np.flatnonzero(node_no == 0)
        self.block_rows = max(
            16, _CELLS_PER_BLOCK // max(1, len(self.roots), len(features))
        )
        self.model_id = nodes["model_id"].to_numpy()[self.roots]
        self.tree_no = nodes["tree_no"].to_numpy()[self.roots]
        self.is_split = kind != "leaf"
        self.is_category = kind == "category"
        self.feature_names = pa.array(features, pa.string())
        self.feature = (
            pc.index_in(nodes["feature"], self.feature_names).fill_null(0).to_numpy()
        )
        self.threshold = nodes["threshold"].to_numpy()
        self.leaf_value = nodes["leaf_value"].to_numpy().astype(np.float64)

        tree = np.cumsum(node_no == 0)
        addresses = _pack_int32_pairs(tree, node_no)
        children = [
            _pack_int32_pairs(tree, nodes[side].to_numpy())
            for side in ("left_no", "right_no")
        ]
        if not all(
            np.isin(child[self.is_split], addresses).all() for child in children
        ):
            raise ValueError("a split names a child that its tree does not have")
        self.left, self.right = (
            np.searchsorted(addresses, child).astype(np.int32) for child in children
        )

        codes = nodes["left_codes"].combine_chunks()
        self.left_codes = np.sort(
            _pack_int32_pairs(
                pc.list_parent_indices(codes).to_numpy(), codes.flatten().to_numpy()
            )
        )

    def steps(
        self, rows: np.ndarray, roots: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Level by level, the walks that go on, each numbered by its row and then its tree, with split and child."""
        node = np.tile(roots, len(rows))
        walks = np.arange(len(node))
        while (going := np.flatnonzero(self.is_split[node])).size:
            walks, split = walks[going], node[going]
            goes_left = self._goes_left(
                split, rows[walks // len(roots), self.feature[split]]
            )
            node = np.where(goes_left, self.left[split], self.right[split])
            yield walks, split, node

    def leaf_values(self, rows: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """For each row and given tree, the value of the leaf that the row reaches."""
        node = np.tile(roots, len(rows))
        for walks, _, child in self.steps(rows, roots):
            node[walks] = child
        return self.leaf_value[node].reshape(len(rows), len(roots))

    def leaf_sums(self, rows: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """For each row and ``(model_id, trees)``, the sum of the leaves reached in that many first trees."""
        sums = np.zeros((len(rows), len(stops)))
        for model_id in np.unique(stops[:, 0]):
            wanted = stops[:, 0] == model_id
            own = (self.model_id == model_id) & (self.tree_no < stops[wanted, 1].max())
            running = np.hstack(
                [
                    np.zeros((len(rows), 1)),
                    np.cumsum(self.leaf_values(rows, self.roots[own]), axis=1),
                ]
            )
            sums[:, wanted] = running[
                :, np.searchsorted(self.tree_no[own], stops[wanted, 1])
            ]
        return sums

    def own_leaf_sums(
        self, rows: np.ndarray, stops: np.ndarray, model_ids: np.ndarray
    ) -> np.ndarray:
        """As :meth:`leaf_sums`, but in one column: each row walks only the trees of the stop of its own model."""
        sums = np.zeros((len(rows), 1))
        for stop in stops:
            sums[model_ids == stop[0]] = self.leaf_sums(
                rows[model_ids == stop[0]], stop[None]
            )
        return sums

    def step_credits(self, visits: np.ndarray) -> np.ndarray:
        """For each node, how much higher the mean leaf value of its visitors is than that of its parent's."""
        levels = [self.roots[self.is_split[self.roots]]]
        while levels[-1].size:
            children = np.append(self.left[levels[-1]], self.right[levels[-1]])
            levels.append(children[self.is_split[children]])
        visits, worth, credits = (
            visits.copy(),
            self.leaf_value.copy(),
            np.zeros(len(visits)),
        )
        for splits in reversed(levels):
            left = self.left[splits]
            right = self.right[splits]
            visits[splits] = visits[left] + visits[right]
            gap = (worth[left] - worth[right]) / np.maximum(visits[splits], 1)
            credits[left], credits[right] = gap * visits[right], -gap * visits[left]
            worth[splits] = np.where(
                visits[left] > 0, worth[left] - credits[left], worth[right]
            )
        return credits

    def _goes_left(self, split: np.ndarray, value: np.ndarray) -> np.ndarray:
        goes_left = value < self.threshold[split]
        by_code = np.flatnonzero(self.is_category[split])
        code = np.clip(
            value[by_code].astype(np.float64), -(2**31), 2**31 - 1
        ).astype(np.int32)
        asked = _pack_int32_pairs(split[by_code], code)
        listed = np.searchsorted(self.left_codes, asked, "right") > np.searchsorted(
            self.left_codes, asked
        )
        goes_left[by_code] = listed & (code == value[by_code])
        return goes_left


def add_leaf_sums(
    batches: Iterator[pa.RecordBatch],
    forest: Forest,
    stops: np.ndarray,
    own_model: str | None,
) -> Iterator[pa.RecordBatch]:
    """Replace each batch's last column, the feature arrays, by arrays of leaf sums."""
    for block, rows in _iter_feature_blocks(batches, forest):
        if own_model is None:
            sums = forest.leaf_sums(rows, stops)
        else:
            sums = forest.own_leaf_sums(rows, stops, block[own_model].to_numpy())
        offsets = np.arange(len(block) + 1, dtype=np.int32) * sums.shape[1]
        yield block.set_column(
            block.num_columns - 1,
            "leaf_sums",
            pa.ListArray.from_arrays(offsets, sums.ravel()),
        )


def count_visits(
    batches: Iterator[pa.RecordBatch], forest: Forest
) -> Iterator[pa.RecordBatch]:
    """How many of the task's rows step into each ``node``."""
    visits = np.zeros(len(forest.is_split), np.int64)
    for _, rows in _iter_feature_blocks(batches, forest):
        for _, _, child in forest.steps(rows, forest.roots):
            np.add.at(visits, child, 1)
    yield pa.record_batch(
        {"node": np.flatnonzero(visits), "visits": visits[visits > 0]}
    )


def credit_features(
    batches: Iterator[pa.RecordBatch],
    forest: Forest,
    credits: np.ndarray,
    kinds: Mapping[int, str],
) -> Iterator[pa.RecordBatch]:
    """Per row, kind of model and feature on the row's paths: its value, and its credits averaged over the models."""
    names, models = np.unique(
        np.array(list(kinds.values()), object), return_counts=True
    )
    kind_of_tree = np.searchsorted(
        names, [kinds[model_id] for model_id in forest.model_id]
    )
    for block, rows in _iter_feature_blocks(batches, forest):
        shape = (len(rows), len(names), rows.shape[1])
        totals = np.zeros(shape)
        used = np.zeros(shape, bool)
        for walks, split, child in forest.steps(rows, forest.roots):
            row, tree = np.divmod(walks, len(forest.roots))
            cells = np.ravel_multi_index(
                (row, kind_of_tree[tree], forest.feature[split]), shape
            )
            np.add.at(totals.ravel(), cells, credits[child])
            used.ravel()[cells] = True
        row, kind, feature = np.nonzero(used)
        yield pa.record_batch(
            {
                block.schema.names[0]: block[0].take(row),
                "model_kind": pa.array(names, pa.string()).take(kind),
                "feature": forest.feature_names.take(feature),
                "feature_value": rows[row, feature].astype(np.float64),
                "contribution": totals[used] / models[kind],
            }
        )


def _iter_feature_blocks(
    batches: Iterator[pa.RecordBatch], forest: Forest
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """A few rows at a time, with their last column as a matrix."""
    for batch in batches:
        for start in range(0, len(batch), forest.block_rows):
            block = batch.slice(start, forest.block_rows)
            yield block, _to_matrix(block.columns[-1])


def _to_matrix(arrays: pa.Array) -> np.ndarray:
    values = arrays.flatten().to_numpy()
    return values.reshape(len(arrays), len(values) // len(arrays))


def _pack_int32_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Two 32-bit integers as one that sorts like the pair."""
    return (high.astype(np.int64) << 32) + low
