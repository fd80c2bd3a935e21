"""Detect duplicate and highly correlated attributes by comparing all pairs in a single pass.

In SQL, ten thousand pairs would need that many aggregates, or that many rows per statement. A few matrix products per
batch give the same sums, and each task emits one partial aggregate whose size depends only on the number of attributes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from riskpanel.functions.numbers import quoted

# Pickle this module by value with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A centred sum of squares below this fraction of the raw sum has lost too much precision and is recomputed.
_MIN_VARIANCE_RATIO = 1e-4


class _PairwiseMoments(NamedTuple):
    """Moments of attribute pairs ``(a, b)`` over the rows where both are present. Squares and products are centred."""

    both: np.ndarray
    only_one: np.ndarray
    equal: np.ndarray
    mean_a: np.ndarray
    mean_b: np.ndarray
    squares_a: np.ndarray
    squares_b: np.ndarray
    products: np.ndarray
    low_a: np.ndarray
    low_b: np.ndarray
    high_a: np.ndarray
    high_b: np.ndarray


def compute_pairwise_stats(
    statements: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return ``both_present``, ``one_present``, ``equal_values`` and ``correlation`` for each pair of attributes.

    ``attribute_a`` sorts before ``attribute_b``. Null, NaN and infinite values count as missing. The Pearson
    correlation uses the rows where both are present, and is null if either attribute is constant on those rows.
    """
    names = sorted(attributes)

    def finalize_stats(partials: pa.Table) -> pa.Table:
        a = partials["a"][0].as_py()
        stacked = (
            partials["moments"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(partials), -1, len(names))
        )
        merged = _merge_moments(stacked[:, :, a + 1 :])
        has_variance = (merged.low_a < merged.high_a) & (merged.low_b < merged.high_b)
        correlation = merged.products / np.where(
            has_variance, np.sqrt(merged.squares_a) * np.sqrt(merged.squares_b), 1
        )
        counts = {
            "both_present": merged.both,
            "one_present": merged.only_one,
            "equal_values": merged.equal,
        }
        return pa.table(
            {
                "attribute_a": pa.repeat(names[a], len(has_variance)),
                "attribute_b": pa.array(names[a + 1 :], pa.string()),
                **{name: count.astype(np.int64) for name, count in counts.items()},
                "correlation": pa.array(
                    np.clip(correlation, -1, 1), mask=~has_variance
                ),
            }
        )

    partials_df = statements.select(*map(quoted, names)).mapInArrow(
        _compute_partition_moments, "a long, moments array<double>"
    )
    count_fields = "both_present long, one_present long, equal_values long"
    schema = (
        f"attribute_a string, attribute_b string, {count_fields}, correlation double"
    )
    return partials_df.groupBy("a").applyInArrow(finalize_stats, schema)


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's moments as one row per attribute, covering all of that attribute's pairs."""
    acc: list[_PairwiseMoments] = []
    for batch in batches:
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        acc = [
            _merge_moments(
                np.array([*acc, _compute_moments(values.astype(np.float64))])
            )
        ]
    for moments in acc:
        rows = np.stack(moments, axis=1).reshape(len(moments.both), -1)
        yield pa.record_batch({"a": np.arange(len(rows)), "moments": list(rows)})


def _compute_moments(values: np.ndarray) -> _PairwiseMoments:
    present = np.isfinite(values)
    n_cols = values.shape[1]
    low = np.full((n_cols, n_cols), np.inf)
    high = np.full((n_cols, n_cols), -np.inf)
    equal = np.zeros((n_cols, n_cols))
    medians = np.zeros(n_cols)
    for a in np.flatnonzero(present.any(axis=0)):
        row_idx = np.flatnonzero(present[:, a])
        sorted_idx = row_idx[np.argsort(values[row_idx, a])]
        values_a = values[sorted_idx, a]
        pair_mask = present[sorted_idx]
        has_overlap = pair_mask.any(axis=0)
        low[a, has_overlap], high[a, has_overlap] = (
            values_a[pair_mask.argmax(axis=0)][has_overlap],
            values_a[-1 - pair_mask[::-1].argmax(axis=0)][has_overlap],
        )
        equal[a], medians[a] = (
            np.count_nonzero(values[sorted_idx] == values_a[:, None], axis=0),
            values_a[len(values_a) // 2],
        )

    indicators = present.astype(np.float64)
    shifted = np.where(present, values - medians, 0)
    both = indicators.T @ indicators
    sums = shifted.T @ indicators
    raw_squares = (shifted**2).T @ indicators
    offsets = sums / np.maximum(both, 1)
    squares = np.maximum(raw_squares - sums * offsets, 0)
    products = shifted.T @ shifted - sums * offsets.T
    for a, b in zip(
        *np.nonzero((low < high) & (squares < _MIN_VARIANCE_RATIO * raw_squares))
    ):
        pair = values[:, [a, b]][present[:, a] & present[:, b]]
        values_a, values_b = (pair - pair.mean(axis=0)).T
        squares[a, b], products[a, b], products[b, a] = (
            values_a @ values_a,
            values_a @ values_b,
            values_a @ values_b,
        )
    means = offsets + medians[:, None]
    counts = indicators.sum(axis=0)
    only_one = counts[:, None] + counts - 2 * both
    return _PairwiseMoments(
        both,
        only_one,
        equal,
        means,
        means.T,
        squares,
        squares.T,
        products,
        low,
        low.T,
        high,
        high.T,
    )


def _merge_moments(stacked: np.ndarray) -> _PairwiseMoments:
    """Merge partial moments stacked along the first axis, using the parallel algorithm of Chan, Golub and LeVeque."""
    partials = _PairwiseMoments(*stacked.swapaxes(0, 1))
    both = partials.both.sum(axis=0)
    weights = partials.both / np.maximum(both, 1)
    mean_a = (weights * partials.mean_a).sum(axis=0)
    mean_b = (weights * partials.mean_b).sum(axis=0)
    delta_a = partials.mean_a - mean_a
    delta_b = partials.mean_b - mean_b
    return _PairwiseMoments(
        both,
        partials.only_one.sum(axis=0),
        partials.equal.sum(axis=0),
        mean_a,
        mean_b,
        (partials.squares_a + partials.both * delta_a**2).sum(axis=0),
        (partials.squares_b + partials.both * delta_b**2).sum(axis=0),
        (partials.products + partials.both * delta_a * delta_b).sum(axis=0),
        partials.low_a.min(axis=0),
        partials.low_b.min(axis=0),
        partials.high_a.max(axis=0),
        partials.high_b.max(axis=0),
    )
