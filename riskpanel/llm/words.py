"""Vectorized tokenization and hashing of Arrow text batches within a task, avoiding per-word Python loops."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskpanel.llm.documents import TEXT

# Intermediate arrays use about 30 times as much memory as the input text.
SLICE_BYTES = 2 << 20

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace into one flat array of words.

    The words of text ``t`` are ``values[bounds[t]:bounds[t + 1]]``. ``owner`` maps each word to the index of its text.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        token_lists = pc.ascii_split_whitespace(to_contiguous_array(texts))
        tokens = token_lists.flatten()
        is_non_empty = pc.binary_length(tokens).to_numpy() > 0
        self.values = tokens.filter(is_non_empty)
        self.owner = pc.list_parent_indices(token_lists).to_numpy()[is_non_empty]
        self.counts = np.bincount(self.owner, minlength=len(texts))
        self.bounds = counts_to_offsets(self.counts)

    def __len__(self) -> int:
        return len(self.values)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return self.bounds[1:][self.owner] - np.arange(len(self))

    def ngram_hashes(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of the ``size``-word n-gram starting at each word, truncated at the end of its text."""
        encoded = self.values.dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        positions = np.arange(len(self)) + self.owner * (size - 1)
        padded = np.zeros(len(self) + (len(self.counts) + 1) * (size - 1), np.uint64)
        padded[positions] = hashes[encoded.indices.to_numpy()]
        sums = np.zeros(len(padded) - size + 1, np.uint64)
        for offset in range(size):
            sums *= _GOLDEN_RATIO_64
            sums += padded[offset : offset + len(sums)]
        return splitmix64(sums[positions])

    def joined(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Join each range of words into a space-separated string."""
        return join_words(
            self.values.take(expand_ranges(starts, stops - starts)), stops - starts
        )


def join_words(words: pa.Array, counts: np.ndarray) -> pa.Array:
    """Join consecutive groups of words into space-separated strings, with group sizes given by ``counts``."""
    return pc.binary_join(to_list_array(words, counts), pa.scalar(" ", words.type))


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices holding about ``SLICE_BYTES`` of text each. A single text is never split, even if larger."""
    for batch in batches:
        for start, stop in split_by_size(
            pc.binary_length(batch[TEXT]).to_numpy(), SLICE_BYTES
        ):
            yield batch.slice(start, stop - start)


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges, each exceeding ``target_size`` by at most the size of its last item."""
    _, starts = np.unique(
        counts_to_offsets(sizes)[:-1] // target_size, return_index=True
    )
    return pairwise([*starts.tolist(), len(sizes)])


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their ``len(texts) + 1`` offsets. Nulls are not supported."""
    texts = to_contiguous_array(texts).cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of :func:`to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists, with list lengths given by ``counts``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def to_contiguous_array(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a table or batch column as a single array, combining chunks if needed."""
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + count)``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def sum_overlapping_ranges(
    starts: np.ndarray, stops: np.ndarray, size: int, weights: np.ndarray | None = None
) -> np.ndarray:
    """Sum the ``weights`` of the ranges covering each position below ``size``. Weights default to 1."""
    return np.cumsum(
        np.bincount(starts, weights, size + 1) - np.bincount(stops, weights, size + 1)
    )[:size]


def find_runs(
    labels: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of the runs of equal labels within each group."""
    is_boundary = np.ones(len(labels) + 1, bool)
    is_boundary[1:-1] = (labels[1:] != labels[:-1]) | (group_ids[1:] != group_ids[:-1])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:]


def find_true_runs(
    mask: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of the runs of true values within each group."""
    starts, stops = find_runs(mask, group_ids)
    return starts[mask[starts]], stops[mask[starts]]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on all 64 input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
