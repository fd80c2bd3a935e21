"""Unigram tokenizer: a vocabulary of scored pieces and batched Viterbi segmentation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskpanel.llm.words import to_list_array, from_byte_buffer, to_byte_buffer

SPACE_MARKER = "▁"

# Penalty for an out-of-vocabulary character, relative to the score of the least likely piece.
_FALLBACK_PENALTY = 10.0
# Maximum segment length for the vectorized search. Longer segments are rare and would leave the arrays nearly empty.
_LOCKSTEP_BYTES = 48


class DoubleArrayTrie:
    """Byte trie rooted at 0. The child of ``node`` is ``base[node] + byte``, valid if ``check[child] == node``."""

    def __init__(self, values: Mapping[bytes, int]) -> None:
        size = 256 * 2 + sum(map(len, values))
        occupied = bytearray(b"\1" * 256).ljust(size, b"\0")
        slots: dict[int, tuple[int, int, int]] = {}
        first_free = used_end = 256
        stack = [(0, -1, 0, sorted(values))]
        while stack:
            node, parent, depth, keys = stack.pop()
            longer_keys = (key for key in keys if len(key) > depth)
            children = {
                byte: list(group)
                for byte, group in groupby(longer_keys, lambda key: key[depth])
            }
            occupied.extend(bytes(max(0, used_end + 512 - len(occupied))))
            first_free = occupied.find(0, first_free)
            base = _find_free_base(
                occupied,
                list(children),
                first_free if len(children) == 1 else used_end - 256,
            )
            for byte, group in children.items():
                occupied[base + byte] = 1
                used_end = max(used_end, base + byte + 1)
                stack.append((base + byte, node, depth + 1, group))
            slots[node] = (
                base,
                parent,
                values[keys[0]] if keys and len(keys[0]) == depth else -1,
            )
        table = np.full((used_end + 256, 3), -1, np.int32)
        table[list(slots)] = list(slots.values())
        self.base, self.check, self.value = np.ascontiguousarray(table.T)


class Vocabulary:
    """Pieces and their log scores, indexed by token ID.

    The byte fallback pieces ``<0x00>`` to ``<0xFF>`` are required. IDs in ``silent`` decode to an empty string.

    Text is prefixed with one space and is not normalized. ``SPACE_MARKER`` in a piece represents a space, while a
    literal marker in the text is encoded with byte fallback, so encoding is lossless.
    """

    def __init__(
        self, pieces: Sequence[str], scores: Sequence[float], silent: Sequence[int] = ()
    ) -> None:
        piece_to_id = {piece: i for i, piece in enumerate(pieces)}
        byte_ids = [piece_to_id.get(f"<0x{byte:02X}>") for byte in range(256)]
        if None in byte_ids:
            raise ValueError("the vocabulary lacks the 256 pieces of byte fallback")
        special_pieces = dict.fromkeys(silent, b"") | {
            i: bytes([byte]) for byte, i in enumerate(byte_ids)
        }
        piece_bytes = [
            special_pieces.get(i, piece.replace(SPACE_MARKER, " ").encode())
            for i, piece in enumerate(pieces)
        ]
        normal_pieces = {
            token: i for i, token in enumerate(piece_bytes) if i not in special_pieces
        }

        self.trie = DoubleArrayTrie(normal_pieces)
        self.spellings = pa.array(piece_bytes, pa.binary())
        self.lengths = np.array([len(token) for token in piece_bytes])
        self.byte_ids = np.array(byte_ids, np.int32)
        self.is_byte = np.isin(np.arange(len(pieces)), byte_ids)

        # Append a sentinel score for ID -1, which the trie returns for non-terminal nodes.
        self.scores = np.append(np.asarray(scores, np.float64), -np.inf)
        is_continuation_byte = np.arange(256) >> 6 == 0b10
        fallback_score = (
            self.scores[list(normal_pieces.values())].min(initial=0) - _FALLBACK_PENALTY
        )
        self.scores[byte_ids] = np.where(is_continuation_byte, 0, fallback_score)

        self.inseparable = np.tile(is_continuation_byte, (256, 1))
        for first, second in {
            pair for token in normal_pieces for pair in zip(token, token[1:])
        }:
            self.inseparable[first, second] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of the highest-scoring segmentation of each text. Empty text has no tokens.

        Every segmentation has a boundary between two bytes that are not adjacent in any piece. Texts are split at those
        positions, which include the start of most words, and each distinct segment is searched only once.
        """
        data, offsets = to_byte_buffer(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.inseparable.ravel()[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = from_byte_buffer(data, boundaries).dictionary_encode()

        is_long = pc.binary_length(segments.dictionary).to_numpy() > _LOCKSTEP_BYTES
        short_paths = self._best_paths(
            *to_byte_buffer(segments.dictionary.filter(~is_long))
        )
        long_paths = [
            self._best_path(segment)
            for segment in segments.dictionary.filter(is_long).to_pylist()
        ]
        paths = pa.concat_arrays([short_paths, pa.array(long_paths, short_paths.type)])
        path_idx = (
            np.where(
                is_long, len(short_paths) + np.cumsum(is_long), np.cumsum(~is_long)
            )
            - 1
        )
        encoded = paths.take(path_idx[segments.indices.to_numpy()])
        return to_list_array(
            encoded.flatten(),
            np.diff(encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes, stripping one leading space. Unknown IDs are skipped."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.spellings))
            ),
            flat_ids,
            None,
        )
        pieces = to_list_array(
            self.spellings.take(valid_ids).fill_null(b""),
            pc.list_value_length(ids).fill_null(0).to_numpy(),
        )
        decoded = pc.binary_join(pieces, pa.scalar(b""))
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, ""),
            decoded,
        )

    def _best_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Run vectorized Viterbi over many segments. Each step traverses the trie from the same offset in each one."""
        best_scores = np.full(len(data) + 1, -np.inf)
        best_ids = np.zeros(len(data) + 1, np.int32)

        def relax(
            ends: np.ndarray, piece_ids: np.ndarray, prev_scores: np.ndarray
        ) -> None:
            totals = prev_scores + self.scores[piece_ids]
            improved = np.flatnonzero(totals > best_scores[ends])
            best_scores[ends[improved]], best_ids[ends[improved]] = (
                totals[improved],
                piece_ids[improved],
            )

        starts = offsets[:-1]
        stops = offsets[1:]
        prefix_scores = np.zeros(len(offsets) - 1)
        while starts.size:
            relax(starts + 1, self.byte_ids[data[starts]], prefix_scores)
            active = np.arange(len(starts))
            pos = starts
            node = np.zeros(len(starts), np.int32)
            while active.size:
                child = self.trie.base[node] + data.take(pos, mode="clip")
                matched = np.flatnonzero(
                    (self.trie.check[child] == node) & (pos < stops[active])
                )
                active = active[matched]
                pos = pos[matched] + 1
                node = child[matched]
                relax(pos, self.trie.value[node], prefix_scores[active])
            unfinished = starts + 1 < stops
            starts = starts[unfinished] + 1
            stops = stops[unfinished]
            prefix_scores = best_scores[starts]

        on_path = np.zeros(len(data) + 1, bool)
        starts, pos = offsets[:-1], offsets[1:]
        while pos.size:
            on_path[pos] = True
            pos = pos - self.lengths[best_ids[pos]]
            starts, pos = starts[pos > starts], pos[pos > starts]
        return to_list_array(best_ids[on_path], np.diff(np.cumsum(on_path)[offsets]))

    def _best_path(self, segment: bytes) -> list[int]:
        """Run Viterbi on a single segment of any length."""
        base, check, value = (
            memoryview(array)
            for array in (self.trie.base, self.trie.check, self.trie.value)
        )
        scores, byte_ids, lengths = (
            memoryview(array) for array in (self.scores, self.byte_ids, self.lengths)
        )
        best_scores = [0.0] + [-np.inf] * len(segment)
        best_ids = [0] * (len(segment) + 1)

        def relax(end: int, piece_id: int, prev_score: float) -> None:
            if prev_score + scores[piece_id] > best_scores[end]:
                best_scores[end], best_ids[end] = (
                    prev_score + scores[piece_id],
                    piece_id,
                )

        for start, byte in enumerate(segment):
            relax(start + 1, byte_ids[byte], best_scores[start])
            node, pos = 0, start
            while (
                pos < len(segment) and check[child := base[node] + segment[pos]] == node
            ):
                node, pos = child, pos + 1
                relax(pos, value[node], best_scores[start])

        path, pos = [], len(segment)
        while pos:
            path.append(best_ids[pos])
            pos -= lengths[best_ids[pos]]
        return path[::-1]


def _find_free_base(occupied: bytearray, labels: list[int], start: int) -> int:
    """Return the first base with a free slot for each of the sorted ``labels``, or 0 for a leaf.

    The search for the first label's slot begins at ``start``.
    """
    if not labels:
        return 0
    slot = occupied.find(0, start)
    while any(occupied[slot - labels[0] + label] for label in labels):
        slot = occupied.find(0, slot + 1)
    return slot - labels[0]
