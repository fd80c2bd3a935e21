"""Exact substring deduplication: remove passages repeated in a corpus, using Aho-Corasick matching.

1. *Generate candidates.* The minimizer of a window of words is its n-gram with the smallest hash. Identical windows
   have the same minimizer, and adjacent windows usually share one, so counting minimizers finds all candidates cheaply.
2. *Verify.* Windows in the candidate passages are counted by a 128-bit digest of their text. Confirmed duplicates are
   split into window-length phrases that together cover the passage.
3. *Match.* Phrases are sharded by the document blocks they can occur in. Each shard is compiled into automata, and each
   document is scanned only by the automata of its block. Neither the size of an automaton nor the number of automata
   per document grows with the corpus.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from riskpanel.llm.blocks import BLOCK, BLOCK_BYTES, TextBlocks, CountEncoder, shortened
from riskpanel.llm.documents import DOC_ID, TEXT
from riskpanel.llm.words import (
    TokenizedTexts,
    to_list_array,
    counts_to_offsets,
    split_by_size,
    join_words,
    sum_overlapping_ranges,
    to_byte_buffer,
    expand_ranges,
    find_true_runs,
)

_PASSAGES = f"{BLOCK} int, {TEXT} string"
_CLEANED = f"{DOC_ID} long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, {TEXT} string"

# An automaton uses about 60 bytes of memory per phrase character.
_AUTOMATON_CHARACTERS = 3 << 19
_DIGEST_BYTES = 16


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove repeated passages from each document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word ranges and the remaining ``text`` for each row.

    A word is removed if it is part of ``window`` consecutive words that also occur at any other position in the input,
    including in the same document. All occurrences are removed, even the first. The remaining words are joined by
    single spaces. Ranges are zero-based, end-exclusive word indices.

    Null text has no words, and nothing is removed from text shorter than the window. All windows of a duplicate row
    count as repeated. IDs are passed through and may be null. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    blocks = TextBlocks.of(docs, block_bytes)
    phrases = _verify_repeated_phrases(_find_candidate_passages(blocks, window), window)
    shards = blocks.grouped(blocks.rows).cogroup(blocks.grouped(phrases))
    return shards.applyInArrow(
        lambda rows, phrase_rows: _remove_phrases(rows, phrase_rows[TEXT], window),
        _CLEANED,
    )


def _find_candidate_passages(blocks: TextBlocks, window: int) -> TextBlocks:
    """Find runs of windows whose minimizer occurs more than once.

    At most two copies of a passage are kept per block, which is enough to detect a duplicate.
    """
    to_fingerprints = partial(shortened, width=blocks.mark_bytes)

    def compute_fingerprints(rows: pa.Table) -> np.ndarray:
        return to_fingerprints(
            _Minimizers(TokenizedTexts(rows[TEXT]), window).occurrences()
        )

    def extract_passages(rows: pa.Table, is_repeated: CountEncoder) -> pa.Table:
        words = TokenizedTexts(rows[TEXT])
        minimizers = _Minimizers(words, window)
        runs = pc.run_end_encode(minimizers.of_window)
        flags = np.repeat(
            is_repeated(to_fingerprints(runs.values.to_numpy())),
            np.diff(runs.run_ends, prepend=0),
        )
        starts, stops = find_true_runs(minimizers.is_window & (flags > 0), words.owner)
        passage_counts = words.joined(starts, stops + window - 1).value_counts()
        copies = np.minimum(passage_counts.field("counts").to_numpy(), 2)
        return _to_block_table(
            rows,
            passage_counts.field("values").take(
                np.repeat(np.arange(len(copies)), copies)
            ),
        )

    return replace(
        blocks,
        rows=blocks.apply_with_totals(
            compute_fingerprints, lambda total: total > 1, extract_passages, _PASSAGES
        ),
    )


def _verify_repeated_phrases(candidates: TextBlocks, window: int) -> DataFrame:
    """Return, for each block, repeated windows that cover all of its repeated passages.

    Only false positives (windows that occur once) are sent back to the blocks.
    """

    def extract_phrases(rows: pa.Table, is_unique: CountEncoder) -> pa.Table:
        words = TokenizedTexts(rows[TEXT])
        is_repeated = words.remaining() >= window
        is_repeated[is_repeated] = (
            is_unique(_compute_window_digests(words, window)) == 0
        )
        starts, stops = find_true_runs(is_repeated, words.owner)
        n_phrases = (stops - starts + 2 * window - 2) // window
        strided_starts = np.repeat(starts, n_phrases) + window * expand_ranges(
            np.zeros_like(n_phrases), n_phrases
        )
        phrase_starts = np.minimum(strided_starts, np.repeat(stops - 1, n_phrases))
        return _to_block_table(
            rows, words.joined(phrase_starts, phrase_starts + window).unique()
        )

    return candidates.apply_with_totals(
        lambda rows: _compute_window_digests(TokenizedTexts(rows[TEXT]), window),
        lambda total: total == 1,
        extract_phrases,
        _PASSAGES,
    )


class _Minimizers:
    """Per-word arrays: whether a full window starts at the word, and that window's minimum n-gram hash."""

    def __init__(self, words: TokenizedTexts, window: int) -> None:
        self._choices = (window + 1) // 2
        self._ngrams = words.ngram_hashes(window - self._choices + 1)
        self.is_window = words.remaining() >= window
        self.of_window = (
            _sliding_window_reduce(np.minimum, self._ngrams, self._choices)
            * self.is_window
        )

    def occurrences(self) -> np.ndarray:
        """Return the n-gram hash at each position that is the minimizer of some window, including ties."""
        max_minimizers = _sliding_window_reduce(
            np.maximum, self.of_window[::-1], self._choices
        )[::-1]
        return self._ngrams[self._ngrams == max_minimizers]


def _sliding_window_reduce(
    ufunc: np.ufunc, values: np.ndarray, size: int
) -> np.ndarray:
    """Compute the minimum or maximum of the ``size`` values starting at each position, doubling the span each pass."""
    values, span = values.copy(), 1
    while span < size:
        step = min(span, size - span)
        values[:-step] = ufunc(values[:-step], values[step:])
        span += step
    return values


def _compute_window_digests(words: TokenizedTexts, window: int) -> np.ndarray:
    """Return a 128-bit digest of the text of each full window."""
    text_bytes = to_byte_buffer(join_words(words.values, np.array([len(words)])))[
        0
    ].tobytes()
    offsets = counts_to_offsets(pc.binary_length(words.values).to_numpy() + 1)
    window_starts = np.flatnonzero(words.remaining() >= window)
    byte_ranges = zip(
        offsets[window_starts].tolist(), (offsets[window_starts + window] - 1).tolist()
    )
    digests = b"".join(
        [xxhash.xxh3_128_digest(text_bytes[start:stop]) for start, stop in byte_ranges]
    )
    return np.frombuffer(digests, np.uint8).reshape(-1, _DIGEST_BYTES)


def _to_block_table(rows: pa.Table, texts: pa.Array) -> pa.Table:
    return pa.table({BLOCK: pa.repeat(rows[BLOCK][0], len(texts)), TEXT: texts})


def _remove_phrases(rows: pa.Table, phrases: pa.ChunkedArray, window: int) -> pa.Table:
    words = TokenizedTexts(rows[TEXT])
    ends = _find_phrase_ends(words, phrases)
    is_removed = sum_overlapping_ranges(ends - window, ends, len(words)) > 0
    n_removed = np.bincount(words.owner[is_removed], minlength=len(rows))
    starts, stops = find_true_runs(is_removed, words.owner)
    doc_idx = words.owner[starts]
    ranges = pa.StructArray.from_arrays(
        [starts - words.bounds[doc_idx], stops - words.bounds[doc_idx]],
        ["start", "end"],
    )
    return pa.table(
        {
            DOC_ID: rows[DOC_ID],
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed": to_list_array(ranges, np.bincount(doc_idx, minlength=len(rows))),
            TEXT: join_words(
                words.values.filter(~is_removed), words.counts - n_removed
            ),
        }
    )


def _find_phrase_ends(words: TokenizedTexts, phrases: pa.ChunkedArray) -> np.ndarray:
    """Return the exclusive end word index of each phrase match.

    Phrases and texts are padded with spaces so that only whole words match.
    """
    offsets = counts_to_offsets(pc.utf8_length(words.values).to_numpy() + 1)
    texts = list(
        zip(
            offsets[words.bounds].tolist(),
            join_words(words.values, words.counts).to_pylist(),
        )
    )
    ends: list[int] = []
    for start, stop in split_by_size(
        pc.utf8_length(phrases).to_numpy(), _AUTOMATON_CHARACTERS
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for phrase in phrases[start:stop].to_pylist():
            automaton.add_word(f" {phrase} ")
        automaton.make_automaton()
        ends += [
            offset + end
            for offset, text in texts
            for end, _ in automaton.iter(f" {text} ")
        ]
    return np.searchsorted(offsets, np.array(ends, np.int64))
