"""Language-agnostic text quality signals that distinguish prose from low-quality content."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskpanel.llm.words import TokenizedTexts, to_byte_buffer, find_runs

# ASCII character classes, each measured as a fraction of the text. Lowercase letters and all other bytes are the rest.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": ".,;:?",
    "symbols": "!#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
    "spaces": " \t",
}
_WORD_RATIO_SIGNALS = (
    "short_words",
    "long_words",
    "doubled_words",
    "commonest_word",
    "repeated_words",
    "repeated_phrases",
)
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 24
_PHRASE_WORDS = 3

SIGNALS = (*_CHARACTER_CLASSES, *_WORD_RATIO_SIGNALS, "brevity")


def text_signals(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word count of each text and a matrix with one row of ``SIGNALS`` per text, all between 0 and 1."""
    words = TokenizedTexts(texts)
    word_ratios = (
        np.column_stack(_count_word_signals(words))
        / np.maximum(words.counts, 1)[:, None]
    )
    return words.counts, np.column_stack(
        [_compute_character_ratios(texts), word_ratios, 1 / np.sqrt(1 + words.counts)]
    )


def _compute_character_ratios(texts: pa.Array) -> np.ndarray:
    n_classes = len(_CHARACTER_CLASSES) + 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        byte_to_class[list(characters.encode())] = class_id
    data, offsets = to_byte_buffer(texts)
    sizes = np.diff(offsets)
    bins = np.repeat(np.arange(len(texts)) * n_classes, sizes) + byte_to_class[data]
    return (
        np.bincount(bins, minlength=len(texts) * n_classes).reshape(-1, n_classes)[
            :, 1:
        ]
        / np.maximum(sizes, 1)[:, None]
    )


def _count_word_signals(words: TokenizedTexts) -> list[np.ndarray]:
    """Return the per-text word counts for each signal in ``_WORD_RATIO_SIGNALS``."""

    def count_per_text(selection: np.ndarray) -> np.ndarray:
        return np.bincount(words.owner[selection], minlength=len(words.counts))

    def find_sorted_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return find_runs(
            np.sort(words.owner << 32 | values.astype(np.uint32)), words.owner
        )

    lengths = pc.binary_length(words.values).to_numpy()
    codes = words.values.dictionary_encode().indices.to_numpy()
    starts, stops = find_sorted_runs(codes)
    max_repeats = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_repeats, words.owner[starts], stops - starts - 1)
    return [
        count_per_text(lengths <= _SHORT_WORD_BYTES),
        count_per_text(lengths >= _LONG_WORD_BYTES),
        words.counts - count_per_text(find_runs(codes, words.owner)[0]),
        max_repeats,
        words.counts - count_per_text(starts),
        words.counts
        - count_per_text(find_sorted_runs(words.ngram_hashes(_PHRASE_WORDS))[0]),
    ]
