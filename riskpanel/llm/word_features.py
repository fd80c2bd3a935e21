"""Hashed word features for language identification: affixes, character n-grams and lexicon membership."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskpanel.llm.words import TokenizedTexts, counts_to_offsets, to_byte_buffer

FEATURE_BITS = 18

# Sparse features in coordinate (COO) format: parallel arrays of word form indices and feature indices.
SparseFeatures = tuple[np.ndarray, np.ndarray]

_MAX_AFFIX_LENGTH = 4
_MAX_NGRAM_LENGTH = 3
_PREFIX, _SUFFIX, _LEXICON = (np.uint32(kind << 28) for kind in (1, 2, 3))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Lexicon:
    """Frequent word forms, each with a row of flags marking the languages in which it is frequent."""

    forms: pa.Array
    languages: np.ndarray


class NormalizedWords:
    """The words of a batch of texts, dictionary-encoded by normalized form (lowercased, letters only).

    Words without letters are dropped. For each remaining word, ``form_no`` is its index in ``forms``, ``owner`` is the
    index of its text, and ``place`` is its position among all words of that text.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        words = TokenizedTexts(texts)
        encoded = words.values.dictionary_encode()
        normalized = pc.utf8_lower(encoded.dictionary)
        has_non_letters = pc.invert(pc.utf8_is_alpha(normalized))
        letters_only = pc.replace_substring_regex(
            normalized.filter(has_non_letters), r"\PL+", ""
        )
        normalized = pc.replace_with_mask(normalized, has_non_letters, letters_only)
        forms = pc.if_else(
            pc.equal(normalized, ""), None, normalized
        ).dictionary_encode()
        form_idx = forms.indices.fill_null(-1).to_numpy()[encoded.indices.to_numpy()]
        valid_idx = np.flatnonzero(form_idx >= 0)
        self.forms = forms.dictionary
        self.form_no = form_idx[valid_idx]
        self.owner = words.owner[valid_idx]
        self.place = valid_idx - words.bounds[self.owner]


def extract_form_features(forms: pa.Array, lexicon: Lexicon) -> SparseFeatures:
    """Extract the hashed features of each word form. Every form must have at least one letter."""
    code_points = np.frombuffer(
        to_byte_buffer(forms)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(forms).to_numpy()
    offsets = counts_to_offsets(lengths)
    char_to_form = np.repeat(np.arange(len(forms)), lengths)
    remaining_chars = offsets[1:][char_to_form] - np.arange(len(code_points))

    features = []
    ngrams = np.zeros(len(code_points), np.uint32)
    for size in range(1, _MAX_AFFIX_LENGTH + 1):
        ngrams = (ngrams + np.roll(code_points, 1 - size)) * _HASH_MULTIPLIER
        ngrams ^= ngrams >> np.uint32(15)
        eligible_idx = np.flatnonzero(lengths >= size)
        features.append((eligible_idx, ngrams[offsets[eligible_idx]] ^ _PREFIX))
        features.append(
            (eligible_idx, ngrams[offsets[eligible_idx + 1] - size] ^ _SUFFIX)
        )
        if size <= _MAX_NGRAM_LENGTH:
            is_full_ngram = remaining_chars >= size
            features.append((char_to_form[is_full_ngram], ngrams[is_full_ngram]))

    lexicon_idx = pc.index_in(forms, lexicon.forms).fill_null(-1).to_numpy()
    matched_idx = np.flatnonzero(lexicon_idx >= 0)
    row_idx, language_idx = np.nonzero(lexicon.languages[lexicon_idx[matched_idx]])
    features.append((matched_idx[row_idx], language_idx.astype(np.uint32) ^ _LEXICON))

    form_idx, hashes = (np.concatenate(column) for column in zip(*features))
    return form_idx, (
        (hashes * _HASH_MULTIPLIER) >> np.uint32(32 - FEATURE_BITS)
    ).astype(np.intp)
