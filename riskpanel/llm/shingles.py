"""Build each document's set of word shingles, ordered by ascending document frequency.

A *token* encodes a shingle as a positive 64-bit integer: the top byte is its document frequency bucket and the
remaining bits are its hash. Sorting tokens therefore puts rare shingles first, in the same order for all documents.
Shingles that occur in only one document would sort first but can never match, so they count towards the set size and
are omitted from the token list.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from riskpanel.llm.blocks import TextBlocks, CountEncoder, shortened
from riskpanel.llm.documents import DOC_ID, TEXT
from riskpanel.llm.words import TokenizedTexts, to_list_array, counts_to_offsets

_FREQUENCY_BUCKETS_PER_DOUBLING = 3
_FREQUENCY_BUCKET_SHIFT = 56


def build_shingle_sets(
    blocks: TextBlocks, shingle_size: int, threshold: Fraction, merge_equivalent: bool
) -> DataFrame:
    """Return ``doc_id`` and the ``size``, sorted ``tokens`` and ``fingerprint`` of each document's shingle set.

    If less than ``threshold`` of a document's shingles occur elsewhere in the corpus, its prefix contains only unique
    shingles, so it gets no tokens and a null fingerprint. Sets with the same size and tokens are *equivalent*: they
    have the same similarity to any other set. With ``merge_equivalent``, equivalent sets that also meet the threshold
    with each other share a fingerprint.
    """
    hash_bytes, (numerator, denominator) = (
        blocks.mark_bytes,
        threshold.as_integer_ratio(),
    )

    def compute_fingerprint(hashes: np.ndarray, tokens: np.ndarray) -> bytes | None:
        can_merge = (
            merge_equivalent
            and len(tokens) * (numerator + denominator) >= 2 * len(hashes) * numerator
        )
        return (
            xxhash.xxh3_128_digest(tokens if can_merge else hashes, len(hashes))
            if len(tokens)
            else None
        )

    def build_block_sets(rows: pa.Table, lookup_buckets: CountEncoder) -> pa.Table:
        hashes, doc_idx = _hash_distinct_shingles(rows[TEXT], shingle_size)
        buckets = lookup_buckets(shortened(hashes, hash_bytes))
        sizes, n_shared = (
            np.bincount(indices, minlength=len(rows))
            for indices in (doc_idx, doc_idx[buckets > 0])
        )
        is_candidate = (n_shared > 0) & (n_shared * denominator >= sizes * numerator)
        token_mask = (buckets > 0) & is_candidate[doc_idx]
        tokens = buckets[token_mask].astype(np.int64) << _FREQUENCY_BUCKET_SHIFT | (
            hashes[token_mask] >> np.uint64(8)
        ).astype(np.int64)
        _sort_within_groups(tokens, n_shared * is_candidate)
        fingerprints = map(
            compute_fingerprint,
            _iter_groups(hashes, sizes),
            _iter_groups(tokens, n_shared * is_candidate),
        )
        return pa.table(
            {
                DOC_ID: rows[DOC_ID],
                "size": sizes,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "tokens": to_list_array(tokens, n_shared * is_candidate),
            }
        )

    return blocks.apply_with_totals(
        lambda rows: shortened(
            _hash_distinct_shingles(rows[TEXT], shingle_size)[0], hash_bytes
        ),
        lambda doc_freq: np.minimum(
            np.ceil(_FREQUENCY_BUCKETS_PER_DOUBLING * np.log2(doc_freq)), 127
        ),
        build_block_sets,
        f"{DOC_ID} long, size long, fingerprint binary, tokens array<long>",
    )


def frequency_upper_bound(token: Column) -> Column:
    """Return an upper bound on the document frequency of the token's shingle."""
    return F.pow(
        2.0,
        shiftright(token, _FREQUENCY_BUCKET_SHIFT) / _FREQUENCY_BUCKETS_PER_DOUBLING,
    )


def _hash_distinct_shingles(
    texts: pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the index of the text each hash belongs to."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    is_shingle_start = (
        words.remaining() >= np.minimum(words.counts, shingle_size)[words.owner]
    )
    hashes = words.ngram_hashes(shingle_size)[is_shingle_start]
    doc_idx = words.owner[is_shingle_start]
    _sort_within_groups(hashes, np.bincount(doc_idx))
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    return hashes[is_first], doc_idx[is_first]


def _sort_within_groups(values: np.ndarray, counts: np.ndarray) -> None:
    for group in _iter_groups(values, counts):
        group.sort()


def _iter_groups(values: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    return (
        values[start:stop]
        for start, stop in pairwise(counts_to_offsets(counts).tolist())
    )
