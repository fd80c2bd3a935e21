"""Encode documents to SentencePiece token IDs and decode them back to text, without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskpanel.llm.documents import DOC_ID, TEXT, doc_id, sanitized_text
from riskpanel.llm.unigram import Vocabulary
from riskpanel.llm.words import counts_to_offsets, iter_text_slices

TOKEN_IDS = "token_ids"

_ENCODED_SCHEMA = f"{DOC_ID} long, n_tokens long, n_byte_tokens long, round_trip boolean, {TOKEN_IDS} array<int>"


def load_vocabulary(model_file: str) -> Vocabulary:
    """The pieces of a SentencePiece model with byte fallback. Only the submitting machine needs the file.

    The scores of a unigram model are log probabilities and are taken as they are. Those of a BPE model are whole
    numbers that merely rank its merges; its pieces, which are listed from frequent to rare, are scored by Zipf's law.
    The ids are then valid for that model, though not the ones that applying its merges would give.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    special_ids = [
        i
        for i in ids
        if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if np.array_equal(scores, np.rint(scores)):
        frequency = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(frequency / frequency.sum())
    return Vocabulary([model.id_to_piece(i) for i in ids], scores, special_ids)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``n_byte_tokens``, ``round_trip`` and ``token_ids``.

    ``round_trip`` is true if decoding the IDs reproduces the text. Ties between segmentations are broken by the longest
    last piece. Null or empty text has no tokens, and long text is not truncated. Rows are encoded independently, so
    duplicate rows and null IDs need no special handling. Empty input returns no rows.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            ids = vocabulary.encode(batch[TEXT])
            offsets = ids.offsets.to_numpy().astype(np.int64)
            yield pa.record_batch(
                {
                    DOC_ID: batch[DOC_ID],
                    "n_tokens": np.diff(offsets),
                    "n_byte_tokens": np.diff(
                        counts_to_offsets(vocabulary.is_byte[ids.values.to_numpy()])[
                            offsets
                        ]
                    ),
                    "round_trip": pc.equal(
                        vocabulary.decode(ids), batch[TEXT].cast(pa.binary())
                    ),
                    TOKEN_IDS: ids,
                }
            )

    return docs.select(doc_id(), sanitized_text()).mapInArrow(
        encode_batches, _ENCODED_SCHEMA
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``token_ids`` of each row, returning ``doc_id`` and ``text``.

    Null, unknown and control IDs decode to an empty string, as does a null list. Invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {DOC_ID: batch[DOC_ID], TEXT: vocabulary.decode(batch[TOKEN_IDS])}
            )

    token_ids_df = encoded.select(doc_id(), col(TOKEN_IDS).cast("array<long>"))
    return token_ids_df.mapInArrow(
        decode_batches, f"{DOC_ID} long, {TEXT} binary"
    ).select(DOC_ID, sanitized_text())
