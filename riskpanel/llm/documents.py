"""Corpus columns required by the operators, and helpers for filtering and deduplicating documents.

Each operator first selects the columns it needs, so extra columns are ignored regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from riskpanel.llm.staging import materialize

DOC_ID = "doc_id"
TEXT = "text"

WHITESPACE = " \t\n\x0b\x0c\r"

# Each bitmap word and its index take 16 bytes, so this caps the broadcast at 16 MB.
_MAX_BROADCAST_WORDS = 1 << 20


def doc_id() -> Column:
    """Return the document id cast to long."""
    return col(DOC_ID).cast("long").alias(DOC_ID)


def sanitized_text() -> Column:
    """Return the document text, mapping null to an empty string and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(col(TEXT).cast("string")), lit("")).alias(TEXT)


def filter_by_ids(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose id appears in ``chosen``. Null ids never match.

    The ids are stored as a bitmap of 64-bit words. Up to a million words (67 million dense ids) are broadcast to avoid
    shuffling the documents. Larger bitmaps use a shuffle hash join, which avoids sorting the documents.
    """
    word_index, mask = _bitmap_word_and_mask(col(DOC_ID))
    bitmap = materialize(
        chosen.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits")),
        "chosen-ids",
    )
    word_index, mask = _bitmap_word_and_mask(docs[DOC_ID])
    join_condition = (word_index == bitmap["word"]) & (
        mask.bitwiseAND(bitmap["bits"]) != 0
    )
    join_hint = (
        "broadcast" if bitmap.count() <= _MAX_BROADCAST_WORDS else "shuffle_hash"
    )
    return docs.join(bitmap.hint(join_hint), join_condition, "left_semi")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Keep one row per (id, text) pair. The text is shuffled only if there are duplicate ids."""
    if docs.groupBy(DOC_ID).count().filter("count > 1").isEmpty():
        return docs
    dedup_window = Window.partitionBy(DOC_ID, xxhash64(TEXT)).orderBy(DOC_ID)
    ranked = docs.select(
        struct("*").alias("row"), row_number().over(dedup_window).alias("place")
    )
    return ranked.filter("place = 1").select("row.*")


def _bitmap_word_and_mask(id_col: Column) -> tuple[Column, Column]:
    long_id = id_col.cast("long")
    return shiftright(long_id, 6), call_function(
        "shiftleft", lit(1).cast("long"), long_id.bitwiseAND(63).cast("int")
    )
