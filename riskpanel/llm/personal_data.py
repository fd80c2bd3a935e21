"""Detect and mask PII in a single projection of built-in DataFrame functions, with no shuffle or Python UDF.

Spark's regex functions return matches but not their offsets. Splitting the text on the same pattern gives the gaps
between matches: their lengths determine the offsets, and their ends provide the context around each match.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    upper,
    when,
)

from riskpanel.llm.documents import DOC_ID, TEXT, doc_id, sanitized_text
from riskpanel.llm.recognizers import RECOGNIZERS, Recognizer

CONTEXT_CHARACTERS = 40
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.15

_SCAN_CHUNK_SIZE = 128
_PAGE_CHARACTERS = 256


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, the detected ``spans`` and the ``masked`` text (spans replaced by ``<KIND>``) for each row.

    Each span has a ``kind``, zero-based ``start`` and exclusive ``end`` offsets in code points, and a ``score`` of at
    least ``min_score``. Spans are ordered by recognizer, then start. Each recognizer takes its leftmost non-overlapping
    matches; a match that fails validation is dropped without retrying its substrings. Spans of different kinds may
    overlap.

    Null text is treated as empty and has no spans. Texts are never truncated. Rows are processed independently, so
    duplicate rows and null ids need no special handling. Empty input returns no rows.
    """
    text = col(TEXT)
    cue_cols = {
        cue: f"cue_{i}"
        for i, cue in enumerate(dict.fromkeys(rec.cue for rec in recognizers))
    }
    flagged = docs.select(doc_id(), sanitized_text()).withColumns(
        {name: text.rlike(cue) for cue, name in cue_cols.items()}
    )
    spans_by_kind = [
        when(col(cue_cols[rec.cue]), _find_scored_spans(text, rec))
        for rec in recognizers
    ]
    spans = F.filter(
        flatten(array_compact(F.array(*spans_by_kind))),
        lambda span: span["score"] >= min_score,
    )
    detected = flagged.select(DOC_ID, TEXT, spans.alias("spans"))
    return detected.select(
        DOC_ID, "spans", _mask_spans(text, col("spans")).alias("masked")
    )


def _find_scored_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a span for every match, or null if there are none. Invalid matches get a null score."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            left_context = F.right(gaps[i], lit(CONTEXT_CHARACTERS))
            context = concat_ws(
                " ", left_context, substring(gaps[i + 1], 1, CONTEXT_CHARACTERS)
            )
            return struct(
                lit(recognizer.kind).alias("kind"),
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                when(
                    recognizer.is_valid(matches[i]),
                    _score_with_context(context, recognizer),
                ).alias("score"),
            )

        offset_deltas = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return transform(_prefix_scan(offset_deltas, add), build_span)

    def locate_matches(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            _let(
                split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
            ),
        )

    return _let(regexp_extract_all(text, lit(recognizer.pattern), 0), locate_matches)


def _score_with_context(context: Column, recognizer: Recognizer) -> Column:
    score = lit(recognizer.score)
    for keywords, adjustment in (
        (recognizer.supporting, CONTEXT_BOOST),
        (recognizer.opposing, -CONTEXT_PENALTY),
    ):
        if keywords:
            has_keyword = context.rlike(
                rf"(?iU)\b(?:{'|'.join(map(re.escape, keywords))})\b"
            )
            score += when(has_keyword, adjustment).otherwise(0.0)
    return least(F.round(score, 6), lit(1.0))


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a ``<KIND>`` placeholder, skipping spans that earlier ones fully cover."""

    def join_segments(sorted_spans: Column, max_ends: Column, pages: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            gap = _paged_substring(pages, prev_end, span["start"])
            return when(
                span["end"] > prev_end,
                concat(gap, lit("<"), upper(span["kind"]), lit(">")),
            )

        return concat(
            array_join(transform(sorted_spans, build_segment), ""),
            substr(text, array_max(max_ends) + 1),
        )

    def build_masked_text(sorted_spans: Column) -> Column:
        ends = _prefix_scan(sorted_spans["end"], greatest)
        return _let(
            ends,
            lambda max_ends: _let(
                _split_into_pages(text),
                lambda pages: join_segments(sorted_spans, max_ends, pages),
            ),
        )

    def compare_spans(left: Column, right: Column) -> Column:
        start_diff = left["start"] - right["start"]
        return when(start_diff != 0, start_diff).otherwise(right["end"] - left["end"])

    return when(
        size(spans) > 0, _let(array_sort(spans, compare_spans), build_masked_text)
    ).otherwise(text)


def _split_into_pages(text: Column) -> Column:
    """Split the text into fixed-size pages. ``substring`` scans from the start, which is too slow to do per span."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARACTERS}}}"), 0)


def _paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Return the characters in ``[start, end)``, reading only the pages that contain them."""
    first_page, last_page = (
        (offset / _PAGE_CHARACTERS).cast("int") for offset in (start, end)
    )
    page_text = array_join(
        F.slice(pages, first_page + 1, last_page - first_page + 1), ""
    )
    return substring(page_text, start % _PAGE_CHARACTERS + 1, end - start)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of a non-empty array of non-negative integers.

    Appending to an array copies it, so the scan runs in chunks to keep the copies small.
    """

    def last_or_default(array: Column, default: Column) -> Column:
        return coalesce(try_element_at(array, lit(-1)), default)

    def scan(array: Column) -> Column:
        def append_chunk(acc: Column, start: Column) -> Column:
            def append_value(chunk: Column, value: Column) -> Column:
                return concat(
                    chunk,
                    F.array(
                        combine(
                            last_or_default(chunk, last_or_default(acc, lit(0))), value
                        )
                    ),
                )

            return concat(
                acc,
                aggregate(
                    F.slice(array, start, _SCAN_CHUNK_SIZE), empty_array, append_value
                ),
            )

        return aggregate(
            sequence(lit(1), size(array), lit(_SCAN_CHUNK_SIZE)),
            empty_array,
            append_chunk,
        )

    empty_array = F.array().cast("array<int>")
    return _let(values, scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; referencing it inside a lambda would re-evaluate it per element."""
    return transform(F.array(value), body)[0]
