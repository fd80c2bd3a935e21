"""Distributed lookup of corpus-wide n-gram counts for each document.

One row per n-gram would shuffle ten times the corpus size. Instead, documents are hash-partitioned into blocks of a few
megabytes. Each block pre-aggregates its truncated n-gram hashes (``marks``) and sends the counts as packed requests to
the shards that sum them; each shard responds for the hashes it was sent. A shard receives each hash at most once per
sender, so frequent n-grams do not cause skew.

On a very large corpus, an all-to-all exchange would degrade to one hash per message. Fan-out is therefore capped at a
few thousand, beyond which the shards form a butterfly network: each aggregates its input, forwards it to the next hop
and returns the responses along the same path. Two hops cover over 100 TB. The totals do not depend on the routing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from riskpanel.llm.documents import DOC_ID, TEXT, doc_id, sanitized_text
from riskpanel.llm.words import from_byte_buffer, to_byte_buffer
from riskpanel.session import get_shuffle_partitions

BLOCK = "block"
BLOCK_BYTES = 4 << 20

# Maps hashes (the rows of a byte matrix) to count codes: one byte per hash that summarizes its corpus-wide count.
CountEncoder = Callable[[np.ndarray], np.ndarray]

_BLOCKS_PER_SHARD = 2
_MAX_BLOCKS_PER_TASK = 32
_BYTES_PER_ROW = 64
_MAX_PARTNERS = 4096

_SHARD = "shard"
_SENDER = "sender"
_QUESTIONS = f"{_SHARD} int, marks binary, amounts binary, {_SENDER} int"
_ANSWERS = f"{_SENDER} int, marks binary, amounts binary"


@dataclass(frozen=True)
class TextBlocks:
    """Documents with a ``block`` id column, along with the number of blocks and the source corpus size in bytes."""

    rows: DataFrame
    count: int
    corpus_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> TextBlocks:
        """Assign documents to blocks by hash, so that no source or duplicate group is concentrated in one block."""
        texts = docs.select(doc_id(), sanitized_text())
        corpus_bytes = (
            texts.agg(F.sum(octet_length(TEXT) + _BYTES_PER_ROW)).first()[0] or 1
        )
        num_blocks = max(
            ceil(corpus_bytes / block_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        block_id = pmod(xxhash64(DOC_ID, TEXT), lit(num_blocks)).cast("int")
        return cls(texts.select(block_id.alias(BLOCK), "*"), num_blocks, corpus_bytes)

    @property
    def mark_bytes(self) -> int:
        """Hash width in bytes at which fewer than 0.1% of the corpus's distinct n-grams collide."""
        return min(8, max(4, ceil(self.corpus_bytes.bit_length() / 8) + 1))

    def grouped(self, rows: DataFrame, id_column: str = BLOCK) -> GroupedData:
        """Group by block or shard id. Ids are partitioned round-robin, as hashing so few per task would cause skew."""
        num_partitions = max(
            get_shuffle_partitions(rows.sparkSession),
            ceil(self.count / _MAX_BLOCKS_PER_TASK),
        )
        return rows.repartitionById(num_partitions, id_column).groupBy(id_column)

    def apply_with_totals(
        self,
        hash_fn: Callable[[pa.Table], np.ndarray],
        grade: Callable[[np.ndarray], np.ndarray],
        apply_fn: Callable[[pa.Table, CountEncoder], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count ``hash_fn`` hashes across all blocks, then call ``apply_fn`` with each block and a count code lookup.

        ``grade`` maps total counts to one-byte codes. Responses omit code 0, so it should be the common case.
        """
        hop = RoutingStep.first(ceil(self.count / _BLOCKS_PER_SHARD))

        def build_requests(rows: pa.Table) -> pa.Table:
            unique_hashes, inverse = _unique_hashes(hash_fn(rows))
            return hop.questions(rows[BLOCK][0], unique_hashes, np.bincount(inverse))

        def apply_to_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
            return apply_fn(rows, lambda marks: _lookup_count_codes(marks, responses))

        block_responses = self._answered(
            self.grouped(self.rows).applyInArrow(build_requests, _QUESTIONS), hop, grade
        )
        return (
            self.grouped(self.rows)
            .cogroup(block_responses)
            .applyInArrow(apply_to_block, schema)
        )

    def _answered(
        self,
        requests_df: DataFrame,
        hop: RoutingStep,
        grade: Callable[[np.ndarray], np.ndarray],
    ) -> GroupedData:
        """Return the count codes for the hashes requested on this hop, grouped by sender."""

        def respond(requests: pa.Table) -> pa.Table:
            hashes, counts, senders = hop.unpacked(requests)
            _, inverse = _unique_hashes(hashes)
            return _build_responses(
                senders,
                hashes,
                grade(np.bincount(inverse, counts)).astype(np.uint8)[inverse],
            )

        def forward_requests(requests: pa.Table) -> pa.Table:
            hashes, counts, _ = hop.unpacked(requests)
            unique_hashes, inverse = _unique_hashes(hashes)
            return hop.onward.questions(
                requests[_SHARD][0], unique_hashes, np.bincount(inverse, counts)
            )

        def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            hashes, _, senders = hop.unpacked(requests)
            return _build_responses(
                senders, hashes, _lookup_count_codes(hashes, responses)
            )

        shards = self.grouped(requests_df, _SHARD)
        if hop.is_last:
            return self.grouped(shards.applyInArrow(respond, _ANSWERS), _SENDER)
        next_hop_responses = self._answered(
            shards.applyInArrow(forward_requests, _QUESTIONS), hop.onward, grade
        )
        return self.grouped(
            shards.cogroup(next_hop_responses).applyInArrow(relay_responses, _ANSWERS),
            _SENDER,
        )


@dataclass(frozen=True)
class RoutingStep:
    """One butterfly network hop. It resolves one digit of the target shard id, derived from a hash's first bytes."""

    radix: int
    digits: int
    digit: int = 0

    @classmethod
    def first(cls, num_shards: int) -> RoutingStep:
        """Return the first hop of the shallowest network that connects at least ``num_shards`` shards."""
        digits = next(
            digits for digits in count(1) if _MAX_PARTNERS**digits >= num_shards
        )
        return cls(
            next(radix for radix in count(1) if radix**digits >= num_shards), digits
        )

    @property
    def is_last(self) -> bool:
        """Whether this is the final hop, after which all partial counts for a hash are on the same shard."""
        return self.digit == self.digits - 1

    @property
    def onward(self) -> RoutingStep:
        """The next hop."""
        return RoutingStep(self.radix, self.digits, self.digit + 1)

    def addresses(self, sender: int, marks: np.ndarray) -> np.ndarray:
        """Return the shard to which the sending block or shard routes each hash on this hop."""
        source = sender % self.radix**self.digits
        stride = self.radix**self.digit
        prefixes = (
            np.ascontiguousarray(marks[:, :4]).view(np.uint32).ravel().astype(np.int64)
        )
        return (
            source
            + (prefixes // stride % self.radix - source // stride % self.radix) * stride
        )

    def questions(
        self, sender: pa.Int32Scalar, marks: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Pack a sender's hashes and counts into one request per destination shard."""
        requests = _pack_messages(
            self.addresses(sender.as_py(), marks),
            marks,
            counts.astype(self._count_type),
            _SHARD,
        )
        return requests.append_column(_SENDER, pa.repeat(sender, len(requests)))

    def unpacked(self, requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unpack a shard's requests into parallel arrays of hashes, counts and senders."""
        hashes, counts, sizes = _unpack_messages(requests, self._count_type)
        return hashes, counts, np.repeat(requests[_SENDER].to_numpy(), sizes)

    @property
    def _count_type(self) -> type:
        """The count dtype. A single block's counts fit in 32 bits, but sums over thousands of blocks may not."""
        return np.uint64 if self.digit else np.uint32


def shortened(hashes: np.ndarray, width: int) -> np.ndarray:
    """Truncate 64-bit hashes to their low ``width`` bytes, returning a byte matrix with one row per hash."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]


def _to_binary_keys(marks: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(np.ascontiguousarray(marks).ravel())]
    return pa.Array.from_buffers(pa.binary(marks.shape[1]), len(marks), buffers)


def _unique_hashes(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes and the inverse indices that map each input hash to its distinct value."""
    encoded = _to_binary_keys(marks).dictionary_encode()
    data, _ = to_byte_buffer(encoded.dictionary)
    return data.reshape(-1, marks.shape[1]), encoded.indices.to_numpy()


def _pack_messages(
    destinations: np.ndarray,
    marks: np.ndarray,
    amounts: np.ndarray,
    destination_column: str,
) -> pa.Table:
    """Pack hashes and their values (``amounts``) into one row per destination."""
    order = pc.sort_indices(destinations).to_numpy()
    sorted_destinations = destinations[order].astype(np.int32)
    starts = np.flatnonzero(np.diff(sorted_destinations, prepend=-1))
    offsets = np.append(starts, len(order))
    return pa.table(
        {
            destination_column: sorted_destinations[starts],
            "marks": from_byte_buffer(
                marks.take(order, axis=0).ravel(), offsets * marks.shape[1]
            ),
            "amounts": from_byte_buffer(
                amounts[order].view(np.uint8), offsets * amounts.itemsize
            ),
        }
    )


def _unpack_messages(
    messages: pa.Table, value_dtype: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack one or more messages into hashes, values and the number of entries per message."""
    data, offsets = to_byte_buffer(messages["amounts"])
    values = data.view(value_dtype)
    return (
        to_byte_buffer(messages["marks"])[0].reshape(len(values), -1),
        values,
        np.diff(offsets) // values.itemsize,
    )


def _build_responses(
    senders: np.ndarray, marks: np.ndarray, count_codes: np.ndarray
) -> pa.Table:
    nonzero = np.flatnonzero(count_codes)
    return _pack_messages(
        senders[nonzero], marks[nonzero], count_codes[nonzero], _SENDER
    )


def _lookup_count_codes(marks: np.ndarray, responses: pa.Table) -> np.ndarray:
    if not len(responses):
        return np.zeros(len(marks), np.uint8)
    keys, count_codes, _ = _unpack_messages(responses, np.uint8)
    return (
        pa.array(count_codes)
        .take(pc.index_in(_to_binary_keys(marks), _to_binary_keys(keys)))
        .fill_null(0)
        .to_numpy()
    )
