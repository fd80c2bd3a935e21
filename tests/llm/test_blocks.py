"""Tests for corpus-wide fingerprint counts with direct and multi-hop routing, checked against a local count."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskpanel.llm import blocks
from riskpanel.llm.blocks import BLOCK_BYTES, TextBlocks, RoutingStep, shortened
from tests.llm.corpora import corpus


def _random_fingerprints(size):
    return np.random.default_rng(0).integers(0, 256, (size, 7), np.uint8)


@pytest.mark.parametrize(("partners", "hops"), [(4096, 1), (5, 2), (3, 3)])
def test_counts_are_correct_for_any_number_of_hops(spark, monkeypatch, partners, hops):
    def get_fingerprints(batch):
        return shortened(batch["text"].cast(pa.uint64()).to_numpy(), 5)

    def attach_grades(batch, lookup_grades):
        return pa.table(
            {
                "doc_id": batch["doc_id"],
                "grade": lookup_grades(get_fingerprints(batch)).astype(np.int64),
            }
        )

    monkeypatch.setattr(blocks, "_MAX_PARTNERS", partners)
    rng = random.Random(0)
    texts = [str(rng.randrange(900)) for _ in range(1000)] + ["7"] * 500
    text_blocks = TextBlocks.of(
        corpus(spark, texts, range(len(texts))), block_bytes=2500
    )
    expected_counts = Counter(texts)
    assert RoutingStep.first(text_blocks.count // 2).digits == hops

    result_df = text_blocks.apply_with_totals(
        get_fingerprints,
        lambda total: (total - 1) % 256,
        attach_grades,
        "doc_id long, grade long",
    )
    assert sorted(result_df.collect()) == [
        (doc_id, (expected_counts[text] - 1) % 256) for doc_id, text in enumerate(texts)
    ]


def test_routing_batches_many_fingerprints_per_destination_at_100_tb():
    first_step = RoutingStep.first(100 * 10**12 // (2 * BLOCK_BYTES))
    fingerprints = _random_fingerprints(600_000)
    assert first_step.onward.is_last
    for step in (first_step, first_step.onward):
        assert (
            len(fingerprints) / len(np.unique(step.addresses(9_876_543, fingerprints)))
            > 100
        )


def test_forwarded_counts_can_exceed_32_bits():
    step = RoutingStep(radix=3, digits=2).onward
    requests = step.questions(
        pa.scalar(4, pa.int32()), _random_fingerprints(1), np.array([2.0**40])
    )
    _, counts, senders = step.unpacked(requests)
    assert (counts.tolist(), senders.tolist()) == ([2**40], [4])
