"""Test PII detection against reference Python regexes. All addresses and numbers here are synthetic."""

import random
import re

from riskpanel.llm.personal_data import detect_pii
from riskpanel.llm.recognizers import HIGH_CONFIDENCE_RECOGNIZERS
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus


def _extract_digits(match):
    return [int(character) for character in match if character in "0123456789"]


def _passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 13 <= len(_extract_digits(match)) <= 19
        and _passes_luhn(_extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *(
        "a@b.c",
        "x.y@mail.example.org",
        "@",
        "_",
        "%",
        ".",
        "-",
        " ",
        " ",
        "\n",
        "+",
        "(",
        ")",
        "é",
        "😀",
        "w",
    ),
    *(
        "10.0.0.1",
        "256",
        "000000000007",
        "99999999999",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (202) 555-0143",
    ),
]


def find_reference_spans(text):
    """Return (kind, start, end) for each high-confidence PII match in the text."""
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_DETECTORS[kind][1](match[0])
    ]


def _collect_personal_data(spark, texts, **options):
    return detect_pii(corpus(spark, texts), **options).collect()


def test_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(2000)
        ),
    ]
    texts.append(" é ".join(rng.choices(TEXT_FRAGMENTS, k=10_000)))
    for row in _collect_personal_data(
        spark, texts, recognizers=HIGH_CONFIDENCE_RECOGNIZERS
    ):
        assert [span[:3] for span in row.spans] == find_reference_spans(
            texts[row.doc_id]
        )


def test_long_runs_avoid_quadratic_backtracking_and_stack_overflow(spark):
    runs = [
        "7" * 500_000,
        "1 " * 300_000,
        "a" * 500_000,
        "+1" + "(" * 300_000,
        "1." * 300,
    ]
    rows = _collect_personal_data(
        spark, [f"{run}; a@b.c" for run in runs] + ["a@b" + ".c" * 200_000]
    )
    assert [row.spans[0].end for row in rows] == [len(run) + 7 for run in runs] + [
        400_003
    ]


def test_additional_pii_types_are_validated_by_checksum_and_context(spark):
    expected = {
        "pay to GB82 WEST 1234 5698 7654 32 today": ["iban"],
        "pay to GB83 WEST 1234 5698 7654 32 today": [],
        "SSN: 078-05-1120": ["ssn"],
        "SSN: 666-05-1120": [],
        "part 078-05-1120": [],
        "the SSN is not what you will find in this line: 078-05-1120": [],
        "123456780 is the routing number": ["routing"],
        "123456789 is the routing number": [],
        "bank invoice 123456780": [],
        "Téléphone (202) 555-0143": ["local_phone"],
        "call +1 (202) 555-0143": ["phone"],
    }
    assert [
        [span.kind for span in row.spans]
        for row in _collect_personal_data(spark, list(expected))
    ] == list(expected.values())


def test_context_adjusts_score_without_suppressing_high_confidence_spans(spark):
    rows = _collect_personal_data(
        spark, ["version 1.2.3.4", "see 1.2.3.4", "1.2.3.4 is the server"]
    )
    assert [row.spans[0].score for row in rows] == [0.55, 0.7, 1.0]


def test_masks_overlapping_spans(spark):
    texts = ["😀 a@10.0.0.1, 1.1.1.1 or +1 202 555 0143@b.c!", "nothing", None]
    assert [row.masked for row in _collect_personal_data(spark, texts)] == [
        "😀 <EMAIL>, <IP> or <PHONE><EMAIL>!",
        "nothing",
        "",
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    masked_df = detect_pii(corpus(spark, ["a@b.c"] * 3, [1, 1, None])).select(
        "doc_id", "masked"
    )
    assert masked_df.collect() == [(1, "<EMAIL>"), (1, "<EMAIL>"), (None, "<EMAIL>")]
    assert _collect_personal_data(spark, []) == []


def test_masks_all_spans_in_long_text(spark):
    gaps = [" " + ("é😀\n漢x" * 150)[: i % 700] + " " for i in range(3000)]
    row = detect_pii(corpus(spark, ["someone@mail.example".join(gaps)])).first()
    assert row.masked == "<EMAIL>".join(gaps)
