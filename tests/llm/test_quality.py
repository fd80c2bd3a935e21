"""Test the quality classifier's held-out accuracy and the shrinkage of its site priors."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, struct

from riskpanel.llm.quality import score_quality, with_site_priors
from riskpanel.llm.text_signals import SIGNALS, text_signals
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_text

# Synthetic corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", "### "),
    lambda text: " ".join(text.split()[:2] * 30),
]


def _collect_quality_results(docs_df, labels):
    columns = [pa.array([pair[i] for pair in labels], pa.int64()) for i in range(2)]
    labels_df = docs_df.sparkSession.createDataFrame(
        pa.table(columns, ["doc_id", "quality"])
    )
    return score_quality(docs_df, labels_df, col("source"), col("section")).collect()


def test_signals_are_normalized_by_text_length():
    n_words, values = text_signals(pa.array(["", "Aa bb bb Aa bb bb\n1$ words"]))
    signals = dict(zip(SIGNALS, values[1]))
    assert n_words.tolist() == [0, 8] and values[0].tolist() == [0] * (
        len(SIGNALS) - 1
    ) + [1]
    assert [
        26 * signals[name] for name in ("capitals", "digits", "symbols", "spaces")
    ] == pytest.approx([2, 1, 1, 6])
    word_signals = (
        "doubled_words",
        "commonest_word",
        "repeated_words",
        "repeated_phrases",
        "short_words",
    )
    assert [8 * signals[name] for name in word_signals] == [2, 3, 4, 1, 7]


def test_filters_unlabelled_low_quality_text_and_uses_site_prior_for_ambiguous_text(
    spark,
):
    rng = random.Random(0)
    sources = ["fine", "farm"] * 300
    ground_truth = [
        rng.random() < (0.95 if source == "fine" else 0.1) for source in sources
    ]
    texts = [
        (str if is_good else rng.choice(TEXT_CORRUPTIONS))(
            generate_text(rng, rng.randrange(20, 90))
        )
        for is_good in ground_truth
    ]
    ambiguous_text = " ".join(map(str, range(40)))
    texts += [ambiguous_text] * 40 + [generate_text(rng, 200_000), *EDGE_CASE_TEXTS]
    sources += ["fine", "farm"] * 20 + [None] * (1 + len(EDGE_CASE_TEXTS))
    labels = [
        *enumerate(map(int, ground_truth[:300])),
        *((600 + i, i // 2 % 2) for i in range(40)),
        (0, None),
        (None, 1),
    ]

    docs_df = corpus(spark, texts, source=sources, section=[None] * len(texts))
    results = sorted(_collect_quality_results(docs_df, labels + labels[:5]))
    assert [row.kept for row in results[300:600]] == ground_truth[300:]
    assert [row.kept for row in results[600:640]] == [True, False] * 20
    assert [(row.quality, row.kept) for row in results[641:644]] == [(0, False)] * 3
    assert len(results) == len(texts) and all(0 <= row.quality <= 1 for row in results)


def test_prior_shrinkage_is_stronger_for_small_sites(spark):
    sites = {
        (f"host {i}", path): (40, i * 3 + 8 * (path == "/a"))
        for i in range(10)
        for path in ("/a", "/b")
    }
    sites |= {
        ("large", "/a"): (1000, 0),
        ("large", "/new"): (1, 1),
        ("small", "/a"): (3, 0),
        ("lone", None): (1, 0),
    }
    rows = [
        (*site, float(i < num_good))
        for site, (size, num_good) in sites.items()
        for i in range(size)
    ]
    table = pa.table(
        [list(range(len(rows))), *map(list, zip(*rows))],
        ["doc_id", "host", "path", "text_score"],
    )
    scored_df = spark.createDataFrame(table).select(
        "doc_id", struct("host", "path").alias("site"), "text_score"
    )
    priors = {
        tuple(row.site): row.path_prior for row in with_site_priors(scored_df).collect()
    }
    global_mean = sum(num_good for _, num_good in sites.values()) / len(rows)
    assert (
        priors["large", "/a"]
        < priors["large", "/new"] + 0.001
        < 0.01
        < priors["small", "/a"]
        < global_mean
    )
    assert priors["lone", None] == pytest.approx(global_mean, abs=1e-3)
    assert priors["host 5", "/a"] > priors["host 5", "/b"] + 0.05


@pytest.mark.parametrize(
    ("known", "kept"), [([], True), ([(1, 1)], True), ([(1, 0)], False)]
)
def test_handles_empty_or_single_class_labels_with_duplicate_rows_and_null_ids(
    spark, known, kept
):
    docs_df = corpus(
        spark, ["some words"] * 3, [1, 1, None], source=["a"] * 3, section=["b"] * 3
    )
    assert [row.kept for row in _collect_quality_results(docs_df, known)] == [kept] * 3


def test_empty_input_returns_no_rows(spark):
    assert (
        _collect_quality_results(corpus(spark, [], source=[], section=[]), [(1, 1)])
        == []
    )
