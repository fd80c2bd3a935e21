"""Test forward-backward against path enumeration, the gradient against finite differences, and held-out accuracy."""

import random
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from riskpanel.llm.chain import LinearChainPosterior
from riskpanel.llm.language_id import (
    fit_language_model,
    identify_languages,
    log_likelihood_gradient,
)
from riskpanel.llm.word_features import FEATURE_BITS, extract_form_features
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_text

LANGUAGES = ["en"] * 8 + ["de", "fr"]


def _path_score(scores, transitions, path):
    return scores[path, range(len(path))].sum() + sum(
        transitions[step] for step in pairwise(path)
    )


def _path_weights(scores, transitions):
    paths = list(product(range(len(scores)), repeat=scores.shape[1]))
    return {path: np.exp(_path_score(scores, transitions, path)) for path in paths}


def _make_labelled_corpus(spark, size, seed):
    rng = random.Random(seed)
    langs = (LANGUAGES * size)[:size]
    texts = [generate_text(rng, rng.randrange(10, 80), lang) for lang in langs]
    return corpus(
        spark,
        texts + EDGE_CASE_TEXTS,
        lang=langs + ["xx"] * 3 + [None] * (len(EDGE_CASE_TEXTS) - 3),
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        _make_labelled_corpus(spark, 600, seed=0), documents_per_language=200
    )


def test_posterior_matches_path_enumeration_for_concatenated_sequences():
    rng = np.random.default_rng(0)
    sequences = [rng.normal(size=(3, size)) for size in [1, 5, 2, 4] * 15]
    transitions = rng.normal(size=(3, 3))
    marginals = [np.zeros_like(scores) for scores in sequences]
    transition_counts = np.zeros((3, 3))
    for scores, expected in zip(sequences, marginals):
        weights = _path_weights(scores, transitions)
        total = sum(weights.values())
        for path, weight in weights.items():
            expected[path, range(len(path))] += weight / total
            np.add.at(
                transition_counts, (list(path[:-1]), list(path[1:])), weight / total
            )
    is_first = np.concatenate([np.arange(scores.shape[1]) == 0 for scores in sequences])
    posterior = LinearChainPosterior(np.hstack(sequences), transitions, is_first)
    np.testing.assert_allclose(posterior.marginals, np.hstack(marginals))
    np.testing.assert_allclose(posterior.expected_transitions(), transition_counts)


def test_evidence_propagates_through_long_uninformative_sequence():
    scores, stay_prob = np.zeros((2, 1000)), 0.999
    scores[0, 0] = 50
    posterior = LinearChainPosterior(
        scores,
        np.log([[stay_prob, 1 - stay_prob], [1 - stay_prob, stay_prob]]),
        np.arange(1000) == 0,
    )
    np.testing.assert_allclose(
        posterior.marginals[0], (1 + (2 * stay_prob - 1) ** np.arange(1000)) / 2
    )


def test_log_likelihood_gradient_matches_finite_differences(model):
    forms = pa.array(["tion", "keit", "é"])
    form_indices = np.array([0, 1, 0, 2])
    labels = np.array([1, 2, 0, 0])

    def log_likelihood(parameters):
        form_ids, feature_ids = extract_form_features(forms, model.lexicon)
        scores = np.column_stack(
            [
                parameters[:, feature_ids[form_ids == i]].sum(axis=1)
                for i in form_indices
            ]
        )
        weights = _path_weights(scores, parameters[:, 1 << FEATURE_BITS :])
        return np.log(weights[tuple(labels)] / sum(weights.values()))

    float64_model = replace(model, parameters=model.parameters.astype(float))
    param_indices, gradient = log_likelihood_gradient(
        float64_model, forms, form_indices, labels
    )
    step = np.zeros_like(float64_model.parameters)
    step[:, param_indices] = np.random.default_rng(0).normal(
        scale=1e-6, size=gradient.shape
    )
    delta = log_likelihood(float64_model.parameters + step) - log_likelihood(
        float64_model.parameters - step
    )
    assert delta / 2 == pytest.approx(
        (gradient * step[:, param_indices]).sum(), rel=1e-4
    )


def test_classifies_unseen_documents_and_marks_texts_without_letters_undetermined(
    spark, model
):
    predictions = identify_languages(
        _make_labelled_corpus(spark, 200, seed=1), model
    ).collect()
    assert [row.lang_pred for row in predictions[:200]] == LANGUAGES * 20
    assert all(0.7 < row.score <= 1 for row in predictions[:200])
    for text, row in zip(EDGE_CASE_TEXTS, predictions[200:]):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            row.lang_pred in model.languages
            if has_letter
            else row[1:] == ("und", 0, [])
        )


def test_detects_code_switching_in_long_text(spark, model):
    rng = random.Random(2)
    text = f"{generate_text(rng, 40, 'en')} 12 {generate_text(rng, 30, 'fr')} {generate_text(rng, 300_000, 'de')}"
    for row in identify_languages(
        corpus(spark, [text, text], [None, None]), model
    ).collect():
        assert row.lang_pred == "de" and [span.lang for span in row.spans] == [
            "en",
            "fr",
            "de",
        ]
        assert [span.end for span in row.spans] == pytest.approx(
            [40, 71, 300_071], abs=1
        )


def test_training_favours_self_transitions_and_is_independent_of_partitioning(
    scattered_spark, model
):
    transitions = model.parameters[:, 1 << FEATURE_BITS :]
    assert model.languages == ("de", "en", "fr") and transitions.argmax(
        axis=1
    ).tolist() == [0, 1, 2]
    retrained_model = fit_language_model(
        _make_labelled_corpus(scattered_spark, 600, seed=0).repartition(3),
        documents_per_language=200,
    )
    np.testing.assert_allclose(retrained_model.parameters, model.parameters, atol=1e-4)


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_language_model(corpus(spark, [], lang=[]))
    assert identify_languages(
        corpus(spark, ["some words"]), untrained_model
    ).collect() == [(0, "und", 0, [(0, 2, "und")])]
    assert identify_languages(corpus(spark, []), untrained_model).collect() == []
