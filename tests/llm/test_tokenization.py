"""Test trie lookups, Viterbi decoding against brute-force search, and lossless round trips."""

import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from riskpanel.llm.settings import load_default_vocabulary, get_vocabulary_path
from riskpanel.llm.tokenization import (
    decode_documents,
    encode_documents,
    load_vocabulary,
)
from riskpanel.llm.unigram import DoubleArrayTrie, Vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_text

BYTE_TOKENS = [f"<0x{byte:02X}>" for byte in range(256)]
TOKEN_SCORES = {
    "▁": -3.1,
    "a": -2.3,
    "b": -2.9,
    "ab": -3.7,
    "ba": -4.4,
    "▁a": -3.3,
    "aab": -5.2,
    "b▁a": -4.1,
    "aé": -9.0,
}
SMALL_VOCABULARY = Vocabulary(
    ["<s>", *BYTE_TOKENS, *TOKEN_SCORES],
    [0.0] * 257 + list(TOKEN_SCORES.values()),
    silent=[0],
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@cache
def _brute_force_best_score(text):
    """Return the best segmentation score by recursively trying every matching prefix token and byte fallback."""
    if not text:
        return 0.0
    candidate_scores = [
        score + _brute_force_best_score(text[len(piece) :])
        for piece, score in TOKEN_SCORES.items()
        if text.startswith(piece)
    ]
    return max(
        [
            *candidate_scores,
            min(TOKEN_SCORES.values()) - 10 + _brute_force_best_score(text[1:]),
        ]
    )


@given(st.sets(st.binary(min_size=1, max_size=4), max_size=60), st.binary(max_size=4))
@settings(deadline=None)
def test_trie_contains_exactly_the_inserted_keys(keys, probe_key):
    values = {key: i for i, key in enumerate(keys)}
    trie = DoubleArrayTrie(values)

    def look_up(key):
        node = 0
        for byte in key:
            parent, node = node, trie.base[node] + byte
            if trie.check[node] != parent:
                return -1
        return trie.value[node]

    for key in [*keys, probe_key]:
        assert look_up(key) == values.get(key, -1)


@given(
    st.lists(
        st.text("aab é😀", max_size=30) | st.text("ab", min_size=60, max_size=90),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None)
def test_segmentation_is_optimal_and_lossless(texts):
    encoded = SMALL_VOCABULARY.encode(pa.array(texts))
    assert SMALL_VOCABULARY.decode(encoded).to_pylist() == [
        text.encode() for text in texts
    ]
    for text, ids in zip(texts, encoded.to_pylist()):
        normalized_text = text and f" {text}".replace(" ", "▁")
        assert SMALL_VOCABULARY.scores[ids].sum() == pytest.approx(
            _brute_force_best_score(normalized_text)
        )


def test_documents_round_trip_losslessly(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "▁ marker",
        "<s> <0x41>",
        "x" * 100_000,
        generate_text(random.Random(0), 300_000, "fr"),
        "one",
        "one",
    ]
    ids = [*range(len(texts) - 2), 3, None]
    encoded_df = encode_documents(corpus(spark, texts, ids), vocabulary)
    assert encoded_df.filter(
        "NOT round_trip OR n_tokens != size(token_ids) OR (n_tokens = 0) != (doc_id < 2)"
    ).isEmpty()
    decoded = decode_documents(encoded_df, vocabulary).collect()
    assert decoded == [(doc_id, text or "") for doc_id, text in zip(ids, texts)]


def test_token_ids_are_compatible_with_sentencepiece(spark, vocabulary):
    text = "Hello wörld,\n\ttwo  spaces and 🦩"
    row = encode_documents(corpus(spark, [text]), vocabulary).first()
    processor = sentencepiece.SentencePieceProcessor(model_file=get_vocabulary_path())
    assert processor.decode(row.token_ids) == text
    assert (
        processor.id_to_piece(row.token_ids[0]) == "▁Hello" and row.n_byte_tokens == 6
    )


def test_unigram_encoding_matches_sentencepiece(tmp_path):
    protos = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    rng = random.Random(0)
    model = protos.ModelProto.FromString(Path(get_vocabulary_path()).read_bytes())
    model.trainer_spec.model_type = protos.TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.uniform(2, 12)
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())

    texts = [
        "Tab\tand 🦩, 漢字!",
        *(generate_text(rng, 8, lang) for lang in ("en", "de", "fr") * 30),
    ]
    encoded = (
        load_vocabulary(f"{tmp_path}/unigram.model").encode(pa.array(texts)).to_pylist()
    )
    expected = sentencepiece.SentencePieceProcessor(
        model_file=f"{tmp_path}/unigram.model"
    ).encode(texts)
    # Ignore order: permutations of the same tokens have equal scores, so floating-point rounding breaks the tie.
    assert list(map(sorted, encoded)) == list(map(sorted, expected))


def test_decode_tolerates_invalid_token_ids(spark):
    encoded_df = spark.sql(
        "VALUES (1, array(0, 258, -1, NULL, 9999, 196, 259)), (2, NULL) AS t(doc_id, token_ids)"
    )
    assert sorted(decode_documents(encoded_df, SMALL_VOCABULARY).collect()) == [
        (1, "a\ufffdb"),
        (2, ""),
    ]


def test_rejects_vocabulary_without_byte_fallback():
    with pytest.raises(ValueError, match="byte fallback"):
        Vocabulary(list(TOKEN_SCORES), list(TOKEN_SCORES.values()))


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_documents(
            encode_documents(corpus(spark, []), SMALL_VOCABULARY), SMALL_VOCABULARY
        ).collect()
        == []
    )
