"""Test that word-by-word encoding matches the tokenizer's output for whole texts."""

import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbline.llm import tokenizing

FRAGMENTS = [
    *" \t\n\x0b\x0c\r\x1c\x85\xa0.,'!aAsßΣİ9́̌😀中\x00",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_matches_tokenizer_despite_cache_eviction(monkeypatch, name, by_word):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 50)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = tokenizing.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.encodes_by_word == by_word

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    def assert_matches_tokenizer(texts):
        tokens, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            tokens[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected

    assert_matches_tokenizer()


@pytest.fixture
def tokenizer():
    return Tokenizer.from_file(tokenizing.default_tokenizer_file())


def test_frequent_word_is_encoded_once_regardless_of_arrival_order_or_case(
    monkeypatch, tokenizer
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 100)
    encoder = tokenizing.Encoder(tokenizer.to_str())
    encoded_words = []
    encoder.encode(pa.array([f"early{i}" for i in range(40)]))
    original_encode_words = encoder._encode_words
    monkeypatch.setattr(
        encoder,
        "_encode_words",
        lambda words: encoded_words.extend(words.to_pylist())
        or original_encode_words(words),
    )
    for chunk in range(40):
        encoder.encode(
            pa.array(["often Often OFTEN", *(f"rare{chunk}-{i}" for i in range(10))])
        )
    assert [word for word in encoded_words if word.lower() == "often"] == ["often"]


@pytest.mark.parametrize("added", [[], ["Kerb"]])
def test_added_tokens_preserve_ids_and_case(tokenizer, added):
    tokenizer.add_special_tokens(added)
    text = "Kerb kerb Kerbstone <|endoftext|> <|ENDOFTEXT|>"
    tokens, _ = tokenizing.Encoder(tokenizer.to_str()).encode(pa.array([text]))
    assert tokens.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
