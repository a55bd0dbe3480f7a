import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from outskirts.llm import tokens
from outskirts.llm.tokens import Encoder, tokenizer_file
from tests.llm.corpus import random_text

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
WHITESPACE_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0 　àa1.你",
    "  ",
    " a",
    "'s",
    "<|endoftext|>",
]


def assert_same_ids(encode: Encoder, tokenizer: Tokenizer, texts: list[str]) -> None:
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encode(pa.array(["skipped row", *texts])[1:])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_whitespace_runs_are_not_split():
    config = json.loads(
        Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")).to_str()
    )
    # Source code vocabularies have tokens for whitespace plus a space. The last two bytes end multi-byte whitespace.
    for token_id, prefix in enumerate("ĠĊłĢ", len(config["model"]["vocab"])):
        config["model"]["vocab"][f"{prefix}Ġ"] = token_id
        config["model"]["merges"].insert(0, [prefix, "Ġ"])
    tokenizer = Tokenizer.from_str(json.dumps(config))
    encode = Encoder(tokenizer)

    @settings(deadline=None, max_examples=500)
    @given(st.lists(st.lists(st.sampled_from(WHITESPACE_FRAGMENTS)).map("".join)))
    def check(texts):
        assert_same_ids(encode, tokenizer, texts)

    check()


@pytest.mark.parametrize(
    "added",
    [AddedToken("New York"), AddedToken("<mask>", rstrip=True), AddedToken("Zürich")],
)
def test_encoder_respects_added_tokens(added):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.add_tokens([added])
    assert_same_ids(
        Encoder(tokenizer), tokenizer, ["From New York to <mask> and Zürich by air"]
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_cached_words_are_not_retokenized(name, monkeypatch):
    encode = Encoder(Tokenizer.from_file(tokenizer_file(name)))
    cache_misses = []
    original_whole_ids = tokens.whole_ids

    def whole_ids_spy(tokenizer, texts):
        cache_misses.extend(texts)
        return original_whole_ids(tokenizer, texts)

    encode(pa.array(["one two three"]))
    monkeypatch.setattr(tokens, "whole_ids", whole_ids_spy)
    encode(pa.array(["one three four two four"]))
    assert [text.strip() for text in cache_misses] == ["four"]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_cache_eviction_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 100)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encode = Encoder(tokenizer)
    for seed in range(30):
        assert_same_ids(
            encode, tokenizer, [random_text(seed, 7 * seed), "", random_text(0, 20)]
        )
