"""Tests that word-by-word encoding produces the same token IDs as full-text encoding."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from tillflow.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from tillflow.llm.tokenizing import (
    WordwiseEncoder,
    json_encoder,
    resolve_tokenizer_path,
)

EDGE_CASE_FRAGMENTS = [*"abZ1'.,s \n\t\r\0é́\xa0\x85 ᠎   　Σ語🎁", "  ", "'ll"]
texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(), max_size=6
)


def encode_to_lists(encoder, batch: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["cut off", *batch], pa.string())[1:])
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_token_ids_match_reference_tokenizer(plain_ids, name):
    encoder = json_encoder(Path(resolve_tokenizer_path(name)).read_bytes())

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(texts)
    @example([text or "" for text in EDGE_CASE_TEXTS])
    def assert_matches_reference(batch):
        assert encode_to_lists(encoder, batch) == [
            plain_ids(name, text) for text in batch
        ]

    assert_matches_reference()


def test_cross_word_normalizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text())
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    config_bytes = json.dumps(config).encode()
    expected = Tokenizer.from_buffer(config_bytes).encode("la la bo").ids
    assert encode_to_lists(json_encoder(config_bytes), ["la la bo"]) == [expected]


def test_cache_eviction_retains_frequent_words():
    cache_misses = []

    def encode_code_points(words):
        cache_misses.extend(words)
        return pa.array([list(map(ord, word)) for word in words], pa.list_(pa.int32()))

    encoder = WordwiseEncoder(encode_code_points, b" ", capacity=30)
    for seed in range(10):
        text = generate_text(seed, 100) + " often" * 20
        assert encode_to_lists(encoder, [text]) == [list(map(ord, text))]
    assert cache_misses.count(" often") == 1 and len(cache_misses) > len(
        set(cache_misses)
    )


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path("any.json")
