"""Test that token IDs, spans and decoded text match the sentencepiece library."""

from functools import cache
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.comparing import assert_same_rows, rows_of, values
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_edge_case_rows
from tillflow.llm.jobs import PIECE_MODEL
from tillflow.llm.pieces import PieceModel, decode_pieces, encode_pieces
from tillflow.llm.tokenizing import resolve_tokenizer_path

EDGE_CASE_FRAGMENTS = [*"ab e\n\t\0\x01▁é́\xa0\xa8​　ﬁ㍿①ｶﾞÅ語🎁각", "  ", "①②"]
texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
    min_size=1,
    max_size=5,
)


def field(field_number: int, payload: bytes) -> bytes:
    """Encode a protobuf field that overrides or extends a serialized model when appended to it."""
    length_varint = (
        bytes(len(payload) >> shift & 0x7F | 0x80 for shift in (0, 7, 14)) + b"\0"
    )
    return bytes([field_number << 3 | 2]) + length_varint + payload


@cache
def model_file(variant: str) -> bytes:
    """Return the serialized base model, or a variant with built-in NFKC rules and other options."""
    base_model = Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes()
    nfkc = (
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
        + b"\x28\x01"
    )
    collapse_whitespace_spec = field(3, nfkc + b"\x18\x01\x20\x01")
    return (
        base_model
        + {
            "given": b"",
            "mapped": field(3, nfkc + b"\x18\x00\x20\x00"),
            "squeezing": collapse_whitespace_spec,
            "suffixing": collapse_whitespace_spec + field(2, b"\xc0\x01\x01"),
            "protecting": collapse_whitespace_spec
            + field(1, field(1, "①②".encode()) + b"\x18\x04"),
        }[variant]
    )


def get_reference_spans(processor, text: str) -> list[tuple[int, int]]:
    return list(processor.encode_as_offset_mapping(text.encode())["offsets"])


@pytest.mark.parametrize(
    "variant", ["given", "mapped", "squeezing", "suffixing", "protecting"]
)
def test_ids_and_spans_match_sentencepiece(variant):
    model = PieceModel(model_file(variant))
    reference = SentencePieceProcessor(model_proto=model_file(variant))

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(texts)
    @example([text or "" for text in EDGE_CASE_TEXTS])
    def assert_matches_reference(batch):
        (ids, bounds), starts, ends = model.encode(
            [text.encode() for text in batch], add_end=False
        )
        for text, start, stop in zip(batch, bounds, bounds[1:]):
            assert ids[start:stop].tolist() == reference.encode(text)
            assert list(
                zip(starts[start:stop], ends[start:stop])
            ) == get_reference_spans(reference, text)

    assert_matches_reference()


def test_normalization_preserves_source_byte_offsets():
    normalized = PieceModel(model_file("squeezing")).normalizer.normalize(
        "  ﬁ  é".encode()
    )
    assert normalized.text == " fi é".encode()
    assert normalized.origins.tolist() == [2, 2, 2, 5, 7, 7, 9]


def test_encodes_full_text_with_contiguous_spans(spark):
    path = resolve_tokenizer_path(PIECE_MODEL)
    rows = make_edge_case_rows()
    reference = SentencePieceProcessor(model_file=path)
    expected = []
    for doc_id, text in rows:
        text = text or ""
        ids = reference.encode(text, add_eos=True)
        end = len(text.encode())
        starts, ends = map(list, zip(*get_reference_spans(reference, text), (end, end)))
        assert [0, *ends] == [*starts, end]
        expected.append(
            {"doc_id": doc_id, "ids": ids, "starts": starts, "ends": ends}
            | {"decoded": reference.decode(ids)}
        )
    encoded_df = encode_pieces(documents(spark, rows), path, with_decoded=True)
    assert_same_rows(rows_of(encoded_df), expected)
    decoded_rows = rows_of(decode_pieces(encoded_df, path))
    assert values(decoded_rows, "doc_id", "text") == values(
        expected, "doc_id", "decoded"
    )


def test_null_and_empty_ids_decode_to_empty_string(spark):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [None, 2]), (3, [])], "doc_id int, ids array<long>"
    )
    assert (
        values(
            rows_of(decode_pieces(encoded_df, resolve_tokenizer_path(PIECE_MODEL))),
            "text",
        )
        == [""] * 3
    )
