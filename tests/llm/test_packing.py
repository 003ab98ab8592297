"""Test best-fit decreasing packing against a linear search and by reconstructing documents."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import documents, unpack_token_ids, make_edge_case_rows
from tillflow.llm.jobs import WORD_TOKENIZER
from tillflow.llm.packing import (
    BinCapacityIndex,
    assemble_sequences,
    tokenize_and_chunk,
    pack_pieces,
)
from tillflow.llm.tokenizing import resolve_tokenizer_path

CONTEXT_LENGTH = 512


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.integers(1, 70), st.data())
def test_capacity_index_selects_best_fit_bin(bin_size, data):
    capacity_index, remaining_capacities = BinCapacityIndex(bin_size), []
    for length in data.draw(st.lists(st.integers(1, bin_size), max_size=60)):
        candidates = [
            capacity for capacity in remaining_capacities if capacity >= length
        ]
        remaining_capacities += [] if candidates else [bin_size]
        bin_id, offset = capacity_index.place(length)
        assert (
            remaining_capacities[bin_id]
            == min(candidates, default=bin_size)
            == bin_size - offset
        )
        remaining_capacities[bin_id] -= length


@pytest.mark.parametrize("length", [0, 9])
def test_rejects_empty_or_oversized_chunk(length):
    with pytest.raises(ValueError):
        BinCapacityIndex(8).place(length)


@pytest.fixture(scope="module")
def placed(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, make_edge_case_rows()),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
        CONTEXT_LENGTH,
    )
    return pack_pieces(chunks_df, CONTEXT_LENGTH, group_pieces=60)


def test_splits_only_oversized_documents_and_preserves_all_tokens(placed, plain_ids):
    expected = Counter()
    for doc_id, text in make_edge_case_rows():
        ids = (*plain_ids(WORD_TOKENIZER, text), 2)
        starts = range(0, len(ids), CONTEXT_LENGTH)
        expected.update(
            (doc_id, start, len(ids), ids[start : start + CONTEXT_LENGTH])
            for start in starts
        )
    assert expected == Counter(
        (
            row["doc_id"],
            row["start"],
            row["doc_tokens"],
            tuple(unpack_token_ids(row["ids"])),
        )
        for row in rows_of(placed)
    )


def test_sequences_are_contiguous_and_padded(placed):
    ids_by_sequence = defaultdict(list)
    for chunk in rows_of(placed.orderBy("offset")):
        assert chunk["offset"] == len(ids_by_sequence[chunk["sequence_id"]])
        ids_by_sequence[chunk["sequence_id"]] += unpack_token_ids(chunk["ids"])
    sequences = rows_of(assemble_sequences(placed, pad_id=0, window=CONTEXT_LENGTH))
    assert len(sequences) == len(ids_by_sequence)
    for sequence in sequences:
        ids = ids_by_sequence[sequence["sequence_id"]]
        padding = 0 if len(ids).bit_count() == 1 else CONTEXT_LENGTH - len(ids)
        assert (
            len(ids) <= CONTEXT_LENGTH
            and unpack_token_ids(sequence["ids"]) == ids + [0] * padding
        )


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, [(1, "a b"), (2, "")]),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
    )
    [sequence] = rows_of(assemble_sequences(pack_pieces(chunks_df), pad_id=0))
    assert (
        len(unpack_token_ids(sequence["ids"])),
        sequence["doc_ids"],
        sequence["offsets"],
    ) == (4, [1, 2], [0, 3])


def test_grouped_packing_is_efficient_and_independent_of_partitioning(spark):
    chunks_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "0 AS start", "1 + pmod(hash(id), 1500) AS length"
    )
    packed_rows = rows_of(pack_pieces(chunks_df))
    total_capacity = 4096 * len({row["sequence_id"] for row in packed_rows})
    assert sum(row["length"] for row in packed_rows) > 0.999 * total_capacity
    assert_same_rows(rows_of(pack_pieces(chunks_df.repartition(3))), packed_rows)
