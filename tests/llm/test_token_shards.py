"""Round-trip tests for grammar compression and token shard files."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import rows_of
from tests.llm.corpora import documents, unpack_token_ids, make_edge_case_rows
from tillflow.llm.grammar import Grammar
from tillflow.llm.jobs import BYTE_TOKENIZER
from tillflow.llm.token_shards import (
    Shard,
    read_manifest,
    read_token_documents,
    read_token_ranges,
    write_token_shards,
)
from tillflow.llm.tokenizing import resolve_tokenizer_path

phrases = st.tuples(
    st.lists(st.integers(0, 4), min_size=1, max_size=6), st.integers(1, 40)
)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(phrases, min_size=1, max_size=8), st.data())
def test_grammar_round_trips_full_sequence_and_slices(repeats, data):
    ids = [token_id for phrase, count in repeats for token_id in phrase * count]
    serialized = Shard(
        [None], np.array([len(ids)]), Grammar.of(np.array(ids))
    ).to_bytes()
    grammar = Shard.from_bytes(serialized).grammar
    assert grammar.expand().tolist() == ids
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.extract(start, stop).tolist() == ids[start:stop]


def test_most_frequent_pair_becomes_first_rule_and_rules_nest():
    grammar = Grammar.of(np.array([7, 8, 9] * 64 + [8, 9, 1] * 4))
    assert grammar.terminals[grammar.rules[0]].tolist() == [8, 9]
    assert grammar.rule_lengths.max() == 48 and len(grammar.sequence) == 8


def test_repeated_passage_compresses_to_about_one_copy():
    passage = np.random.default_rng(0).integers(0, 50_000, 2000)
    grammar = Grammar.of(np.tile(passage, 100))
    assert len(grammar.rules) <= 2100 and len(grammar.sequence) <= 100


@pytest.mark.parametrize(("vocabulary", "width"), [(45_000, 2), (200_000, 4)])
def test_symbols_never_overflow(vocabulary, width):
    ids = np.tile(np.random.default_rng(0).permutation(vocabulary), 5)
    grammar = Grammar.of(ids)
    assert grammar.sequence.itemsize == width and len(grammar.sequence) < len(ids)
    assert np.array_equal(grammar.expand(), ids)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("token shards"))
    docs_df = documents(spark, make_edge_case_rows())
    write_token_shards(
        docs_df,
        path,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        end_id=2,
        shard_tokens=1500,
    )
    return path


@pytest.fixture(scope="module")
def expected(plain_ids):
    rows = sorted(
        make_edge_case_rows(), key=lambda row: (row[0] is not None, row[0], row[1])
    )
    return [(doc_id, [*plain_ids(BYTE_TOKENIZER, text), 2]) for doc_id, text in rows]


def test_documents_round_trip_in_order_with_contiguous_offsets(spark, folder, expected):
    actual = rows_of(read_token_documents(spark, folder).orderBy("start"))
    assert [(row["doc_id"], unpack_token_ids(row["ids"])) for row in actual] == expected
    end_offsets = np.cumsum([len(ids) for _, ids in expected]).tolist()
    assert [row["start"] + row["n_tokens"] for row in actual] == end_offsets
    assert read_manifest(spark, folder).count() > 3


def test_reads_token_ranges_across_shard_boundaries(spark, folder, expected):
    corpus = [token_id for _, ids in expected for token_id in ids]
    valid_ranges = [(0, 1), (1400, 5000), (20_000, 7), (len(corpus) - 3, 10)]
    ranges = [*valid_ranges, valid_ranges[0], (5, 0), (len(corpus), 5), (None, 3)]
    actual = rows_of(
        read_token_ranges(
            spark.createDataFrame(ranges, "start int, length int"), folder
        )
    )
    assert sorted((row["start"], unpack_token_ids(row["ids"])) for row in actual) == [
        (start, corpus[start : start + length]) for start, length in valid_ranges
    ]


def test_detects_corrupt_shard(spark, folder):
    entry = read_manifest(spark, folder).first()
    data = bytearray(
        Path(folder, entry.file).read_bytes()[entry.offset :][: entry.size]
    )
    data[len(data) // 2] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        Shard.from_bytes(bytes(data))


def test_rejects_non_empty_output_directory(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_shards(
            documents(spark, []), folder, resolve_tokenizer_path(BYTE_TOKENIZER), 2
        )
