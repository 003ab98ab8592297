"""Test that histogram-based statistics match a full scan of the token lengths."""

import random
from math import ceil

import pytest

from tests.comparing import assert_same_rows, rows_of, values
from tests.llm.corpora import documents, make_edge_case_rows
from tillflow.llm.jobs import BYTE_TOKENIZER
from tillflow.llm.token_counts import (
    build_length_histogram,
    compute_length_quantiles,
    compute_token_lengths,
    compute_truncation_totals,
)
from tillflow.llm.tokenizing import resolve_tokenizer_path

LENGTHS = sorted(
    [3, 3, 256, 256, 257, 2**33, *random.Random(0).choices(range(3, 3000), k=94)]
)


@pytest.fixture(scope="module")
def histogram(spark):
    return build_length_histogram(
        spark.createDataFrame([(n,) for n in LENGTHS], "n_tokens long")
    )


def test_token_lengths_match_reference_tokenizer(spark, plain_ids):
    actual = rows_of(
        compute_token_lengths(
            documents(spark, make_edge_case_rows()),
            resolve_tokenizer_path(BYTE_TOKENIZER),
        )
    )
    lengths = (
        (doc_id, len(plain_ids(BYTE_TOKENIZER, text)))
        for doc_id, text in make_edge_case_rows()
    )
    assert_same_rows(
        actual, [{"doc_id": doc_id, "n_tokens": length} for doc_id, length in lengths]
    )


def test_histogram_computes_suffix_sums_per_length(histogram):
    expected = [
        {
            "n_tokens": length,
            "n_docs": LENGTHS.count(length),
            "longer_docs": sum(n > length for n in LENGTHS),
            "longer_tokens": sum(n for n in LENGTHS if n > length),
            "total_docs": len(LENGTHS),
            "total_tokens": sum(LENGTHS),
            "quantile": sum(n <= length for n in LENGTHS) / len(LENGTHS),
            "truncated_tokens": sum(min(n, length) for n in LENGTHS),
        }
        for length in set(LENGTHS)
    ]
    assert_same_rows(rows_of(histogram), expected)


def test_truncation_totals_support_arbitrary_context_limits(histogram):
    limits = [0, 2, 3, 255, 256, 1000, 4096, 2**40]
    actual = rows_of(compute_truncation_totals(histogram, [*limits, 3]))
    retained_tokens = [sum(min(n, limit) for n in LENGTHS) for limit in limits]
    assert values(actual, *actual[0]) == [
        (limit, sum(n > limit for n in LENGTHS), tokens, sum(LENGTHS) - tokens)
        for limit, tokens in zip(limits, retained_tokens)
    ]


def test_quantiles_are_exact_despite_float_rounding(histogram):
    percentiles = [0, 7, 50, 99, 100]
    actual = rows_of(
        compute_length_quantiles(
            histogram, [percentile / 100 for percentile in percentiles]
        )
    )
    ranks = (
        max(1, ceil(percentile * len(LENGTHS) / 100)) for percentile in percentiles
    )
    assert values(actual, "n_tokens") == [LENGTHS[rank - 1] for rank in ranks]


def test_null_length_counts_as_zero(spark):
    actual = rows_of(
        build_length_histogram(spark.createDataFrame([(None,), (0,)], "n_tokens int"))
    )
    assert values(actual, "n_tokens", "n_docs") == [(0, 2)]
