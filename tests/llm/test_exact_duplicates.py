"""Test that deduplication by block-based content IDs matches direct text comparison."""

import itertools
import re
from collections import defaultdict

import pytest

from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import documents, make_edge_case_rows
from tillflow.llm.exact_duplicates import compute_content_ids, find_exact_duplicates


def compute_expected(rows) -> list[dict]:
    groups = defaultdict(list)
    for doc_id, text in set(rows):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = []
    for ids in groups.values():
        keep_id = min(set(ids) - {None}, default=None)
        group_fields = {"keep_id": keep_id, "group_size": len(ids)}
        expected += [
            {"doc_id": doc_id} | group_fields | {"kept": doc_id == keep_id}
            for doc_id in ids
        ]
    return expected


def test_groups_edge_case_and_long_documents_by_normalized_text(spark):
    rows = make_edge_case_rows(3000)
    longest = max((text or "" for _, text in rows), key=len)
    variants = [
        longest.replace(" ", "\t \n"),
        longest + " ",
        longest[:-1] + "!",
        longest.lower(),
    ]
    rows += [
        *enumerate(variants, 1000),
        (None, "x"),
        (2**63 - 1, "x"),
        (-(2**63), "a" * 3000),
    ]
    assert_same_rows(
        rows_of(find_exact_duplicates(documents(spark, rows)).drop("row_key")),
        compute_expected(rows),
    )


@pytest.mark.parametrize("buckets", [1, 64])
def test_handles_hash_collisions_and_skewed_buckets(spark, buckets):
    texts = [
        "".join(word)
        for size in range(8)
        for word in itertools.product("a🎁", repeat=size)
    ]
    rows = list(enumerate([*texts, *texts[::3], *["aaaaaa"] * 1000]))
    actual_df = find_exact_duplicates(
        documents(spark, rows), block_chars=2, buckets=buckets
    )
    assert_same_rows(rows_of(actual_df.drop("row_key")), compute_expected(rows))


def test_content_ids_are_independent_of_partitioning(spark):
    rows = list(enumerate(["ab", "abcd", "cdab", "abcdab"] * 100))
    first, second = (
        rows_of(compute_content_ids(documents(spark, rows, n), 2)) for n in (1, 5)
    )
    assert_same_rows(first, second)
    assert {row["level"] for row in first} == {0, 1, 2}
