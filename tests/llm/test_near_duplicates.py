"""Test that the similarity join finds the same connected components as an all-pairs comparison."""

import itertools
import random
import string

import numpy as np
import pytest

from tests.comparing import assert_same_rows, rows_of, values
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    words_in,
)
from tillflow.llm import near_duplicates, segments
from tillflow.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillflow.llm.segments import SimilarityConfig, allocate_units

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def compute_expected(rows, shingle_width: int, threshold_percent: int) -> list[dict]:
    shingle_sets = []
    for _, text in rows:
        words = words_in((text or "").translate(ASCII_LOWERCASE_TABLE))
        starts = range(max(1, len(words) - shingle_width + 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_width]) for start in starts}
        )
    groups = [{index} for index in range(len(rows))]
    degrees = [0] * len(rows)
    for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            for index in (merged := groups[a] | groups[b]):
                groups[index] = merged
    component_ids = [
        min({rows[n][0] for n in group} - {None}, default=None) for group in groups
    ]
    return [
        {
            "doc_id": row[0],
            "n_shingles": len(shingles),
            "component_id": component_id,
            "n_links": n,
        }
        for row, shingles, component_id, n in zip(
            rows, shingle_sets, component_ids, degrees
        )
    ]


def make_adversarial_rows() -> list[tuple]:
    rng, texts = random.Random(0), []
    for seed, size in enumerate([6, 9, 12, 20, 36, 68, 70, 130, 260, 520], 100):
        original = generate_text(seed, size)
        texts += [
            apply_random_edits(original, rng.randrange(2 + size // 25), n)
            for n in range(14)
        ]
    # Add a large cluster near the threshold, a chain of edits, growing prefixes and shared passages.
    texts += [apply_random_edits(generate_text(200, 120), n % 9, n) for n in range(120)]
    texts += itertools.accumulate(
        range(25),
        lambda t, n: apply_random_edits(t, 2, n),
        initial=generate_text(201, 150),
    )
    texts += [
        " ".join(generate_text(202, 200).split()[: 4 + n])
        for n in (1, 3, 4, 5, 28, 35, 44, 128, 160)
    ]
    texts += [
        f"{generate_text(203, 100)} {generate_text(300 + n, n)}" for n in range(30)
    ]
    texts += [
        "Two Words",
        "two\twords",
        "ÉCOLE",
        "école",
        "a b c d e " * 3,
        "a b c d e " * 9,
    ]
    rng.shuffle(texts)
    return [
        *make_edge_case_rows(),
        *enumerate(texts, 1000),
        (None, texts[0]),
        (5000, apply_random_edits(generate_text(0, 30_000), 400, 0)),
    ]


@pytest.mark.parametrize(
    ("width", "percent", "block"), [(5, 80, 200_000), (5, 80, 900), (2, 45, 5000)]
)
def test_components_match_all_pairs_comparison(spark, width, percent, block):
    rows = make_adversarial_rows()
    actual_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(width, percent), block
    )
    columns = ("doc_id", "n_shingles", "component_id")
    assert values(rows_of(actual_df), *columns) == values(
        compute_expected(rows, width, percent), *columns
    )


def test_link_counts_match_all_pairs_comparison(spark):
    rows = make_adversarial_rows()
    actual_df = find_near_duplicate_groups(
        documents(spark, rows), block_shingles=2000, count_links=True
    )
    assert_same_rows(
        rows_of(actual_df.drop("row_key", "kept")), compute_expected(rows, 5, 80)
    )


def test_skips_pairwise_verification_within_dense_cluster(spark, monkeypatch):
    original_verify = near_duplicates.verify_visits
    candidate_counts = []

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "verify_visits", verify_spy)
    rows = [(n, generate_text(1, 200) + f" copy{n}" * (n % 2)) for n in range(2000)]
    actual = rows_of(find_near_duplicate_groups(documents(spark, rows)))
    assert set(values(actual, "component_id")) == {0} and candidate_counts == [0]


def test_retains_one_unmodified_row_per_group(spark):
    text = generate_text(1, 200)
    rows = [
        (2, text),
        (1, text + " more"),
        (1, text + " more"),
        (None, text),
        (3, None),
        (4, None),
    ]
    docs = documents(spark, rows)
    expected = rows_of(docs.filter("doc_id IN (1, 3, 4)").distinct())
    assert_same_rows(rows_of(drop_near_duplicates(docs)), expected)


def test_allocate_units_minimizes_cost():
    exact_costs = np.array([0, 50, 1, 9])
    neighbor_costs = np.array([2, 0, 70, 9])
    allocations = [
        allocate_units(exact_costs, neighbor_costs, units).tolist()
        for units in (1, 3, 7)
    ]
    assert allocations == [[1, 0, 0, 0], [2, 0, 1, 0], [2, 2, 1, 2]]


def test_hash_collisions_do_not_reduce_shingle_count(monkeypatch):
    monkeypatch.setattr(segments, "xxh3_64_intdigest", lambda word: 1)
    assert len(SimilarityConfig(2).shingle_hashes(b"a b a b c".split())) == 3


def test_rejects_invalid_similarity_config():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
