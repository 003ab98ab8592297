"""Test that boilerplate removal matches a reference based on exact per-line site counts."""

import random
from collections import defaultdict

import pytest

from tests.comparing import assert_same_rows, rows_of, values
from tests.llm.corpora import documents, make_edge_case_rows
from tillflow.llm.boilerplate import (
    extract_line_occurrences,
    merge_site_sketches,
    remove_boilerplate,
    build_site_sketches,
    find_boilerplate_lines,
)


def compute_expected(rows, min_sites: int, keep_first: bool) -> list[dict]:
    def normalize_line(line):
        return line.strip(" \t\x0b\x0c\r")

    sites_by_line = defaultdict(set)
    doc_ids_by_line = defaultdict(set)
    for doc_id, text, site in rows:
        for line in filter(None, map(normalize_line, (text or "").split("\n"))):
            sites_by_line[line].add(site)
            doc_ids_by_line[line] |= {doc_id} - {None}

    def should_keep(line, doc_id):
        return (
            len(sites_by_line[line]) < min_sites
            or keep_first
            and doc_id == min(doc_ids_by_line[line])
        )

    expected = []
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if should_keep(normalize_line(line), doc_id)
        ]
        cleaned = {
            "text": text and "\n".join(retained_lines),
            "n_removed": len(lines) - len(retained_lines),
        }
        expected.append({"doc_id": doc_id} | cleaned)
    return expected


@pytest.mark.parametrize("keep_first", [True, False])
def test_removes_only_boilerplate_lines(spark, keep_first):
    rng = random.Random(1)
    lines = ["", " ", *(f"Line {n}" for n in range(60)), " Line 1\r", "line 1"]
    sites = [None, "", *"abcdef"]
    rows = [
        *((*row, "odd") for row in make_edge_case_rows()),
        *(
            (1000 + n, "\n".join(rng.choices(lines, k=4)), rng.choice(sites))
            for n in range(100)
        ),
        *((2000 + n, "Menu of one site\nLine 2", "a") for n in range(100)),
        *((3000 + n, "Syndicated\nin full", site) for n, site in enumerate(sites)),
        *[
            (None, "Syndicated\nwithout an id", "a"),
            (4000, "Syndicated\nand repeated", "a"),
        ]
        * 2,
        (4000, "same id\nSyndicated\nSyndicated", "a"),
    ]
    cleaned_df = remove_boilerplate(documents(spark, rows), keep_first=keep_first)
    actual = rows_of(cleaned_df.select("row.doc_id", "text", "n_removed"))
    assert_same_rows(actual, compute_expected(rows, 5, keep_first))
    assert (
        (3000, "Syndicated\nin full") in values(actual, "doc_id", "text")
    ) == keep_first


def test_threshold_is_exact_with_merged_low_precision_sketches(spark):
    site_counts = [20, *range(290, 310), 1500]
    rows = [
        (
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            f"site {site}",
        )
        for site in range(1500)
    ]
    occurrences_df = extract_line_occurrences(documents(spark, rows))
    partial_sketches = (
        build_site_sketches(occurrences_df.filter(f"row_key.id % 2 = {n}"), 8)
        for n in range(2)
    )
    actual = rows_of(
        find_boilerplate_lines(
            occurrences_df, merge_site_sketches(*partial_sketches), 300, 8
        )
    )
    assert values([row for row in actual if row["is_exact"]], "n_sites") == list(
        range(300, 310)
    )
    [estimated_count] = [row["n_sites"] for row in actual if not row["is_exact"]]
    assert estimated_count == pytest.approx(1500, rel=0.3)
