"""Test quality metrics against pure Python, and policies and ablations on failure bitmasks."""

import random
import re
from collections import Counter

import pytest

from tests.comparing import assert_same_rows, rows_of, values
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, words_in
from tillflow.llm import quality
from tillflow.llm.quality import (
    BASE_POLICY,
    PRODUCTION_POLICY,
    RULES,
    STRICT_POLICY,
    build_rule_mask,
)

CLEAN = generate_text(1, 100)
# Maps each rule to a synthetic text that fails only that rule.
FAILING_TEXT_BY_RULE = {
    "too_short": generate_text(1, 49),
    "repetitive": f"{generate_text(1, 26, 99)} {generate_text(2, 48)} {generate_text(1, 26, 99)}",
    "many_symbols": CLEAN + "#" * 11,
    "repeated_lines": CLEAN + "\nAgain and again." * 7,
    "short_words": " ".join(a + b for a in "abcdefgh" for b in "stuvwxyz") + ".",
    "long_words": CLEAN.replace(" ", "ificationally "),
    "few_letters": " ".join(map(str, range(1000, 1067))) + " " + CLEAN,
    "shouting": CLEAN.upper(),
    "bullet_list": "• " + CLEAN.replace("\n", "\n - "),
    "trailing_off": CLEAN.replace(".\n", "... \n"),
    "short_lines": generate_text(3, 100, per_line=2),
    "unpunctuated": CLEAN.replace(".", ""),
    "too_long": " ".join(f"w{n}" for n in range(100_001)) + ".",
}


def compute_expected(doc_id, text) -> dict:
    words = words_in(text)
    lines = list(filter(words_in, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_letter_words": sum(any(map(str.isalpha, word)) for word in words),
        "n_lines": len(lines),
    }


def test_full_text_metrics_match_python_reference(spark):
    rng, alphabet = random.Random(0), [
        *"ab#<1",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\xa0",
        "🎁",
    ]
    rows = [
        *make_edge_case_rows(),
        *((n, "".join(rng.choices(alphabet, k=n))) for n in range(200)),
    ]
    expected = [compute_expected(*row) for row in [*rows, (0, "a " * 50_000)]]
    metrics_df = quality.compute_quality_metrics(
        documents(spark, [*rows, (0, "a " * 50_000)])
    )
    assert_same_rows(rows_of(metrics_df.select(*expected[0])), expected)


def test_each_rule_sets_its_own_bit_and_boundary_values_pass(spark):
    passing_texts = [
        CLEAN,
        generate_text(1, 50),
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}",
        CLEAN + "#" * 10,
    ]
    rows = [
        *(
            (build_rule_mask(rule.name), FAILING_TEXT_BY_RULE[rule.name])
            for rule in RULES
        ),
        *((0, t) for t in passing_texts),
    ]
    metrics = rows_of(
        quality.compute_quality_metrics(documents(spark, [*rows, (1, None), (1, "")]))
    )
    assert [row for row in metrics if row["failures"] != row["doc_id"]] == []


@pytest.fixture(scope="module")
def ledger(spark):
    failure_patterns = [
        (),
        ("shouting",),
        ("shouting", "short_lines"),
        ("many_symbols",),
        ("many_symbols",),
        ("many_symbols", "too_short"),
    ]
    rows = [
        (i, build_rule_mask(*rule_names), 10**i)
        for i, rule_names in enumerate(failure_patterns)
    ]
    return spark.createDataFrame(rows, "doc_id long, failures long, n_words long")


@pytest.mark.parametrize(
    ("policy", "kept"), [(BASE_POLICY, 5), (PRODUCTION_POLICY, 2), (STRICT_POLICY, 1)]
)
def test_policies_require_only_precomputed_metrics(ledger, policy, kept):
    actual = rows_of(quality.apply_policy(ledger, policy).filter("kept"))
    assert values(actual, "doc_id", "policy_version") == [
        (n, policy.version) for n in range(kept)
    ]


def test_ablations_report_per_rule_impact(ledger):
    actual = {
        row.pop("rule"): tuple(row.values())
        for row in rows_of(quality.compute_rule_ablations(ledger))
    }
    symbols_mask = build_rule_mask("many_symbols")
    uppercase_mask = build_rule_mask("shouting")
    assert actual["many_symbols"] == (
        3,
        2,
        11_000,
        0,
        symbols_mask,
        symbols_mask | build_rule_mask("too_short"),
    )
    assert actual["shouting"] == (
        2,
        1,
        100,
        1,
        uppercase_mask,
        uppercase_mask | build_rule_mask("short_lines"),
    )
    assert actual["too_short"][:2] == (1, 0) and actual["too_long"] == (
        0,
        0,
        0,
        0,
        None,
        None,
    )


def test_filter_preserves_rows_and_computes_metrics_once(spark, capsys):
    docs = documents(
        spark, [(1, CLEAN), (1, CLEAN), (None, CLEAN), (2, None), (3, "short")]
    )
    filtered_df = quality.filter_by_policy(docs)
    assert_same_rows(rows_of(filtered_df), rows_of(docs.filter("n_chars > 10")))
    filtered_df.explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert plan.count("sort_array(") == 1 and "Python" not in plan
