"""Rule-based quality filtering: compute metrics once per document, then apply any policy later.

The metrics table stores each document's metrics and a bitmask of the rules it fails. Policies and
ablations are bitwise operations on that mask, so they never rescan the text.
"""

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.binding import let
from tillflow.llm.corpus import WHITESPACE_CHAR_CLASS, WORD, sanitize_text


class Rule(NamedTuple):
    """A SQL failure condition on the metrics. Never reuse a ``bit``: stored masks depend on it."""

    bit: int
    name: str
    fails: str


# The rules are language-agnostic, except that they assume whitespace-delimited words.
RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repetitive", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "10 * n_symbols > n_words"),
    Rule(3, "repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule(4, "short_words", "2 * word_chars < 5 * n_words"),
    Rule(5, "long_words", "word_chars > 12 * n_words"),
    Rule(6, "few_letters", "10 * n_letter_words < 6 * n_words"),
    Rule(7, "shouting", "2 * n_capitals > word_chars"),
    Rule(8, "bullet_list", "10 * n_bullet_lines > 9 * n_lines"),
    Rule(9, "trailing_off", "10 * n_ellipsis_lines > 3 * n_lines"),
    Rule(10, "short_lines", "n_words < 3 * n_lines"),
    Rule(11, "unpunctuated", "10 * n_sentence_lines < n_lines"),
    Rule(12, "too_long", "n_words > 100000"),
)
_BITS = {rule.name: 1 << rule.bit for rule in RULES}


def build_rule_mask(*names: str) -> int:
    """Return the failure bitmask for the named rules."""
    return sum({_BITS[name] for name in names})


@dataclass(frozen=True)
class Policy:
    """Keeps documents that fail no ``fatal`` rules and at most ``tolerated`` ``minor`` rules."""

    version: int
    fatal: int
    minor: int = 0
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        within_tolerance = (
            F.bit_count(failures.bitwiseAND(self.minor)) <= self.tolerated
        )
        return (failures.bitwiseAND(self.fatal) == 0) & within_tolerance


BASE_POLICY = Policy(1, fatal=build_rule_mask("too_short", "repetitive"))
PRODUCTION_POLICY = Policy(
    2,
    fatal=BASE_POLICY.fatal
    | build_rule_mask(
        "many_symbols", "repeated_lines", "short_words", "long_words", "few_letters"
    ),
    minor=build_rule_mask(
        "shouting", "bullet_list", "trailing_off", "short_lines", "unpunctuated"
    ),
    tolerated=1,
)
STRICT_POLICY = Policy(
    3,
    fatal=PRODUCTION_POLICY.fatal
    | PRODUCTION_POLICY.minor
    | build_rule_mask("too_long"),
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, full-text quality metrics and the ``failures`` bitmask for each row.

    A null or empty text has all-zero metrics and fails ``too_short``. Rows with a null id and
    duplicate rows are processed normally. Other columns are ignored. Does not shuffle.
    """
    return _with_quality_metrics(docs, F.col("doc_id"))


def apply_policy(
    metrics_df: DataFrame, policy: Policy = PRODUCTION_POLICY
) -> DataFrame:
    """Add the policy's ``kept`` flag and ``policy_version`` to a metrics table."""
    policy_columns = {
        "kept": policy.keeps(F.col("failures")),
        "policy_version": F.lit(policy.version),
    }
    return metrics_df.withColumns(policy_columns)


def filter_by_policy(docs: DataFrame, policy: Policy = PRODUCTION_POLICY) -> DataFrame:
    """Return the rows that pass the policy, with all columns unchanged."""
    metrics_df = _with_quality_metrics(docs, F.struct("*").alias("row"))
    return apply_policy(metrics_df, policy).filter("kept").select("row.*")


def compute_rule_ablations(
    metrics_df: DataFrame, policy: Policy = PRODUCTION_POLICY
) -> DataFrame:
    """Summarise the impact of each rule under a policy. Empty input returns no rows.

    ``n_failed`` counts the documents that fail the rule. Of those, ``n_regained`` (totalling
    ``words_regained`` words) would be kept if the rule were removed, and ``n_at_stake`` are kept
    now but would be dropped if it were fatal. ``implies`` and ``overlaps`` are the bitwise AND and
    OR of the failing documents' bitmasks.
    """
    failures, bit = F.col("failures"), F.col("bit")
    counts_by_mask = metrics_df.groupBy(failures).agg(
        F.count("*").alias("n"), F.sum("n_words").alias("words")
    )
    rules = (
        F.struct(F.lit(name).alias("rule"), F.lit(_BITS[name]).alias("bit"))
        for name in _BITS
    )
    fails_rule = failures.bitwiseAND(bit) != 0
    kept_if_ablated = (
        fails_rule & ~policy.keeps(failures) & policy.keeps(failures.bitwiseXOR(bit))
    )

    def sum_if(condition: Column, col_name: str) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    return (
        counts_by_mask.select("*", F.inline(F.array(*rules)))
        .groupBy("rule")
        .agg(
            sum_if(fails_rule, "n").alias("n_failed"),
            sum_if(kept_if_ablated, "n").alias("n_regained"),
            sum_if(kept_if_ablated, "words").alias("words_regained"),
            sum_if(fails_rule & policy.keeps(failures), "n").alias("n_at_stake"),
            F.bit_and(F.when(fails_rule, failures)).alias("implies"),
            F.bit_or(F.when(fails_rule, failures)).alias("overlaps"),
        )
    )


def _with_quality_metrics(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    # The generator blocks predicate pushdown, so downstream filters do not recompute the metrics.
    metrics_df = docs.select(
        passthrough_col, F.inline(F.array(let(sanitize_text(), _compute_text_metrics)))
    )
    bits = (F.shiftleft(F.expr(rule.fails).cast("long"), rule.bit) for rule in RULES)
    return metrics_df.withColumn(
        "failures", reduce(lambda left, right: left.bitwiseOR(right), bits)
    )


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]

        def count_lines_matching(pattern: str) -> Column:
            return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

        def count_lines_ending_with(pattern: str) -> Column:
            return F.regexp_count(
                text, F.lit(rf"{pattern}[{WHITESPACE_CHAR_CLASS}&&[^\n]]*+(?:\n|\z)")
            )

        non_alpha_word_pattern = rf"(?<![^{WHITESPACE_CHAR_CLASS}])[^\p{{L}}{WHITESPACE_CHAR_CLASS}]++(?![^{WHITESPACE_CHAR_CLASS}])"
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(
                _word_trigrams(words), _count_words_in_repeated_trigrams
            ),
            "n_letter_words": F.size(words)
            - F.regexp_count(text, F.lit(non_alpha_word_pattern)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_bullet_lines": count_lines_matching(
                f"^[{WHITESPACE_CHAR_CLASS}]*[-*•‣◦]"
            ),
            "n_ellipsis_lines": count_lines_ending_with(r"[.…](?<=\.\.\.|…)"),
            "n_sentence_lines": count_lines_ending_with("[.!?\"'”»。！？]"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(F.struct(words.alias("words"), lines.alias("lines")), build_metrics)


def _word_trigrams(words: Column) -> Column:
    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.transform(
        first_words, lambda word, i: F.concat_ws(" ", word, words[i + 1], words[i + 2])
    )


def _count_words_in_repeated_trigrams(triples: Column) -> Column:
    """Count the words covered by a repeated trigram. Sorting makes duplicates adjacent."""

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            previous, following = (
                F.get(sorted_trigrams, i + offset)["triple"] for offset in (-1, 1)
            )
            return entry["triple"].eqNullSafe(previous) | entry["triple"].eqNullSafe(
                following
            )

        duplicates = F.filter(sorted_trigrams, is_duplicate)
        positions = F.transform(
            duplicates, lambda entry: F.sequence(entry["at"], entry["at"] + 2)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    indexed_trigrams = F.transform(
        triples, lambda trigram, i: F.struct(trigram.alias("triple"), i.alias("at"))
    )
    has_duplicates = F.size(F.array_distinct(triples)) < F.size(triples)
    return F.when(
        has_duplicates, let(F.sort_array(indexed_trigrams), count_covered_words)
    ).otherwise(0)
