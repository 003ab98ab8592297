"""Exact token statistics for a corpus, all derived from one histogram of document lengths.

The corpus is tokenized once. The histogram has a row per distinct length, and ``n`` distinct lengths
require at least ``n * (n - 1) / 2`` tokens, so it stays small enough to store and query repeatedly.
"""

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import select_id_and_text
from tillflow.llm.tokenizing import json_encoder, broadcast_vocabulary
from tillflow.llm.workers import Batches, map_batches
from tillflow.operators.running_totals import with_exclusive_running_totals
from tillflow.storage.scratch import materialize

_LENGTHS_PER_BLOCK = 256


def compute_token_lengths(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for every row, without truncation or special tokens.

    Null or empty text has zero tokens. Rows with a null id and duplicate rows are included.
    Other columns are ignored.
    """
    vocabulary = broadcast_vocabulary(docs_df.sparkSession, tokenizer_path)

    def count_tokens(batches: Batches) -> Batches:
        for batch in batches:
            tokens = json_encoder(vocabulary.value).encode(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": np.diff(tokens.bounds)}
            )

    return map_batches(
        select_id_and_text(docs_df), count_tokens, "doc_id long, n_tokens long"
    )


def build_length_histogram(lengths_df: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens`` (null counts as 0), or no rows for empty input.

    ``n_docs`` counts the documents of that length. ``longer_docs`` and ``longer_tokens`` are suffix
    sums over all greater lengths. ``quantile`` is the fraction of documents at or below that length,
    and ``truncated_tokens`` is what remains of ``total_tokens`` with that length as the context limit.
    """
    length = F.zeroifnull(F.col("n_tokens")).cast("long").alias("n_tokens")
    counts_df = materialize(
        lengths_df.groupBy(length).agg(F.count("*").alias("n_docs"))
    )
    doc_count = F.col("n_docs")
    token_count = F.col("n_docs") * F.col("n_tokens")
    total_docs, total_tokens = counts_df.agg(
        F.sum(doc_count), F.sum(token_count)
    ).first()

    longest_first = -F.col("n_tokens")
    block = F.floor(longest_first / _LENGTHS_PER_BLOCK)
    suffix_sum_cols = {"longer_docs": doc_count, "longer_tokens": token_count}
    totals_df = with_exclusive_running_totals(
        counts_df, block, longest_first, suffix_sum_cols
    ).withColumns(
        {
            "total_docs": F.lit(total_docs).cast("long"),
            "total_tokens": F.lit(total_tokens).cast("long"),
        }
    )
    return totals_df.withColumns(
        {
            "quantile": (F.col("total_docs") - F.col("longer_docs"))
            / F.col("total_docs"),
            "truncated_tokens": _retained_tokens(F.col("n_tokens")),
        }
    )


def compute_truncation_totals(
    histogram_df: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """For each ``context_limit``, count the documents that exceed it and the tokens kept and lost."""
    exploded_df = histogram_df.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    within_limit = F.col("n_tokens") <= F.col("context_limit")

    def total_over_limit(metric: str) -> Column:
        suffix_sum = F.when(within_limit, F.col(f"longer_{metric}")).otherwise(
            F.col(f"total_{metric}")
        )
        return F.min(suffix_sum).alias(f"longer_{metric}")

    totals_df = exploded_df.groupBy("context_limit", "total_tokens").agg(
        *map(total_over_limit, ("docs", "tokens"))
    )
    retained_tokens = _retained_tokens(F.col("context_limit"))
    return totals_df.select(
        "context_limit",
        "longer_docs",
        retained_tokens.alias("truncated_tokens"),
        (F.col("total_tokens") - retained_tokens).alias("lost_tokens"),
    )


def compute_length_quantiles(
    histogram_df: DataFrame, fractions: Sequence[float]
) -> DataFrame:
    """For each ``fraction``, return the smallest ``n_tokens`` covering at least that share of documents."""
    decimal_fractions = F.lit([Decimal(str(fraction)) for fraction in fractions]).cast(
        "array<decimal(13, 12)>"
    )
    exploded_df = histogram_df.withColumn("fraction", F.explode(decimal_fractions))
    cumulative_docs = F.col("total_docs") - F.col("longer_docs")
    candidates_df = exploded_df.filter(
        cumulative_docs >= F.col("fraction") * F.col("total_docs")
    )
    by_fraction = candidates_df.groupBy(
        F.col("fraction").cast("double").alias("fraction")
    )
    return by_fraction.agg(F.min("n_tokens").alias("n_tokens"))


def _retained_tokens(limit: Column) -> Column:
    return F.col("total_tokens") - F.col("longer_tokens") + limit * F.col("longer_docs")
