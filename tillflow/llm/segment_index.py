"""Corpus-wide inverted index of segments, and probe planning to find all candidate matches."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.segments import (
    SimilarityConfig,
    allocate_units,
    empty_signatures,
    words_of,
)
from tillflow.llm.workers import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    map_batches,
    repartition_by_keys,
    encode_utf8,
)
from tillflow.storage.scratch import materialize

# Sets that share shingles are usually in one cluster and are verified together. Sets that share
# only an empty segment are unrelated and verified one by one, so those lists are a last resort.
_FALSE_CANDIDATE_COST = 1e6


class _Entries(NamedTuple):
    """The shared index entries of one set in one band, in columnar form."""

    segment: np.ndarray
    shortened: np.ndarray
    signature: np.ndarray
    n_whole: np.ndarray
    n_shortened: np.ndarray
    pivot: np.ndarray


def find_unique_segments(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return a (doc_id, band) row for each non-empty segment that occurs in only one text."""

    def compute_non_empty_sums(hashes: np.ndarray, band: int) -> list[np.ndarray]:
        sums = similarity.partition(hashes, band)[1]
        return [sums[sums != 0]]

    sums_df = _map_bands(texts, "doc_id", similarity, compute_non_empty_sums, ["sums"])
    segments = sums_df.select("doc_id", "band", F.explode("sums").alias("sum"))
    segment_counts = segments.groupBy("band", "sum").agg(
        F.count("*").alias("owners"), F.min("doc_id").alias("doc_id")
    )
    return segment_counts.filter("owners = 1").select("doc_id", "band")


def find_shared_entries(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the index entries of ``nodes`` (node, text) whose signature occurs more than once.

    An entry is a whole segment or a ``shortened`` variant with one shingle deleted. A set is
    ``indexed`` in its own size band and only probes lower bands. ``n_whole`` and ``n_shortened``
    count the indexed entries with the same ``signature``, and ``pivot`` is the smallest indexed
    node that has it as a whole segment.
    """

    def compute_signatures(hashes: np.ndarray, band: int) -> list[np.ndarray]:
        segments, sums = similarity.partition(hashes, band)
        segment_ids = np.arange(len(sums))
        whole_signatures = sums + empty_signatures(band, segment_ids)
        slots = np.concatenate([2 * segment_ids, 2 * segments + 1])
        return [
            slots,
            np.concatenate([whole_signatures, whole_signatures[segments] - hashes]),
        ]

    # Entries are many times larger than their texts, so repartition to reduce the input per task.
    texts = repartition_by_keys(nodes, "node")
    signatures_df = _map_bands(
        texts, "node", similarity, compute_signatures, ["slot", "signature"]
    )
    entries = signatures_df.select(
        "node", "size", "band", F.inline(F.arrays_zip("slot", "signature"))
    )
    is_whole = F.col("slot") % 2 == 0
    is_indexed = F.expr("shiftright(size, band) = 0")
    posting_stats = entries.groupBy("signature").agg(
        F.count_if(is_indexed & is_whole).alias("n_whole"),
        F.count_if(is_indexed & ~is_whole).alias("n_shortened"),
        F.zeroifnull(F.min(F.when(is_indexed & is_whole, F.col("node")))).alias(
            "pivot"
        ),
        (F.bool_or(is_whole) & (F.count("*") > 1)).alias("recurs"),
    )
    shared_signatures = materialize(
        posting_stats.filter("recurs AND n_whole + n_shortened > 0").drop("recurs")
    )
    derived_columns = {
        "segment": F.shiftright("slot", 1),
        "shortened": ~is_whole,
        "indexed": is_indexed,
    }
    return (
        entries.join(shared_signatures, "signature")
        .withColumns(derived_columns)
        .drop("slot")
    )


def plan_probes(entries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """For each node and band, select the cheapest posting lists that cover all its matches.

    ``in_whole`` and ``in_shortened`` are the signatures to probe among entries of that kind.
    ``anchor`` is the most common pivot of the node's non-empty segments, and so its likeliest match.
    """

    def plan_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            columns = [
                column.to_numpy(False) for column in batch["entries"].values.flatten()
            ]
            offsets = batch["entries"].offsets.to_pylist()
            rows = zip(
                batch["size"].to_pylist(),
                batch["band"].to_pylist(),
                offsets,
                offsets[1:],
            )
            plans = [
                _plan_band_probes(
                    similarity,
                    size,
                    band,
                    _Entries(*(column[start:stop] for column in columns)),
                )
                for size, band, start, stop in rows
            ]
            anchors, in_whole, in_shortened = zip(*plans)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "anchor": pa.array(anchors, pa.int64()),
                    "in_whole": _to_list_array(in_whole),
                    "in_shortened": _to_list_array(in_shortened),
                }
            )

    entries_agg = F.collect_list(F.struct(*_Entries._fields)).alias("entries")
    schema = "node long, anchor long, in_whole array<long>, in_shortened array<long>"
    return map_batches(
        entries.groupBy("node", "size", "band").agg(entries_agg), plan_batches, schema
    )


def _plan_band_probes(
    similarity: SimilarityConfig, size: int, band: int, entries: _Entries
) -> tuple[int | None, np.ndarray, np.ndarray]:
    is_whole = ~entries.shortened
    n_other_whole = entries.n_whole - (is_whole & (band == size.bit_length()))
    is_non_empty = entries.signature != empty_signatures(band, entries.segment).view(
        np.int64
    )

    def compute_segment_costs(posting_lengths: np.ndarray) -> np.ndarray:
        weighted_lengths = np.where(
            is_non_empty, posting_lengths, _FALSE_CANDIDATE_COST * posting_lengths
        )
        return np.bincount(
            entries.segment, weighted_lengths, similarity.segment_count(band)
        )

    equal_costs = compute_segment_costs(n_other_whole * is_whole)
    neighbour_costs = compute_segment_costs(
        np.where(is_whole, entries.n_shortened, n_other_whole)
    )
    required_units = similarity.units_to_probe(size, band)
    units = allocate_units(equal_costs, neighbour_costs, required_units)[
        entries.segment
    ]
    in_whole = (units >= np.where(is_whole, 1, 2)) & (n_other_whole > 0)
    in_shortened = is_whole & (units == 2) & (entries.n_shortened > 0)

    pivots, counts = np.unique(
        entries.pivot[is_whole & is_non_empty & (n_other_whole > 0)], return_counts=True
    )
    anchor = int(pivots[counts.argmax()]) if len(counts) else None
    return anchor, entries.signature[in_whole], entries.signature[in_shortened]


def _map_bands(
    texts: DataFrame,
    key_col: str,
    similarity: SimilarityConfig,
    band_fn: Callable[[np.ndarray, int], list[np.ndarray]],
    output_cols: list[str],
) -> DataFrame:
    """Return ``key_col``, size, band and the arrays from ``band_fn`` for each text and band."""

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            records = []
            for row_index, words in enumerate(
                map(words_of, encode_utf8(batch["text"]))
            ):
                hashes = similarity.shingle_hashes(words) if words else ()
                for band in similarity.bands(len(hashes)):
                    records.append(
                        (row_index, len(hashes), band, *band_fn(hashes, band))
                    )
            if records:
                row_indices, sizes, bands, *arrays = zip(*records)
                columns = {
                    key_col: batch[key_col].take(list(row_indices)),
                    "size": sizes,
                    "band": bands,
                }
                yield pa.record_batch(
                    columns | dict(zip(output_cols, map(_to_list_array, arrays)))
                )

    schema = f"{key_col} long, size long, band long" + "".join(
        f", {n} array<long>" for n in output_cols
    )
    return map_batches(texts.select(key_col, "text"), process_batches, schema)


def _to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(arrays).view(np.int64),
        lengths_to_offsets(list(map(len, arrays))),
    )
