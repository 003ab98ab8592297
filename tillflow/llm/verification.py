"""Exact similarity verification of candidate texts, comparing shingles rather than hashes."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.segments import Shingle, SimilarityConfig, words_of
from tillflow.llm.workers import (
    Batches,
    rows_to_batches,
    map_batches,
    iter_rows,
    get_shuffle_partitions,
    encode_utf8,
)
from tillflow.operators.joins import lookup_join
from tillflow.storage.scratch import materialize

BLOCK_SHINGLES = 200_000

# Probes are streamed while members stay in memory, so a task can handle more probes than members.
_PROBES_PER_MEMBER = 2
# Comparisons grow with members times probes, so large groups of short texts are split as well.
_SMALL_BLOCK_TEXTS = 128
_MAX_EXTRA_PARTS = 8
_LINKS_SCHEMA = pa.schema(
    {"node": pa.int64(), "other": pa.int64(), "n_links": pa.int64()}
)


class Block:
    """Inverted index of similar shingle sets, stored as deltas from their majority shingles.

    Two sets have the same symmetric difference as their deltas, which are small. A single lookup
    therefore gives the exact distance from a probe to every member.
    """

    def __init__(self, members: list[set[Shingle]], similarity: SimilarityConfig):
        counts = Counter(chain.from_iterable(members))
        self._similarity = similarity
        self._usual = {
            shingle for shingle, count in counts.items() if 2 * count > len(members)
        }
        self._sizes = np.array([len(shingles) for shingles in members])
        self._holders: dict[Shingle, list[int]] = defaultdict(list)
        self._unusual = np.zeros(len(members), np.int64)
        for index, shingles in enumerate(members):
            delta = shingles ^ self._usual
            self._unusual[index] = len(delta)
            for shingle in delta:
                self._holders[shingle].append(index)

    def links(self, shingles: set[Shingle]) -> np.ndarray:
        """Return a boolean mask of the members that match a probe with these shingles."""
        delta = shingles ^ self._usual
        postings = chain.from_iterable(
            self._holders.get(shingle, ()) for shingle in delta
        )
        overlaps = np.bincount(
            np.fromiter(postings, np.intp), minlength=len(self._sizes)
        )
        distances = len(delta) + self._unusual - 2 * overlaps
        return distances <= self._similarity.max_distance(len(shingles), self._sizes)


def verify_pairs(
    pairs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Flag ``pairs`` (node, other) as ``linked`` if their texts meet the similarity threshold."""

    def is_similar(text: bytes, other_text: bytes) -> bool:
        left = _build_shingle_set(text, similarity)
        right = _build_shingle_set(other_text, similarity)
        return len(left ^ right) <= similarity.max_distance(len(left), len(right))

    def verify(batches: Batches) -> Batches:
        for batch in batches:
            linked = map(
                is_similar, encode_utf8(batch["text"]), encode_utf8(batch["other_text"])
            )
            yield batch.select(["node", "other"]).append_column(
                "linked", pa.array(linked, "bool")
            )

    texts = nodes.select("node", "text")
    text_pairs = pairs.join(texts, "node").join(
        texts.toDF("other", "other_text"), "other"
    )
    return map_batches(text_pairs, verify, "node long, other long, linked boolean")


def verify_visits(
    visits: DataFrame,
    families: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return edges (node, other) that connect each probe to all family members it matches.

    ``visits`` (the probes) and ``families`` (the members) both have the columns node and family.
    To keep tasks small, a large family is split into blocks of about ``block_shingles`` shingles
    and its probes into groups (``party``). A task never emits more edges than it has members and
    probes. Rows with a null ``other`` hold partial counts of a node's ``n_links``: the sum of
    ``copies`` over its matches. Each pair is counted once, when its larger set is the probe.
    """
    roles = families.withColumn("visits", F.lit(False)).unionByName(
        visits.withColumn("visits", F.lit(True))
    )
    roles = materialize(roles.join(nodes.select("node", "size", "copies"), "node"))

    def count_splits(has_role: Column, target_shingles: int) -> Column:
        by_size = F.ceil(F.sum(F.when(has_role, F.col("size"))) / target_shingles)
        by_count = F.least(
            F.ceil(F.count_if(has_role) / _SMALL_BLOCK_TEXTS), F.lit(_MAX_EXTRA_PARTS)
        )
        return F.greatest(by_size, by_count)

    split_counts = roles.groupBy("family").agg(
        count_splits(~F.col("visits"), block_shingles).alias("blocks"),
        count_splits(F.col("visits"), block_shingles * _PROBES_PER_MEMBER).alias(
            "parties"
        ),
    )
    assigned = lookup_join(
        roles, split_counts.filter("parties > 0"), ["family"], "inner"
    )
    assigned = assigned.join(nodes.select("node", F.col("text").cast("binary")), "node")
    for split_col, count_col, replicate_probes in (
        ("block", "blocks", True),
        ("party", "parties", False),
    ):
        hashed_split = F.array(F.pmod(F.xxhash64("node"), count_col))
        all_splits = F.sequence(F.lit(0), F.col(count_col) - 1)
        target_splits = F.when(
            F.col("visits") == replicate_probes, all_splits
        ).otherwise(hashed_split)
        assigned = assigned.withColumn(split_col, F.explode(target_splits))

    group_keys = ("family", "block", "party")

    def verify(batches: Batches) -> Batches:
        groups = (
            rows for _, rows in groupby(iter_rows(batches), itemgetter(*group_keys))
        )
        return rows_to_batches(
            (edge for rows in groups for edge in _verify_block(rows, similarity)),
            _LINKS_SCHEMA,
        )

    # Assign a family's (block, party) groups to consecutive partitions to avoid collisions.
    task_id = F.hash("family") + F.col("block") * F.col("parties") + F.col("party")
    task_rows = assigned.select(
        task_id.alias("task"), *group_keys, "visits", "node", "size", "copies", "text"
    )
    num_partitions = get_shuffle_partitions(nodes.sparkSession)
    partitioned = task_rows.repartitionById(
        num_partitions, F.pmod("task", F.lit(num_partitions)).cast("int")
    )
    return map_batches(
        partitioned.sortWithinPartitions(*group_keys, "visits", "node"),
        verify,
        _LINKS_SCHEMA,
    )


def _verify_block(
    members_then_probes: Iterable[dict], similarity: SimilarityConfig
) -> Iterator[dict]:
    members = []
    for is_probe, rows in groupby(members_then_probes, itemgetter("visits")):
        if not is_probe:
            members = list(rows)
        elif members:
            yield from _compare_with_members(members, rows, similarity)


def _compare_with_members(
    members: list[dict], probes: Iterable[dict], similarity: SimilarityConfig
) -> Iterator:
    block = Block(
        [_build_shingle_set(member["text"], similarity) for member in members],
        similarity,
    )
    nodes, sizes, copies = np.array(
        [*map(itemgetter("node", "size", "copies"), members)]
    ).T
    # Union-find: members connected by a probe share a root, and later probes link only to the root.
    roots = nodes.copy()
    link_counts = np.zeros_like(nodes)
    for probe in probes:
        node, size = probe["node"], probe["size"]
        is_linked = block.links(_build_shingle_set(probe["text"], similarity))
        matched_roots = np.unique(roots[is_linked])
        roots[np.isin(roots, matched_roots[1:])] = matched_roots[:1]
        yield from ({"node": node, "other": root} for root in matched_roots)

        is_counted = is_linked & ((sizes < size) | (sizes == size) & (nodes < node))
        link_counts[is_counted] += probe["copies"]
        yield {"node": node, "n_links": copies[is_counted].sum()}
    yield from (
        {"node": node, "n_links": count}
        for node, count in zip(nodes, link_counts)
        if count
    )


def _build_shingle_set(text: bytes, similarity: SimilarityConfig) -> set[Shingle]:
    return set(similarity.shingles(words_of(text)))
