"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than the context window are split. Each sequence is a bin, and pieces are
assigned, longest first, to the open bin with the least remaining capacity that fits them.
"""

from collections import defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.llm.corpus import select_id_and_text
from tillflow.llm.tokenizing import TOKEN_ID_DTYPE, json_encoder, broadcast_vocabulary
from tillflow.llm.workers import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    map_batches,
    get_shuffle_partitions,
)
from tillflow.storage.scratch import materialize

CONTEXT_LENGTH = 4096
PIECES_PER_GROUP = 8192


class BinCapacityIndex:
    """Index of one group's bins by remaining capacity, backed by a segment tree.

    Leaf ``r`` is set if some bin has room for exactly ``r`` more tokens, and an internal node is
    set if any leaf below it is. Finding the best fit takes O(log window) time.
    """

    def __init__(self, window: int):
        self._window = window
        self._first_leaf = 1 << window.bit_length()
        self._tree = bytearray(2 * self._first_leaf)
        self._by_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting bin, or a new one, and return (bin id, offset)."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"a piece of {length} tokens does not suit a window of {self._window}"
            )
        capacity = self._least_room(length)
        if capacity is None:
            bin_id, capacity = self._opened, self._window
            self._opened += 1
        else:
            bin_id = self._by_room[capacity].pop()
            self._refresh(capacity)
        if capacity > length:
            self._by_room[capacity - length].append(bin_id)
            self._refresh(capacity - length)
        return bin_id, self._window - capacity

    def _least_room(self, length: int) -> int | None:
        tree, node = self._tree, self._first_leaf + length
        while not tree[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._first_leaf:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        return node - self._first_leaf

    def _refresh(self, capacity: int) -> None:
        tree = self._tree
        node = self._first_leaf + capacity
        is_set = bool(self._by_room[capacity])
        while node and tree[node] != is_set:
            tree[node] = is_set
            is_set = is_set or tree[node ^ 1]
            node //= 2


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, eos_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into full windows plus a remainder.

    Returns doc_id, ``start`` (the piece's token offset in the document), length, doc_tokens, and
    ``ids`` as little-endian uint32. A null or empty text yields one piece with only the EOS token.
    Rows with a null id and repeated rows are chunked normally. Other columns are ignored.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Batches) -> Batches:
        for batch in batches:
            tokens = (
                json_encoder(vocabulary.value).encode(batch["text"]).ended_with(eos_id)
            )
            doc_lengths = np.diff(tokens.bounds)
            piece_counts = -(-doc_lengths // window)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            starts = (
                np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
            ) * window
            lengths = np.minimum(doc_lengths[doc_idx] - starts, window)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_lengths[doc_idx],
                    "ids": to_binary_array(
                        tokens.ids.astype(TOKEN_ID_DTYPE), lengths_to_offsets(lengths)
                    ),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(select_id_and_text(docs), chunk_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    window: int = CONTEXT_LENGTH,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` using best-fit decreasing.

    Pieces are hashed into groups of about ``group_pieces``, and each group is packed independently.
    This bounds task memory and mixes sources, at the cost of about one partly filled sequence per
    group. Ties in length are broken by ``doc_id`` and ``start``, so the result does not depend on
    input partitioning. Sequence ids are unique but not consecutive. Existing placements are
    overwritten and other columns are passed through. Empty input returns an empty result.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    num_groups = max(1, ceil(pieces.count() / group_pieces))

    def pack_batches(batches: Batches) -> Batches:
        current_group = bins = None
        for batch in batches:
            sequence_ids, offsets = [], []
            for group, length in zip(
                batch["sequence_id"].to_pylist(), batch["length"].to_pylist()
            ):
                if group != current_group:
                    current_group = group
                    bins = BinCapacityIndex(window)
                bin_id, offset = bins.place(length)
                sequence_ids.append(bin_id * num_groups + group)
                offsets.append(offset)
            packed = batch.drop_columns("sequence_id").append_column(
                "sequence_id", sequence_ids
            )
            yield packed.append_column("offset", offsets)

    # Before packing, sequence_id holds the group id, which is also the group's first sequence id.
    grouped = pieces.withColumn(
        "sequence_id", F.pmod(F.xxhash64("doc_id", "start"), F.lit(num_groups))
    )
    num_partitions = min(num_groups, get_shuffle_partitions(pieces.sparkSession))
    partitioned = grouped.repartitionById(
        num_partitions, F.col("sequence_id").cast("int")
    )
    ordered = partitioned.sortWithinPartitions(
        "sequence_id", F.desc("length"), "doc_id", "start"
    )
    return map_batches(
        ordered, pack_batches, StructType([*grouped.schema]).add("offset", "long")
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Concatenate the ``packed`` pieces into one row per training sequence.

    ``ids`` are little-endian uint32, padded to ``window`` tokens unless ``n_tokens`` is a power of
    two. ``doc_ids`` and ``offsets`` mark where each piece starts, for building attention masks.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences.withColumn(
        "ids",
        F.rpad("ids", (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"), padding),
    )
