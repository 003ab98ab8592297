"""Store a corpus as grammar-compressed binary files of token ids with random access.

A folder holds one file per task and ``manifest.parquet``, which has a row for each shard: its
location, its documents, and its ``start`` token offset in the corpus. A file is a series of shards.
A shard holds whole documents and has the following little-endian layout:

    header         see ``_HEADER``
    doc ids        int64 for each document; null ids come first and are stored as 0
    doc lengths    uint32 for each document
    terminals      uint32 token id for each terminal symbol
    rule lengths   uint32 for each rule: the number of ids that it expands to
    rules          two symbols for each rule
    sequence       the symbols that expand to the shard's ids
    checksum       uint32 CRC-32 of all the above
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.corpus import select_id_and_text
from tillflow.llm.grammar import Grammar
from tillflow.llm.task_files import create_output_folder, open_file, publishing
from tillflow.llm.tokenizing import TOKEN_ID_DTYPE, json_encoder, broadcast_vocabulary
from tillflow.llm.workers import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    map_batches,
    iter_rows,
    repartition_by_keys,
)
from tillflow.operators.running_totals import with_exclusive_running_totals
from tillflow.storage.files import Location
from tillflow.storage.scratch import materialize

SHARD_TOKENS = 1 << 20

# Magic bytes; bytes per symbol; counts of documents, null doc ids, terminals, rules and symbols.
_HEADER = struct.Struct("<8s6I")
_MAGIC_BYTES = b"REPAIR01"
_MANIFEST_SCHEMA = (
    "file string, part int, offset long, size long, first_doc_id long, last_doc_id long,"
    " n_docs long, n_tokens long, n_rules long, n_symbols long"
)


class Shard(NamedTuple):
    """Consecutive documents and the grammar that encodes their token ids."""

    doc_ids: list[int | None]
    doc_lengths: np.ndarray
    grammar: Grammar

    def to_bytes(self) -> bytes:
        grammar = self.grammar
        symbol_width = grammar.sequence.itemsize
        counts = (len(grammar.terminals), len(grammar.rules), len(grammar.sequence))
        header = _HEADER.pack(
            _MAGIC_BYTES,
            symbol_width,
            len(self.doc_ids),
            self.doc_ids.count(None),
            *counts,
        )
        sections = (
            np.array([doc_id or 0 for doc_id in self.doc_ids], "<i8"),
            np.concatenate(
                [self.doc_lengths, grammar.terminals, grammar.rule_lengths]
            ).astype("<u4"),
            np.concatenate([grammar.rules.ravel(), grammar.sequence]).astype(
                f"<u{symbol_width}"
            ),
        )
        body = b"".join([header, *sections])
        return body + zlib.crc32(body).to_bytes(4, "little")

    @classmethod
    def from_bytes(cls, data: bytes) -> "Shard":
        if (
            not data.startswith(_MAGIC_BYTES)
            or zlib.crc32(data[:-4]).to_bytes(4, "little") != data[-4:]
        ):
            raise ValueError("not a token shard, or a damaged one")
        _, symbol_width, n_docs, n_null_ids, n_terminals, n_rules, n_symbols = (
            _HEADER.unpack_from(data)
        )
        position = _HEADER.size

        def read_section(dtype: str, count: int) -> np.ndarray:
            nonlocal position
            values = np.frombuffer(data, dtype, count, position)
            position += values.nbytes
            return values

        doc_ids = [None] * n_null_ids + read_section("<i8", n_docs)[
            n_null_ids:
        ].tolist()
        doc_lengths, terminals = read_section("<u4", n_docs), read_section(
            "<u4", n_terminals
        )
        rule_lengths = read_section("<u4", n_rules)
        rules = read_section(f"<u{symbol_width}", 2 * n_rules).reshape(-1, 2)
        grammar = Grammar(
            terminals, rules, rule_lengths, read_section(f"<u{symbol_width}", n_symbols)
        )
        return cls(doc_ids, doc_lengths, grammar)


def write_token_shards(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Write all documents' token ids to a new folder in ``doc_id`` order and return the manifest.

    Each document ends with ``end_id``, which is the only token for null or empty text. A shard ends
    with the document that brings it to ``shard_tokens``, however long that document is. Rows with a
    null id come first; rows with duplicate ids are all written, ordered by text. Other columns are
    ignored. Empty input produces an empty manifest.
    """
    spark = docs_df.sparkSession
    folder_uri = create_output_folder(spark, folder)
    vocabulary = broadcast_vocabulary(spark, tokenizer_path)

    def tokenize_docs(batches: Batches) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in batches:
            tokens = (
                json_encoder(vocabulary.value).encode(batch["text"]).ended_with(end_id)
            )
            yield from zip(
                batch["doc_id"].to_pylist(), np.split(tokens.ids, tokens.bounds[1:-1])
            )

    def write_partition(batches: Batches) -> Batches:
        shards = _build_compressed_shards(tokenize_docs(batches), shard_tokens)
        if first_shard := next(shards, None):
            yield _write_shard_file(
                folder_uri,
                TaskContext.get().partitionId(),
                chain([first_shard], shards),
            )

    partitioned_df = select_id_and_text(docs_df).repartitionByRange("doc_id")
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    shards_df = materialize(map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA))
    manifest_df = with_exclusive_running_totals(
        shards_df, F.col("part"), F.col("offset"), {"start": F.col("n_tokens")}
    )
    manifest_df.write.parquet(f"{folder}/manifest.parquet")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's manifest, which has one row per shard."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest.parquet"
    )


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document in a folder: doc_id, start, n_tokens, and ``ids`` as little-endian uint32."""
    folder_uri = Location(spark, folder).full_uri()

    def read_partition(batches: Batches) -> Batches:
        for entry in iter_rows(batches):
            shard = _read_shard(
                folder_uri, entry["file"], entry["offset"], entry["size"]
            )
            doc_offsets = lengths_to_offsets(shard.doc_lengths)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard.doc_ids, pa.int64()),
                    "start": entry["start"] + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": to_binary_array(
                        shard.grammar.expand().astype(TOKEN_ID_DTYPE, copy=False),
                        doc_offsets,
                    ),
                }
            )

    shards_df = repartition_by_keys(read_manifest(spark, folder), "start")
    return map_batches(
        shards_df, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_ranges(ranges_df: DataFrame, folder: str) -> DataFrame:
    """Read the ``ids`` of each distinct range (``start``, ``length``) of the corpus as uint32 bytes.

    Only shards that overlap a range are read, and only the range is decompressed. Ranges are
    clipped to the end of the corpus; a range that contains no tokens produces no row.
    """
    spark = ranges_df.sparkSession
    folder_uri = Location(spark, folder).full_uri()

    def extract_slices(batches: Batches) -> Batches:
        read_shard = lru_cache(maxsize=1)(_read_shard)
        for batch in batches:
            for row_index, overlap in enumerate(batch.to_pylist()):
                shard = read_shard(
                    folder_uri, overlap["file"], overlap["offset"], overlap["size"]
                )
                ids = shard.grammar.extract(overlap["first"], overlap["stop"]).astype(
                    TOKEN_ID_DTYPE
                )
                slice_keys = batch.slice(row_index, 1).select(
                    ["start", "length", "base"]
                )
                yield slice_keys.append_column("ids", pa.array([ids.tobytes()]))

    overlaps_df = _join_ranges_to_shards(ranges_df, read_manifest(spark, folder))
    partitioned_df = repartition_by_keys(overlaps_df, "base").sortWithinPartitions(
        "base"
    )
    slices_df = map_batches(
        partitioned_df, extract_slices, "start long, length long, base long, ids binary"
    )
    concatenated_ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY base)")
    return slices_df.groupBy("start", "length").agg(concatenated_ids.alias("ids"))


def _join_ranges_to_shards(ranges_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Range-join token ranges to the shards they overlap, using fixed-size bins as the join key."""

    def to_bin(position: Column) -> Column:
        return F.call_function("div", position, F.lit(SHARD_TOKENS))

    def explode_bins(df: DataFrame, start_col: str, length_col: str) -> DataFrame:
        bins = F.sequence(
            to_bin(F.col(start_col)), to_bin(F.col(start_col) + F.col(length_col) - 1)
        )
        return df.withColumn("cell", F.explode(bins))

    distinct_ranges_df = ranges_df.select(
        F.col("start").cast("long"), F.col("length").cast("long")
    ).distinct()
    shards_df = explode_bins(
        manifest_df.withColumnRenamed("start", "base"), "base", "n_tokens"
    )
    overlap_start = F.greatest("start", "base")
    overlap_stop = F.least(
        F.col("start") + F.col("length"), F.col("base") + F.col("n_tokens")
    )
    joined_df = explode_bins(distinct_ranges_df, "start", "length").join(
        shards_df, "cell"
    )
    overlaps_df = joined_df.filter(
        (overlap_start < overlap_stop) & (to_bin(overlap_start) == F.col("cell"))
    )
    return overlaps_df.withColumns(
        {"first": overlap_start - F.col("base"), "stop": overlap_stop - F.col("base")}
    )


def _build_compressed_shards(
    docs: Iterator[tuple[int | None, np.ndarray]], shard_tokens: int
) -> Iterator[Shard]:
    for first_doc in docs:
        shard_docs = [first_doc]
        n_tokens = len(first_doc[1])
        while n_tokens < shard_tokens and (doc := next(docs, None)):
            shard_docs.append(doc)
            n_tokens += len(doc[1])
        doc_ids, token_ids = zip(*shard_docs)
        yield Shard(
            list(doc_ids),
            np.array(list(map(len, token_ids))),
            Grammar.of(np.concatenate(token_ids)),
        )


def _write_shard_file(
    folder_uri: str, part: int, shards: Iterable[Shard]
) -> pa.RecordBatch:
    name = f"part-{part:06d}.tokens"
    entries = []
    with publishing(folder_uri, name) as output:
        for shard in shards:
            entries.append(
                {
                    "offset": output.tell(),
                    "size": output.write(shard.to_bytes()),
                    "first_doc_id": shard.doc_ids[0],
                    "last_doc_id": shard.doc_ids[-1],
                    "n_docs": len(shard.doc_ids),
                    "n_tokens": shard.doc_lengths.sum(),
                    "n_rules": len(shard.grammar.rules),
                    "n_symbols": len(shard.grammar.sequence),
                }
            )
    int64_columns = {
        key: pa.array([entry[key] for entry in entries], pa.int64())
        for key in entries[0]
    }
    partition_ids = pa.array([part] * len(entries), pa.int32())
    return pa.record_batch(
        {"file": [name] * len(entries), "part": partition_ids, **int64_columns}
    )


def _read_shard(folder_uri: str, name: str, offset: int, size: int) -> Shard:
    with open_file(folder_uri, name) as source:
        return Shard.from_bytes(source.read_at(size, offset))
