"""Read and write web pages as dictionary-compressed WARC archives.

A folder contains one ``.warc.zst`` file per task, each with a dictionary trained on its first
records, and ``index.parquet``, which maps each page to the location of its record.
"""

import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.llm import warc_records
from tillflow.llm.corpus import row_key, sanitize_text
from tillflow.llm.task_files import create_output_folder, open_file, publishing
from tillflow.llm.workers import (
    Batches,
    rows_to_batches,
    map_batches,
    iter_rows,
    repartition_by_keys,
)
from tillflow.operators.joins import lookup_join
from tillflow.storage.files import Location
from tillflow.storage.scratch import materialize

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_DEFAULT_URL = "about:blank"

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "size": pa.int64(),
    }
)
_PAGES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


class CompressionConfig(NamedTuple):
    """Zstandard settings: level, maximum dictionary size and training sample size per file."""

    level: int = 6
    dictionary_bytes: int = 110 << 10
    sample_bytes: int = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    compression: CompressionConfig = CompressionConfig(),
) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to a new folder as WARC records and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id is written as a response record and the others as revisit records that refer to it. A null
    html becomes an empty payload and a null url becomes ``about:blank``; spaces and control
    characters in a url are percent-encoded. Rows with a null id are always responses. Duplicate
    rows each get a record, and other columns are ignored. Empty input produces no archives and an
    empty index. Records are timestamped with ``captured_at``, which defaults to the current time.
    """
    spark = pages.sparkSession
    folder_uri = create_output_folder(spark, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Batches) -> Batches:
        records = (
            (page["page_id"], _page_to_record(page, date))
            for page in iter_rows(batches)
        )
        name = f"part-{TaskContext.get().partitionId():06d}.warc.zst"
        return rows_to_batches(
            _write_archive_file(folder_uri, name, date, records, compression),
            _INDEX_SCHEMA,
        )

    keyed_pages = pages.select(
        row_key("page_id", "html").alias("row_key"),
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    with_originals = keyed_pages.join(
        materialize(_find_revisits(keyed_pages, min_revisit_bytes)), "row_key", "left"
    )
    # Sort so that task retries write identical files.
    index = map_batches(
        with_originals.sortWithinPartitions("row_key", "url"),
        write_partition,
        _INDEX_SCHEMA,
    )
    index.write.parquet(f"{folder}/index.parquet")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``file``, ``offset`` and ``size`` of each page's compressed record in a folder."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index.parquet"
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all pages in a folder and verify their digests.

    Returns page_id, url, record_id, record_type, ``refers_to`` (the original page of a revisit),
    payload_bytes, payload_digest and ``payload``, which is null for a revisit.
    """
    folder_uri = Location(spark, folder).full_uri()

    def iter_records(batches: Batches) -> Iterator[warc_records.WarcRecord]:
        for entry in iter_rows(batches):
            with open_file(folder_uri, entry["file"]) as source:
                yield from warc_records.read_records(source)

    return _read_pages(
        repartition_by_keys(
            read_index(spark, folder).select("file").distinct(), "file"
        ),
        iter_records,
    )


def fetch_pages(entries: DataFrame, folder: str) -> DataFrame:
    """Like :func:`read_archives`, but decompress only the records for the given index entries."""
    folder_uri = Location(entries.sparkSession, folder).full_uri()

    def iter_records(batches: Batches) -> Iterator[warc_records.WarcRecord]:
        for name, file_entries in groupby(
            iter_rows(batches), lambda entry: entry["file"]
        ):
            with open_file(folder_uri, name) as source:
                decompressor = warc_records.create_decompressor(source)
                for entry in file_entries:
                    frame = source.read_at(entry["size"], entry["offset"])
                    yield from warc_records.parse_records(
                        io.BytesIO(decompressor.decompress(frame))
                    )

    locations = repartition_by_keys(entries.select("file", "offset", "size"), "file")
    return _read_pages(locations.sortWithinPartitions("file", "offset"), iter_records)


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map duplicate pages to their ``original`` by SHA-256, as SHA-1 is not collision-resistant."""
    eligible = pages.where(
        F.col("page_id").isNotNull() & (F.octet_length("payload") >= min_bytes)
    )
    content_hash = F.unhex(F.sha2("payload", 256)).alias("content")
    digests = materialize(eligible.select("row_key", "url", content_hash))
    groups = digests.groupBy("content").agg(
        F.min(F.struct("row_key", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    matched = lookup_join(
        digests.drop("url"), groups.where("copies > 1"), ["content"], "inner"
    )
    revisits = matched.where(F.col("row_key.id") != F.col("original.row_key.id"))
    return revisits.select("row_key", "original").distinct()


def _page_to_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(date, *page["row_key"].values()),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": warc_records.compute_digest(payload),
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(date, *original["row_key"].values()),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original["row_key"]["id"],
        }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    return warc_records.format_record(
        fields, http_header if original else http_header + payload
    )


def _record_to_page(record: warc_records.WarcRecord) -> dict:
    fields = record.fields
    response = io.BytesIO(record.block)
    response.readline()
    content_length = warc_records.parse_headers(response).get("content-length")
    payload = response.read() if fields["warc-type"] == "response" else None
    digest = (
        fields["warc-payload-digest"]
        if payload is None
        else warc_records.compute_digest(payload)
    )
    page_id = fields.get("page-id")
    refers_to = fields.get("refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["warc-target-uri"],
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(content_length) if payload is None else len(payload),
        "payload_digest": digest.removeprefix("sha1:"),
        "payload": payload,
    }


def _write_archive_file(
    folder_uri: str,
    name: str,
    date: str,
    records: Iterator[tuple],
    compression: CompressionConfig,
) -> Iterator[dict]:
    """Write (page id, record) pairs to one archive and yield an index row for each."""
    buffered = []
    remaining_bytes = compression.sample_bytes
    while remaining_bytes > 0 and (entry := next(records, None)):
        buffered.append(entry)
        remaining_bytes -= len(entry[1])
    if not buffered:
        return
    samples = [record[: compression.sample_bytes] for _, record in buffered]
    dictionary = warc_records.train_dictionary(samples, compression.dictionary_bytes)
    compressor = zstandard.ZstdCompressor(
        compression.level, dictionary, write_checksum=True
    )
    with publishing(folder_uri, name) as output:
        output.write(warc_records.build_dictionary_frame(dictionary))
        output.write(compressor.compress(_build_warcinfo_record(name, date)))
        for page_id, record in chain(buffered, records):
            offset, size = output.tell(), output.write(compressor.compress(record))
            yield {"page_id": page_id, "file": name, "offset": offset, "size": size}


def _build_warcinfo_record(name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(date, name),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return warc_records.format_record(
        fields, b"software: tillflow\r\nformat: WARC 1.1\r\n"
    )


def _read_pages(
    locations: DataFrame, iter_records: Callable[[Batches], Iterable]
) -> DataFrame:
    def read_partition(batches: Batches) -> Batches:
        captures = (
            record
            for record in iter_records(batches)
            if record.fields["warc-type"] != "warcinfo"
        )
        return rows_to_batches(map(_record_to_page, captures), _PAGES_SCHEMA)

    return map_batches(locations, read_partition, _PAGES_SCHEMA)


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"


def _escape_target_uri(url: str) -> str:
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url) or _DEFAULT_URL
    )
