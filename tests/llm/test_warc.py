"""Round-trip tests for WARC archives, including reads with a plain Zstandard decoder."""

import base64
import hashlib
import io
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from tests.comparing import assert_same_rows, rows_of, values
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from tillflow.llm.warc import (
    CompressionConfig,
    fetch_pages,
    read_archives,
    read_index,
    write_archives,
)
from tillflow.llm.warc_records import format_record, parse_records

SCHEMA = "page_id long, url string, html string"
TEMPLATE = (
    f"<html><head><title>{generate_text(0, 150)}</title></head><body>%s</body></html>"
)
# Synthetic pages. One body embeds a fake record boundary, and one URL attempts header injection.
HTML = [
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n",
    generate_text(1, 200_000),
]
PAGES = [
    *(
        (100 + n, f"https://example.org/{n}", TEMPLATE % generate_text(n, 20))
        for n in range(200)
    ),
    *((n, f"https://example.org/é/{n}", html) for n, html in enumerate(HTML)),
    (-5, "https://example.org/a b\r\nWARC-Type: revisit", "x"),
    *[(50, None, "twice")] * 2,
    *[(51, "", "twice")] * 2,
    (None, None, "twice"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc"))
    pages_df = spark.createDataFrame(PAGES, SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS original"
    )
    write_archives(pages_df.coalesce(2), path, datetime(2025, 3, 3, tzinfo=UTC))
    return path


def test_pages_round_trip_as_response_or_revisit_records(spark, folder):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_id = min(
            n for n, _, body in PAGES if n is not None and (body or "") == (html or "")
        )
        is_response = page_id in (original_id, None)
        expected.append(
            {
                "page_id": page_id,
                "record_type": "response" if is_response else "revisit",
                "refers_to": None if is_response else original_id,
                "payload_bytes": len(payload),
                "payload_digest": base64.b32encode(
                    hashlib.sha1(payload).digest()
                ).decode(),
                "payload": payload if is_response else None,
            }
        )
    assert_same_rows(
        rows_of(read_archives(spark, folder).drop("url", "record_id")), expected
    )


def test_fetches_individual_records_by_index(spark, folder):
    index_df = read_index(spark, folder).filter("page_id IN (-5, 6, 51)")
    assert values(rows_of(fetch_pages(index_df, folder)), "page_id", "url") == [
        (-5, "https://example.org/a%20b%0D%0AWARC-Type:%20revisit"),
        (6, "https://example.org/é/6"),
        *[(51, "about:blank")] * 2,
    ]


def test_archive_contains_zstd_dictionary_and_one_frame_per_record(spark, folder):
    entry = read_index(spark, folder).filter("page_id = 150").first()
    data = Path(folder, entry.file).read_bytes()
    assert entry.file.endswith(".warc.zst") and data[:4] == b"\x5d\x2a\x4d\x18"
    dictionary = zstandard.decompress(data[8 : 8 + int.from_bytes(data[4:8], "little")])
    frame = data[entry.offset : entry.offset + entry.size]
    record = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress(frame)
    assert (
        record.startswith(b"WARC/1.1\r\n")
        and b"WARC-Date: 2025-03-03T00:00:00Z" in record
    )
    assert record.endswith((TEMPLATE % generate_text(50, 20)).encode() + b"\r\n\r\n")
    assert len(frame) < 0.5 * len(zstandard.compress(record, CompressionConfig().level))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, None, "ab"[: 1 + n // 2]) for n in range(4)], SCHEMA
    )
    write_archives(pages_df, str(tmp_path), min_revisit_bytes=2)
    actual = rows_of(read_archives(spark, str(tmp_path)))
    assert values(actual, "page_id", "refers_to") == [
        (0, None),
        (1, None),
        (2, None),
        (3, 2),
    ]


def test_rejects_truncated_and_corrupt_records():
    record = format_record({"WARC-Type": "resource"}, b"content")
    # Deliberately corrupted for the test.
    for corrupt_record in (
        record[:-6],
        record.replace(b"content", b"CONTENT"),
        b"junk\r\n" + record,
    ):
        with pytest.raises(ValueError):
            list(parse_records(io.BytesIO(corrupt_record)))
