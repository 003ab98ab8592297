"""WARC 1.1 record serialization and the ``.warc.zst`` file format.

A file starts with a skippable frame containing a Zstandard dictionary. Each record follows in its
own frame, which allows random access while the shared dictionary keeps compression effective.
"""

import base64
import hashlib
import io
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers of the skippable dictionary frame and of a standard Zstandard frame.
_DICTIONARY_FRAME_MAGIC = (0x184D2A5D).to_bytes(4, "little")
_ZSTD_FRAME_MAGIC = (0xFD2FB528).to_bytes(4, "little")
# Dictionary training fails below these limits.
_MIN_TRAINING_SAMPLES = 8
_MIN_DICTIONARY_BYTES = 256
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 20


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes


def compute_digest(content: bytes) -> str:
    """Return the base32 SHA-1 digest with the ``sha1:`` prefix used by web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize an uncompressed record, omitting None fields and adding its length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [b"WARC/1.1\r\n", "".join(lines).encode(), b"\r\n", block, b"\r\n\r\n"]
    )


def parse_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of an uncompressed stream, raising on a truncated or corrupt record."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("a WARC record must start with its version")
        fields = parse_headers(stream)
        block = stream.read(int(fields["content-length"]))
        expected_digest = fields.get("warc-block-digest", "")
        is_corrupt = expected_digest.startswith(
            "sha1:"
        ) and expected_digest != compute_digest(block)
        if is_corrupt or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} is damaged")
        yield WarcRecord(fields, block)


def parse_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse WARC or HTTP headers, consuming the blank line that terminates them."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip(" \t")
    return fields


def train_dictionary(
    records: Sequence[bytes], max_bytes: int
) -> zstandard.ZstdCompressionDict:
    """Train a compression dictionary on ``records``, which must not be empty."""
    target_bytes = sum(map(len, records)) // _SAMPLE_BYTES_PER_DICTIONARY_BYTE
    size = max(_MIN_DICTIONARY_BYTES, min(max_bytes, target_bytes))
    samples = list(records) * -(-_MIN_TRAINING_SAMPLES // len(records))
    return zstandard.train_dictionary(size, samples, k=200, d=8, split_point=1.0)


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the skippable frame that starts a file and contains the compressed dictionary."""
    content = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return _DICTIONARY_FRAME_MAGIC + len(content).to_bytes(4, "little") + content


def create_decompressor(source: BinaryIO) -> zstandard.ZstdDecompressor:
    """Create a decompressor with the file's dictionary, if any, and seek to the first record."""
    source.seek(0)
    if source.read(4) != _DICTIONARY_FRAME_MAGIC:
        source.seek(0)
        return zstandard.ZstdDecompressor()
    content = source.read(int.from_bytes(source.read(4), "little"))
    if content.startswith(_ZSTD_FRAME_MAGIC):
        content = zstandard.decompress(content)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def read_records(source: BinaryIO) -> Iterator[WarcRecord]:
    """Stream all records from a ``.warc.zst`` file."""
    reader = create_decompressor(source).stream_reader(
        source, read_across_frames=True, closefd=False
    )
    return parse_records(io.BufferedReader(reader, 1 << 16))
