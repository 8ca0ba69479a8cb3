"""Serialize and parse WARC 1.1 records and archives in the IIPC Zstandard format.

An archive starts with a skippable frame that holds the dictionary. Each record is a separate
frame, which allows random access by offset. Other skippable frames may follow any record.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import zstandard

from order_insights.errors import DataError

# Zstandard defines 16 magic numbers for skippable frames; one is reserved for the dictionary.
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = struct.Struct("<II")

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]~"
_PLACEHOLDER_URL = "about:blank"
_READ_BYTES = 1 << 14


class Record(NamedTuple):
    """A parsed WARC record with its frame offset, header fields and payload."""

    offset: int
    fields: dict[str, str]
    payload: bytes


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit if ``original`` identifies a page with this payload."""
    payload_digest = digest(payload)

    def build_record_id(source_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{source_page_id}/{payload_digest}').urn}>"

    block = _HTTP_HEAD % len(payload) + (payload if original is None else b"")
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or _PLACEHOLDER_URL, _URI_PUNCTUATION),
        "WARC-Profile": None if original is None else _REVISIT_PROFILE,
        "WARC-Refers-To": None if original is None else build_record_id(original),
        "WARC-Payload-Digest": payload_digest,
        "WARC-Block-Digest": digest(block),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC's ``sha1:<base32>`` format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the archive's leading skippable frame, which holds the compressed dictionary."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return _SKIPPABLE_HEADER.pack(_DICTIONARY_MAGIC, len(compressed)) + compressed


def build_skippable_header(length: int) -> bytes:
    """Build a frame header that tells readers to skip the next ``length`` bytes."""
    return _SKIPPABLE_HEADER.pack(_SKIPPABLE_MAGICS[0], length)


def read_records(archive: memoryview) -> Iterator[Record]:
    """Yield the records of an archive, raising ``DataError`` if it is truncated or corrupt."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while offset < len(archive):
            magic, length = _SKIPPABLE_HEADER.unpack_from(archive, offset)
            if magic in _SKIPPABLE_MAGICS:
                start = offset + _SKIPPABLE_HEADER.size
                if (end := start + length) > len(archive):
                    raise ValueError("the frame is cut short")
                if magic == _DICTIONARY_MAGIC:
                    decompressor = _create_decompressor(archive[start:end])
            else:
                record, end = _decompress_frame(decompressor, archive, offset)
                yield Record(offset, *_split_record(record))
            offset = end
    except (zstandard.ZstdError, struct.error, ValueError, KeyError) as exc:
        raise DataError(f"The archive is damaged at byte {offset}: {exc}") from exc


def _create_decompressor(dictionary: memoryview) -> zstandard.ZstdDecompressor:
    if dictionary[:4] == zstandard.FRAME_HEADER:
        dictionary, _ = _decompress_frame(zstandard.ZstdDecompressor(), dictionary, 0)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(bytes(dictionary)))


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, archive: memoryview, offset: int
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    stream, parts = decompressor.decompressobj(), []
    while not stream.eof:
        if not (chunk := archive[offset : offset + _READ_BYTES]):
            raise ValueError("the frame is cut short")
        parts.append(stream.decompress(chunk))
        offset += len(chunk)
    return b"".join(parts), offset - len(stream.unused_data)


def _split_record(record: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("the frame is not one WARC record")
    payload = body[:length].partition(_BLANK_LINE)[2]
    if fields["WARC-Type"] == "response" and fields["WARC-Payload-Digest"] != digest(
        payload
    ):
        raise ValueError("the payload does not have its digest")
    return fields, payload
