"""Tests for WARC archives: exact round trips and compatibility with a plain Zstandard reader."""

import base64
import hashlib
import io
import struct
from urllib.parse import urlparse

import pytest
import zstandard

from order_insights.errors import DataError
from order_insights.llm import plans
from order_insights.llm.warc import (
    build_archive_index,
    read_warc,
    restore_pages,
    write_warc,
)
from order_insights.llm.warc_format import read_records
from tests.llm.support import generate_text, read_arrow_table, with_conflicting_columns
from tests.support import assert_same_rows, make_df

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def archived(spark, sample, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("archived")
    return (
        plans.archived_pages(spark, sample, output_dir).collect(),
        output_dir / "archives",
    )


def test_archived_pages_returns_digest_of_every_page(sample, archived):
    pages = {
        page["page_id"]: page["html"].encode()
        for page in read_arrow_table(sample, "pages").to_pylist()
    }
    expected = [
        (
            page_id,
            len(html),
            base64.b32encode(hashlib.sha1(html).digest()).decode(),
            "response",
            None,
        )
        for page_id, html in pages.items()
    ]
    assert_same_rows(archived[0], expected)


def test_plain_zstandard_decompresses_single_record_with_embedded_dictionary(
    spark, archived
):
    rows = read_warc(spark, archived[1]).orderBy("archive", "offset").collect()
    last_row = rows[-1]
    with open(urlparse(last_row.archive).path, "rb") as file:
        content = file.read()
    magic, length = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + length])
    )
    assert magic == 0x184D2A5D and last_row.archive.endswith(".warc.zst")
    assert (
        zstandard.get_frame_parameters(content[last_row.offset :]).dict_id
        == dictionary.dict_id()
    )

    decompressor = zstandard.ZstdDecompressor(dictionary)
    record = decompressor.decompress(content[last_row.offset :])
    assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
        last_row.payload + b"\r\n\r\n"
    )
    assert len(content) - last_row.offset < 0.9 * len(zstandard.compress(record))
    decompressed = decompressor.stream_reader(
        io.BytesIO(content), read_across_frames=True
    ).read()
    assert decompressed.count(b"WARC/1.1\r\n") == sum(
        row.archive == last_row.archive for row in rows
    )


def test_corruption_is_detected_and_archives_are_never_overwritten(spark, archived):
    content = next(archived[1].glob("*.warc.zst")).read_bytes()
    # Deliberately corrupt the archive in two ways: truncation and a single bit flip.
    for corrupted in (
        content[:-50],
        content[:-50] + bytes([content[-50] ^ 1]) + content[-49:],
    ):
        with pytest.raises(DataError, match="damaged"):
            list(read_records(memoryview(corrupted)))
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, PAGES_SCHEMA, []), archived[1])


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_edge_case_pages_round_trip_with_duplicates_as_revisit_records(
    spark, tmp_path, min_revisit_bytes
):
    special_html = "é\r\n\r\nWARC/1.1\r\n\0"
    long_html = generate_text(0, 200_000)
    rows = [
        (9, "http://a/é x\r\nB: c", special_html, "http://a/%C3%A9%20x%0D%0AB:%20c", 0),
        (0, None, special_html, "about:blank", None),
        (None, "u", special_html, "u", None),
        (2, "u", None, "u", None),
        (3, "u", "", "u", None if min_revisit_bytes else 2),
        *[(4, "u", long_html, "u", None)] * 2,
        (5, "u", long_html, "u", 4),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [row[:3] for row in rows])
    ).coalesce(2)
    write_warc(pages_df, tmp_path, min_revisit_bytes, archive_bytes=500)
    records_df = read_warc(spark, tmp_path)
    assert_same_rows(
        records_df.select("page_id", "url", "payload").collect(),
        [
            (page_id, url, (html or "").encode() * (refers_to is None))
            for page_id, _, html, url, refers_to in rows
        ],
    )
    assert_same_rows(
        build_archive_index(records_df)
        .select("page_id", "payload_bytes", "refers_to")
        .collect(),
        [
            (page_id, len((html or "").encode()), refers_to)
            for page_id, _, html, _, refers_to in rows
        ],
    )
    restored = restore_pages(records_df).collect()
    assert_same_rows(
        restored, [(page_id, url, html or "") for page_id, _, html, url, _ in rows]
    )
    assert restore_pages(records_df.filter("page_id = 5")).collect() == [(5, "u", None)]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(make_df(spark, PAGES_SCHEMA, []), tmp_path)
    records_df = read_warc(spark, tmp_path)
    assert (
        build_archive_index(records_df).isEmpty()
        and restore_pages(records_df).isEmpty()
    )
