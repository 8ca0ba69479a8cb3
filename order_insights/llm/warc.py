"""Read and write web pages as dictionary-compressed WARC archives.

I/O uses Spark's built-in file writer and reader, so archives work on any file system Spark
supports, and failed or re-executed tasks leave no partial or duplicate files.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from order_insights.llm import warc_format
from order_insights.llm.frames import bounded_sample, bitmap_prefilter
from order_insights.llm.tasks import SLICE_BYTES, Batches, map_partitions, slice_batches
from order_insights.operators.joins import join_lookup
from order_insights.session import run_in_parallel
from order_insights.sources.storage import (
    Path,
    child,
    list_entries,
    materialize,
    releases_scratch,
    rename,
    require_input,
)

SUFFIX = ".warc.zst"
ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 112 << 10
SAMPLE_RECORDS = 1_000
SAMPLE_PAYLOAD_BYTES = 16 << 10

_RECORD_SCHEMA = (
    "archive string, offset long, record_type string, record_id string, refers_to_id string, "
    "page_id long, url string, payload_digest string, payload binary"
)
# Zstandard dictionary training fails with too few samples.
_MIN_DICTIONARY_SAMPLES = 64


@releases_scratch
def write_warc(
    pages: DataFrame,
    folder: Path,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    sample_records: int = SAMPLE_RECORDS,
    archive_bytes: int = ARCHIVE_BYTES,
    sample_payload_bytes: int = SAMPLE_PAYLOAD_BYTES,
) -> None:
    """Write one record per row into archives of about ``archive_bytes``, in a new or empty folder.

    The payload is the full ``html`` in UTF-8, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` becomes the response record and
    higher IDs become revisits. Rows with a null ID are responses, and duplicate rows produce
    duplicate records. A missing ``url`` becomes ``about:blank``, and invalid URI characters are
    percent-encoded.

    The dictionary is trained on at most ``sample_records`` records, with payloads truncated to
    ``sample_payload_bytes``. ``captured_at`` sets every record's timestamp and defaults to now.
    """
    spark, folder = pages.sparkSession, os.fspath(folder)
    if list_entries(spark, folder):
        raise FileExistsError(f"{folder} is not empty, and archives are never replaced")
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload)
    dictionary = _build_dictionary(pages, date, sample_records, sample_payload_bytes)

    def serialize_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for archive in _build_archives(batches, dictionary, date, archive_bytes):
            yield pa.record_batch({"archive": [archive]})

    def rename_to_warc(name: str) -> None:
        rename(
            spark,
            child(folder, name),
            child(folder, name.removesuffix(".txt") + SUFFIX),
        )

    archives = map_partitions(
        _with_revisit_target(pages, min_revisit_bytes),
        serialize_partition,
        "archive binary",
    )
    writer = archives.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.mode("append").text(folder, compression="none", lineSep="\n")
    run_in_parallel(
        rename_to_warc,
        [name for name in list_entries(spark, folder) if name.endswith(".txt")],
    )


def read_warc(spark: SparkSession, folder: Path) -> DataFrame:
    """Read the archives in ``folder`` as one row per record, with its ``archive`` and ``offset``.

    Checksums and payload digests are verified. A revisit has an empty ``payload``, and its
    ``refers_to_id`` is the ``record_id`` of the response.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for rows in _read_record_batches(path, memoryview(content.as_py())):
                    yield pa.record_batch(
                        list(map(list, zip(*rows))), schema=arrow_schema
                    )

    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}")
    files = reader.load(require_input(spark, folder)).select("path", "content")
    return map_partitions(files, parse_partition, schema)


def build_archive_index(records: DataFrame) -> DataFrame:
    """Index ``read_warc`` output, dropping payloads and resolving each revisit to its response.

    Adds ``payload_bytes`` (the full payload size) and ``refers_to`` (the response's ``page_id``).
    """
    metadata = records.withColumn(
        "payload_bytes", F.octet_length("payload").cast("long")
    )
    metadata = materialize(metadata.drop("payload"))
    responses = (
        metadata.where(F.col("record_type") == "response")
        .groupBy(F.col("record_id").alias("refers_to_id"))
        .agg(
            F.min("payload_bytes").alias("payload_bytes"),
            F.min("page_id").alias("refers_to"),
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    revisits = join_lookup(
        metadata.where(is_revisit).drop("payload_bytes"), responses, "refers_to_id"
    )
    return metadata.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the full ``html`` for each row of ``read_warc`` output.

    A revisit gets the payload of its response, or null if the response is missing. A page may have
    any number of revisits, and duplicate records produce duplicate rows.
    """
    responses = records.where(F.col("record_type") == "response")
    revisits = records.where(F.col("record_type") == "revisit")
    revisits = materialize(revisits.select("page_id", "url", "refers_to_id"))
    payloads = responses.select(F.col("record_id").alias("refers_to_id"), "payload")
    originals = bitmap_prefilter(payloads, revisits, "refers_to_id").dropDuplicates(
        ["refers_to_id"]
    )
    cols = ["page_id", "url", F.col("payload").cast("string").alias("html")]
    return responses.select(*cols).union(
        join_lookup(revisits, originals, "refers_to_id").select(*cols)
    )


def _with_revisit_target(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the page ID a duplicate refers to. Groups digests rather than payloads."""
    hashed = pages.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    duplicates = (
        hashed.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .where(F.col("first") < F.col("last"))
    )
    original_id = F.when(F.col("first") < F.col("page_id"), F.col("first")).alias(
        "original"
    )
    return join_lookup(hashed, materialize(duplicates), "digest").select(
        *pages.columns, original_id
    )


def _build_dictionary(
    pages: DataFrame, date: str, sample_records: int, max_bytes: int
) -> bytes:
    truncated = pages.withColumns(
        {name: F.substring(name, 1, max_bytes) for name in ("url", "payload")}
    )
    rows = bounded_sample(truncated, "page_id", sample_records).collect() or [
        (0, None, b"")
    ]
    samples = [
        warc_format.build_page_record(page_id, url, bytes(payload), None, date)
        for page_id, url, payload in rows
    ]
    samples *= -(-_MIN_DICTIONARY_SAMPLES // len(samples))
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()


def _build_archives(
    batches: Batches, dictionary: bytes, date: str, target_bytes: int
) -> Iterator[bytes]:
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    # Spark's text writer ends each row with a line feed, which becomes a skippable frame's content.
    header = warc_format.build_dictionary_frame(dictionary)
    trailer = warc_format.build_skippable_header(1)
    frames, size = [], 0
    for batch in slice_batches(batches, "payload", SLICE_BYTES):
        for page in batch.to_pylist():
            frames.append(
                compressor.compress(warc_format.build_page_record(**page, date=date))
            )
            size += len(frames[-1])
            if size >= target_bytes:
                yield b"".join([header, *frames, trailer])
                frames, size = [], 0
    if frames:
        yield b"".join([header, *frames, trailer])


def _read_record_batches(path: str, archive: memoryview) -> Iterator[list[tuple]]:
    rows, size = [], 0
    for offset, fields, payload in warc_format.read_records(archive):
        rows.append(
            (
                path,
                offset,
                fields["WARC-Type"],
                fields.get("WARC-Record-ID"),
                fields.get("WARC-Refers-To"),
                int(fields["Page-ID"]) if "Page-ID" in fields else None,
                fields.get("WARC-Target-URI"),
                fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None,
                payload,
            )
        )
        size += len(payload) + sum(map(len, fields.values()))
        if size >= SLICE_BYTES:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows
