"""Index CSV records and reassemble multiline records without copying the files.

Spark's ``multiLine`` option makes a file unsplittable, because a task that starts mid-file cannot
know whether it is inside quotes. Here each split counts its records for both initial quote states,
and the quote counts of the preceding splits determine which state applies. Only one row per split
is collected, and only lines belonging to multiline records are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from order_insights.errors import MalformedFileError
from order_insights.functions.csv_syntax import (
    QUOTE,
    has_valid_quoting,
    split_fields,
    quote_parity,
)
from order_insights.sources.storage import materialize

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
# Number of low bits of ``monotonically_increasing_id`` that hold the row index within a partition.
_COUNTER_BITS = 33
# Running count of records started in a split, assuming it begins outside or inside quotes.
_RECORD_COUNT_COLUMNS = ("if_outside", "if_inside")


class Records(NamedTuple):
    """Rows of ``record`` and ``position`` (null for headers), and the non-header record count."""

    rows: DataFrame
    count: int


class AssemblyResult(NamedTuple):
    """Reassembled ``records`` with the headers and stats collected during assembly.

    ``headers`` has a single entry only if all files share the same header. ``measured`` holds
    partial aggregates that together cover every record exactly once.
    """

    records: Records
    headers: set[tuple[str, ...]]
    measured: list[Row]


class _Split(NamedTuple):
    """A split's stats, the count of records starting in it, and whether it begins inside quotes."""

    survey: Row
    records: int
    quoted: int = 0


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines at ``path`` into a ``value`` column, keeping the CR of CRLF line endings."""
    # The default depends on the executor count, so two scans could otherwise be split differently.
    if spark.conf.get(_MIN_PARTITIONS_CONF, None) is None:
        spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    return spark.read.text(path, lineSep="\n")


def with_split_metadata(lines_df: DataFrame) -> DataFrame:
    """Add the file, split and a sequential line counter to lines read directly from a file scan."""
    return lines_df.selectExpr(
        "value",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "xxhash64(file, start, _metadata.file_block_length) AS split",
        f"monotonically_increasing_id() % {2**_COUNTER_BITS} AS counter",
    )


def collect_split_stats(tagged_df: DataFrame, **extra_aggs: Column) -> list[Row]:
    """Collect each split's counter range and ``extra_aggs``, ordered by file and offset."""
    aggs = {"first": F.min("counter"), "last": F.max("counter"), **extra_aggs}
    by_split = tagged_df.groupBy("file", "start", "split")
    return sorted(
        by_split.agg(*(expr.alias(name) for name, expr in aggs.items())).collect()
    )


def has_content(line: Column) -> Column:
    """Return false for empty or whitespace-only lines, which do not count as records."""
    return line.rlike(r"[^\x00-\x20]")


def strip_trailing_cr(line: Column) -> Column:
    """Strip the trailing CR left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def number_lines(tagged_df: DataFrame, split_stats: Sequence[Row]) -> Records:
    """Assign record positions when every line is a complete record."""
    offsets_df, count = _assign_record_offsets(
        tagged_df,
        [_Split(stats, stats.last - stats.first + 1) for stats in split_stats],
    )
    position = _position(F.col("counter") - F.col("first") + 1)
    return Records(
        offsets_df.select(strip_trailing_cr(F.col("value")).alias("record"), position),
        count,
    )


def assemble_records(
    lines_df: DataFrame, agg_fn: Callable[[Column], Column]
) -> AssemblyResult:
    """Assemble lines into records whose quoted fields may contain line breaks.

    ``agg_fn`` builds an aggregate over records and must ignore nulls. It needs no extra scan of the
    input: single-line records are aggregated in the same pass that counts quotes.
    """
    counts_df = _with_running_counts(with_split_metadata(lines_df))
    splits = list(_resolve_quote_states(counts_df, agg_fn))
    offsets_df, count = _assign_record_offsets(counts_df, splits)
    in_quotes = F.col("quoted")
    number_in_split = F.when(in_quotes == 1, F.col("if_inside")).otherwise(
        F.col("if_outside")
    )
    indexed_df = offsets_df.select("*", _position(number_in_split))
    is_multiline = (in_quotes != F.col("toggled")) | (F.col("toggles") == 1)
    sorted_lines = F.sort_array(F.collect_list(F.struct("start", "counter", "value")))
    multiline_df = materialize(
        indexed_df.filter(is_multiline)
        .groupBy("file", "position")
        .agg(F.array_join(sorted_lines["value"], "\n").alias("value"))
        .drop("file")
    )
    records_df = multiline_df.union(
        indexed_df.filter(~is_multiline & F.col("filled")).select(*multiline_df.columns)
    )
    record = strip_trailing_cr(F.col("value"))

    header = F.when(F.col("position").isNull(), split_fields(record))
    multiline_stats, *headers = multiline_df.agg(
        agg_fn(record), F.min(header), F.max(header)
    ).first()
    for _, file_splits in groupby(
        (s for s in splits if s.records), lambda split: split.survey.file
    ):
        first_split = next(file_splits)
        headers.append(first_split.survey.opening[first_split.quoted])
    return AssemblyResult(
        Records(records_df.select(record.alias("record"), "position"), count),
        {tuple(fields) for fields in headers if fields},
        [multiline_stats, *(split.survey.measured[split.quoted] for split in splits)],
    )


def _assign_record_offsets(
    tagged_df: DataFrame, splits: Sequence[_Split]
) -> tuple[DataFrame, int]:
    """Join each line to its split's record offsets, and count the non-header records."""
    offsets, total_records = [], 0
    for _, file_splits in groupby(splits, lambda split: split.survey.file):
        file_records = 0
        for stats, split_records, in_quotes in file_splits:
            offsets.append(
                (
                    stats.split,
                    stats.first,
                    stats.last,
                    in_quotes,
                    total_records,
                    file_records,
                )
            )
            file_records += split_records
        total_records += max(file_records - 1, 0)
    names = (
        "split",
        "first",
        "last",
        "quoted",
        "in_earlier_files",
        "in_earlier_splits",
    )
    lookup_df = tagged_df.sparkSession.createDataFrame(
        pa.table(list(map(list, zip(*offsets))), names)
    )
    split_assertion = F.assert_true(
        F.col("counter").between(F.col("first"), F.col("last")),
        "The CSV input, or the way it is split, changed after it was opened",
    )
    return (
        tagged_df.join(F.broadcast(lookup_df), "split", "left").filter(
            split_assertion.isNull()
        ),
        total_records,
    )


def _position(number_in_split: Column) -> Column:
    number_in_file = F.col("in_earlier_splits") + number_in_split
    return F.when(
        number_in_file > 1, F.col("in_earlier_files") + number_in_file - 2
    ).alias("position")


def _with_running_counts(tagged_df: DataFrame) -> DataFrame:
    """Add the parity of preceding quotes and running record counts for both states, per split.

    Uses ``mapInArrow`` because a window function would shuffle and sort already ordered lines.
    """

    def add_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_id, parity, record_counts = None, 0, [0, 0]
        for batch in filter(len, batches):
            boundaries = [
                0,
                *np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1,
                len(batch),
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                lines = batch.slice(start, end - start)
                if lines["split"][0].as_py() != split_id:
                    split_id = lines["split"][0].as_py()
                    parity = 0
                    record_counts = [0, 0]
                line_parity, non_blank = (
                    np.asarray(lines[name]) for name in ("toggles", "filled")
                )
                prefix_parity = (
                    parity + np.cumsum(line_parity, dtype=np.int64) - line_parity
                ) % 2
                parity = prefix_parity[-1] + line_parity[-1]
                lines = lines.append_column("toggled", pa.array(prefix_parity))
                for in_quotes, name in enumerate(_RECORD_COUNT_COLUMNS):
                    running_count = record_counts[in_quotes] + np.cumsum(
                        non_blank & (prefix_parity == in_quotes)
                    )
                    record_counts[in_quotes], lines = running_count[
                        -1
                    ], lines.append_column(name, pa.array(running_count))
                yield lines

    line = F.col("value")
    flagged_df = tagged_df.withColumns(
        {"toggles": quote_parity(line), "filled": has_content(line)}
    )
    added_fields = StructType.fromDDL("toggled long, if_outside long, if_inside long")
    return flagged_df.mapInArrow(
        add_counts, StructType([*flagged_df.schema, *added_fields])
    )


def _resolve_quote_states(
    counts_df: DataFrame, agg_fn: Callable[[Column], Column]
) -> Iterator[_Split]:
    """Determine whether each split begins inside quotes.

    Raises on invalid quoting, before an unmatched quote can merge a whole file into one record.
    """

    def is_well_formed(in_quotes: int) -> Column:
        state = F.col("toggled") + in_quotes
        prefix = F.when(state % 2 == 1, QUOTE).otherwise("")
        suffix = F.when((state + F.col("toggles")) % 2 == 1, QUOTE).otherwise("\n")
        return F.bool_and(has_valid_quoting(F.concat(prefix, F.col("value"), suffix)))

    def get_single_line_record(in_quotes: int) -> Column:
        is_complete = (
            F.col("filled") & (F.col("toggled") == in_quotes) & (F.col("toggles") == 0)
        )
        return F.when(is_complete, strip_trailing_cr(F.col("value")))

    def get_first_record_fields(in_quotes: int) -> Column:
        # At most one line matches. Using min() would make Spark sort all lines.
        first_record = F.when(
            F.col(_RECORD_COUNT_COLUMNS[in_quotes]) == 1,
            get_single_line_record(in_quotes),
        )
        return split_fields(F.get(F.collect_list(first_record), 0))

    split_stats = collect_split_stats(
        counts_df,
        toggles=F.sum("toggles"),
        records=F.array(*map(F.max, _RECORD_COUNT_COLUMNS)),
        is_sound=F.array(is_well_formed(0), is_well_formed(1)),
        opening=F.array(get_first_record_fields(0), get_first_record_fields(1)),
        measured=F.array(
            agg_fn(get_single_line_record(0)), agg_fn(get_single_line_record(1))
        ),
    )
    for file, splits in groupby(split_stats, lambda split: split.file):
        in_quotes, is_valid = 0, True
        for split in splits:
            yield _Split(split, split.records[in_quotes], in_quotes)
            in_quotes, is_valid = (
                in_quotes + split.toggles
            ) % 2, is_valid and split.is_sound[in_quotes]
        if in_quotes or not is_valid:
            raise MalformedFileError(f"Broken quoting in {file}")
