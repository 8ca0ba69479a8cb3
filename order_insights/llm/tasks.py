"""Helpers for running NumPy code in Spark tasks on size-limited Arrow batches."""

from __future__ import annotations

import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from order_insights.llm.ragged import run_bounds

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ship_library_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to Python workers, unless it was already submitted as an archive."""
    archive = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{_PACKAGE_DIR.name}_tasks.zip"
    )
    with _ship_library_lock:
        if archive.exists() or not _PACKAGE_DIR.is_dir():
            return
        archive.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                zip_file.write(module, module.relative_to(_PACKAGE_DIR.parent))
        spark.sparkContext.addPyFile(str(archive))


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition.

    Sets the session's batch size limit to ``BATCH_BYTES`` unless one is already configured.
    """

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    spark = df.sparkSession
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    ship_library(spark)
    return df.mapInArrow(apply_and_release_memory, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    text_col: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to all rows, in slices holding about ``slice_bytes`` of ``text_col``."""
    return map_partitions(
        df,
        lambda batches: map(func, slice_batches(batches, text_col, slice_bytes)),
        schema,
    )


def slice_batches(
    batches: Batches, text_col: str, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each slice exceeds ``slice_bytes`` by at most one row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[text_col]).fill_null(0).to_numpy().astype(np.int64)
        )
        bounds = run_bounds((np.cumsum(sizes) - sizes) // slice_bytes)
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


def align_batches_to_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``key`` so that no group spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_bounds(batch[key].to_numpy())[-2]
        if last_group_start or (buffered and buffered[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)
