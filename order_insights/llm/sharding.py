"""Uniformly random permutation of rows into exactly sized shards, using a single Spark shuffle.

Under a uniform permutation, the row counts sent from each partition to each destination form a
hypergeometric matrix. That matrix is sampled first; each partition then permutes its rows and sends
the sampled counts, and each destination permutes the rows it receives (Gustedt, "Efficient sampling
of random permutations", 2008). A destination, or cell, is a contiguous range of a shard that fits
in one task. The full matrix is never materialised: each task derives its own row from the seed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from order_insights.llm.frames import get_shuffle_partitions, row_as_struct
from order_insights.llm.tasks import Batches, map_partitions
from order_insights.sources.storage import Path, list_entries, create_scratch_dir

_MATRIX_STREAM, _PERMUTATION_STREAM = range(2)
_PARTITIONS_CHANGED_MESSAGE = "The partitions changed after they were counted; leave from_files off for this input"


def shuffle_into_shards(
    df: DataFrame, n_shards: int, seed: int = 0, from_files: bool = False
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive, zero-based ``slot``, uniformly at random.

    Shard sizes differ by at most one, with the larger shards first. Assignment ignores row values,
    so nulls, long texts and duplicates are treated like any other row. Existing ``shard`` and
    ``slot`` columns are replaced. The result is deterministic for a given seed and partitions.

    A retried task must see the same rows in the same order, so the input is checkpointed first.
    Set ``from_files`` to skip the checkpoint if the input is read directly from files.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    df = df.drop("shard", "slot")
    df = df if from_files else _checkpoint(df)
    counts_by_id = dict(df.groupBy(F.spark_partition_id()).count().collect())
    counts = np.array(
        [counts_by_id.get(i, 0) for i in range(max(counts_by_id, default=0) + 1)]
    )

    cells_per_shard = -(-max(len(counts), get_shuffle_partitions(df)) // n_shards)
    sizes = _split_evenly(_split_evenly(counts.sum(), n_shards), cells_per_shard)
    first_slots = (np.cumsum(sizes, axis=1) - sizes).ravel()

    def assign_cells(batches: Batches) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        rng = np.random.default_rng([seed, _PERMUTATION_STREAM, partition_id])
        cell_counts = (
            sample_hypergeometric_row(counts, sizes.ravel(), partition_id, seed)
            if partition_id < len(counts)
            else 0
        )
        cells = rng.permutation(
            np.repeat(np.arange(sizes.size, dtype=np.int32), cell_counts)
        )
        for batch in batches:
            cell = cells[: len(batch)]
            cells = cells[len(batch) :]
            if len(cell) < len(batch):
                raise RuntimeError(_PARTITIONS_CHANGED_MESSAGE)
            sort_key = rng.integers(2**63, size=len(batch))
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "cell": cell,
                    "first_slot": first_slots[cell],
                    "lot": sort_key,
                }
            )
        if len(cells):
            raise RuntimeError(_PARTITIONS_CHANGED_MESSAGE)

    packed = df.select(row_as_struct(df))
    extra_fields = StructType.fromDDL("cell int, first_slot long, lot long")
    assigned = map_partitions(
        packed, assign_cells, StructType([*packed.schema, *extra_fields])
    )
    index_in_cell = F.row_number().over(Window.partitionBy("cell").orderBy("lot")) - 1
    return assigned.repartitionById(sizes.size, "cell").select(
        "row.*",
        F.floor(F.col("cell") / cells_per_shard).cast("int").alias("shard"),
        (F.col("first_slot") + index_in_cell).alias("slot"),
    )


def write_shards(
    df: DataFrame,
    output_dir: Path,
    n_shards: int,
    seed: int = 0,
    from_files: bool = False,
) -> None:
    """Write the output of ``shuffle_into_shards`` as Parquet, without an additional shuffle.

    ``output_dir`` must be new or empty. Each non-empty shard gets a ``shard=N`` subdirectory.
    Reading its files by part number yields rows in slot order, so a training job can stream them.
    """
    if list_entries(df.sparkSession, output_dir):
        raise FileExistsError(
            f"{output_dir} is not empty, and shards are never replaced"
        )
    sharded = shuffle_into_shards(df, n_shards, seed, from_files)
    writer = sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard")
    writer.mode("append").parquet(os.fspath(output_dir))


def sample_hypergeometric_row(
    row_sums: np.ndarray, col_sums: np.ndarray, row_index: int, seed: int
) -> np.ndarray:
    """Sample row ``row_index`` of a hypergeometric matrix with the given row and column sums.

    Repeatedly bisects the row range and samples how the column sums split between the halves. Each
    draw is seeded by its row range, so it is consistent across tasks.
    """
    start, end = 0, len(row_sums)
    while end - start > 1:
        middle = (start + end) // 2
        rng = np.random.default_rng([seed, _MATRIX_STREAM, start, end])
        first_half_sums = draw_without_replacement(
            col_sums, row_sums[start:middle].sum(), rng
        )
        if row_index < middle:
            end, col_sums = middle, first_half_sums
        else:
            start = middle
            col_sums = col_sums - first_half_sums
    return col_sums


def draw_without_replacement(
    counts: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample of ``size`` items, returning counts per category.

    NumPy's sampler is limited to a population of a billion. This avoids the limit by selecting each
    item with a Bernoulli trial, then correcting any shortfall or excess the same way. Every step
    treats all items symmetrically, so the final sample is exactly uniform.
    """
    sample = np.zeros_like(counts)
    while shortfall := size - sample.sum():
        pool = counts - sample if shortfall > 0 else sample
        sample = sample + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sample


def _checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint to shared storage. Unlike writing a table, this preserves the partitions."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(create_scratch_dir(df.sparkSession))
    return df.checkpoint()


def _split_evenly(totals: np.ndarray, n_parts: int) -> np.ndarray:
    """Split each total along a new last axis into sizes that differ by at most one."""
    return (np.asarray(totals)[..., None] + np.arange(n_parts)[::-1]) // n_parts
