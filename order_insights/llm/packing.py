"""Sequence packing using bulk-synchronous best-fit bin packing.

Each round range-sorts the pending chunks together with the gaps (the remaining capacity of open
sequences) by descending size. Treating gaps as opening brackets and chunks as closing brackets
matches each chunk to the smallest gap that fits it and is not taken by a higher-ranked chunk. A
matched pair has the same nesting depth, so partitioning rows into lanes by depth co-locates every
pair and gives all lanes the same size distribution, regardless of ties. Lanes are packed in
parallel. Remaining gaps and unplaced chunks carry over to the next round, which opens only as many
new sequences as a lower bound requires.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_insights.errors import DataError
from order_insights.llm.frames import row_as_struct
from order_insights.llm.tasks import ship_library
from order_insights.operators.ordering import with_running_totals
from order_insights.sources.storage import materialize, releases_scratch

LANE_ROWS = 50_000

# Row states. A gap sorts before a pending chunk of the same size, so that the chunk can fill it.
_GAP, _WAITING, _PLACED = range(3)
_SWEEP_COLUMNS = ("state", "size", "id", "sequence_id", "offset")


@releases_scratch
def pack(pieces: DataFrame, capacity: int, lane_rows: int = LANE_ROWS) -> DataFrame:
    """Bin-pack chunks into sequences, assigning each row a ``sequence_id`` and an ``offset``.

    Chunks in a sequence are contiguous from offset 0, and their total ``length`` is at most
    ``capacity``. Every row is placed, including duplicates; chunks of equal length are processed in
    storage order. Existing ``sequence_id`` and ``offset`` columns are replaced. Raises ``DataError``
    if a length is null or not between 1 and ``capacity``. Only counts per size are collected to the
    driver, and each task holds about ``lane_rows`` rows.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    with_ids = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("id"), row_as_struct(pieces)
        )
    )
    size = F.col("row.length").cast("long").alias("size")
    rows = with_ids.select(F.lit(_WAITING).alias("state"), size, "id")
    placement_dfs = [
        spark.createDataFrame([], "id long, sequence_id long, offset long").limit(0)
    ]
    n_sequences = 0
    while (counts := _count_sizes(rows, capacity))[_WAITING].any():
        n_new_sequences = min_sequences_needed(counts[_WAITING], counts[_GAP])
        min_size = int(np.flatnonzero(counts[_WAITING])[0])
        new_gaps = spark.range(n_sequences, n_sequences + n_new_sequences).select(
            F.lit(_GAP), F.lit(capacity), "id"
        )
        n_sequences += n_new_sequences
        lanes = -(-(int(counts[:, min_size:].sum()) + n_new_sequences) // lane_rows)
        round_result = _run_packing_round(
            rows.filter(F.col("size") >= min_size).union(new_gaps), capacity, lanes
        )
        placement_dfs.append(
            round_result.filter(F.col("state") == _PLACED).select(
                "id", "sequence_id", "offset"
            )
        )
        rows = round_result.filter(F.col("state") != _PLACED).select(
            "state", "size", "id"
        )
    placements = reduce(DataFrame.union, placement_dfs)
    return with_ids.join(placements, "id").select("row.*", "sequence_id", "offset")


def min_sequences_needed(pieces: np.ndarray, gaps: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, from chunk and gap counts indexed by size.

    For each size, the chunks at least that long must fit both by count and by total length.
    """
    capacity = len(pieces) - 1
    sizes = np.arange(capacity + 1)
    lower_bound = 0
    for size in np.flatnonzero(pieces):
        excess_count = pieces[size:].sum() - gaps @ (sizes // size)
        excess_length = (pieces[size:] - gaps[size:]) @ sizes[size:]
        lower_bound = max(
            lower_bound,
            -(-excess_count // (capacity // size)),
            -(-excess_length // capacity),
        )
    return int(lower_bound)


def _count_sizes(rows: DataFrame, capacity: int) -> np.ndarray:
    valid_size = F.when(F.col("size").between(1, capacity), F.col("size"))
    counts = np.zeros((2, capacity + 1), np.int64)
    for state, size, count in rows.groupBy("state", valid_size).count().collect():
        if size is None:
            raise DataError(
                f"{count} piece(s) do not have a length from 1 to {capacity}"
            )
        counts[state, size] = count
    return counts


@releases_scratch
def _run_packing_round(rows: DataFrame, capacity: int, lanes: int) -> DataFrame:
    def pack_lane(lane: pa.Table) -> pa.Table:
        return _pack_lane_best_fit(lane, capacity)

    is_gap = F.col("state") == _GAP
    sort_keys = [F.desc("size"), "state", "id"]
    with_depth = with_running_totals(
        rows, [], sort_keys, {"depth": F.when(is_gap, 1).otherwise(-1)}
    )
    lane = F.pmod(F.col("depth") - is_gap.cast("int"), F.lit(lanes)).cast("int")
    partitioned = with_depth.select(
        "state", "size", "id", lane.alias("lane")
    ).repartitionById(lanes, "lane")
    ship_library(rows.sparkSession)
    schema = ", ".join(f"{name} long" for name in _SWEEP_COLUMNS)
    return materialize(partitioned.groupBy("lane").applyInArrow(pack_lane, schema))


def _pack_lane_best_fit(lane: pa.Table, capacity: int) -> pa.Table:
    """Place each chunk, largest first, in the smallest gap that fits, reusing leftover capacity."""
    lane = lane.sort_by(
        [("size", "descending"), ("state", "ascending"), ("id", "ascending")]
    )
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    gap_mask = 0  # Bit n is set when a gap of size n is available.
    rows = []
    for state, size, row_id in zip(
        *(lane[name].to_numpy().tolist() for name in _SWEEP_COLUMNS[:3])
    ):
        if state == _WAITING:
            fit_mask = gap_mask >> size
            if not fit_mask:
                rows.append((_WAITING, size, row_id, -1, -1))
                continue
            gap = size + (fit_mask & -fit_mask).bit_length() - 1
            sequence_id = sequences_by_gap[gap].pop()
            if not sequences_by_gap[gap]:
                gap_mask ^= 1 << gap
            rows.append((_PLACED, size, row_id, sequence_id, capacity - gap))
            size, row_id = gap - size, sequence_id
        if size:
            sequences_by_gap[size].append(row_id)
            gap_mask |= 1 << size
    for gap, sequence_ids in sequences_by_gap.items():
        rows += [(_GAP, gap, sequence_id, -1, -1) for sequence_id in sequence_ids]
    return pa.table(dict(zip(_SWEEP_COLUMNS, np.array(rows, np.int64).T)))
