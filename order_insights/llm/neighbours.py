"""Nearest-neighbour search by cosine similarity, using one vantage-point tree per shard.

Rows are hash-partitioned by id, so shards stay balanced even with clustered or duplicate vectors.
Queries are replicated to every shard in blocks, and each task holds one shard and one block.
Cost therefore scales with queries times shards; the trees prune the search within each shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from order_insights.llm import ragged
from order_insights.llm.frames import get_shuffle_partitions
from order_insights.llm.tasks import ship_library
from order_insights.llm.vantage_tree import VantageTree
from order_insights.operators.joins import join_lookup
from order_insights.sources.storage import materialize, releases_scratch

# Target number of vector elements (rows times dimensions) per index shard and per query block.
ELEMENTS_PER_SHARD = 1 << 19
ELEMENTS_PER_BLOCK = 1 << 19
LEAF_SIZE = 64

_TREE_SCHEMA = (
    "ids array<long>, vectors array<double>, vantages array<long>, radii array<double>"
)


@releases_scratch
def build_index(
    embeddings: DataFrame,
    shard_numbers: int = ELEMENTS_PER_SHARD,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Index every valid ``embedding``. The result has one row per shard and can be saved as a table.

    Rows with a null ``vec_id`` are skipped, as are vectors that are null, empty, zero, or contain
    null or non-finite elements. Vectors of different dimensions are indexed separately. Duplicates
    by id and dimension are resolved by keeping the lexicographically smallest vector.
    """

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = VantageTree.build(*_deduplicate_vectors(shard), leaf_size)
        columns = {
            name: ragged.from_matrix(array.reshape(1, -1))
            for name, array in vars(tree).items()
        }
        return pa.table(
            {"width": shard["width"][:1], "shard": shard["shard"][:1], **columns}
        )

    ship_library(embeddings.sparkSession)
    vectors = _filter_valid_embeddings(embeddings)
    sharded = _assign_partitions(
        vectors, _count_partitions(vectors, shard_numbers, "shards"), "shards", "shard"
    )
    trees = sharded.groupBy("width", "shard").applyInArrow(
        build_tree, f"width int, shard long, {_TREE_SCHEMA}"
    )
    return materialize(trees)


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    relax: float = 1.0,
    block_numbers: int = ELEMENTS_PER_BLOCK,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and the exact cosine similarity as ``score``.

    With ``relax=1`` the search is exact. Larger values prune more of each tree; a neighbour is then
    at most ``relax`` times as far as the true neighbour of that rank, measured between unit vectors.
    Ties go to the smaller id, and a query never matches its own id. Fewer than ``k`` rows are
    returned only if too few vectors have the query's dimension. Queries are filtered and
    deduplicated as in ``build_index``.
    """
    if k < 1 or relax < 1:
        raise ValueError("k and relax must be at least 1")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return _neighbours_to_table(
                np.zeros(0, np.int64), np.zeros((0, k), np.int64), np.zeros((0, k))
            )
        ids, flat_vectors, vantages, radii = (
            shard[name][0].values.to_numpy()
            for name in ("ids", "vectors", "vantages", "radii")
        )
        tree = VantageTree(ids, flat_vectors.reshape(len(ids), -1), vantages, radii)
        nearest = tree.search(*_deduplicate_vectors(block), k, relax)
        return _neighbours_to_table(nearest.ids, nearest.neighbours, nearest.scores)

    ship_library(index.sparkSession)
    queries = _filter_valid_embeddings(queries)
    block_counts = _count_partitions(queries, block_numbers, "blocks")
    shard_counts = materialize(
        index.groupBy("width").agg((F.max("shard") + 1).alias("shards"))
    )
    cogroup_keys = ["width", "shard", "block"]
    query_side = _replicate_to_partitions(
        _assign_partitions(queries, block_counts, "blocks", "block"),
        shard_counts,
        "shards",
        "shard",
    )
    index_side = _replicate_to_partitions(index, block_counts, "blocks", "block")
    index_side, query_side = (
        side.repartition(get_shuffle_partitions(index), *cogroup_keys).groupBy(
            *cogroup_keys
        )
        for side in (index_side, query_side)
    )
    candidates = index_side.cogroup(query_side).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.abs(value) < float("inf")

    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.array_size("embedding").alias("width"),
    )
    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda x: x != 0
    )
    return vectors.filter(F.col("vec_id").isNotNull() & is_valid)


def _count_partitions(
    vectors: DataFrame, target_size: int, count_col: str
) -> DataFrame:
    """Compute the partition count per vector width, for about ``target_size`` elements each."""
    return materialize(
        vectors.groupBy("width").agg(
            F.ceil(F.sum("width") / target_size).alias(count_col)
        )
    )


def _assign_partitions(
    vectors: DataFrame, counts: DataFrame, count_col: str, partition_col: str
) -> DataFrame:
    with_counts = join_lookup(vectors, counts, "width", "inner")
    return with_counts.withColumn(
        partition_col, F.pmod(F.xxhash64("vec_id"), F.col(count_col))
    ).drop(count_col)


def _replicate_to_partitions(
    df: DataFrame, counts: DataFrame, count_col: str, partition_col: str
) -> DataFrame:
    """Replicate each row to every partition, using explode to avoid a skewed single-key join."""
    with_counts = join_lookup(df, counts, "width", "inner")
    return with_counts.withColumn(
        partition_col, F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))
    ).drop(count_col)


def _deduplicate_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["vec_id"].to_numpy()
    vectors = ragged.to_matrix(table["embedding"].combine_chunks()).astype(np.float64)
    has_duplicates = len(np.unique(ids)) < len(ids)
    order = np.lexsort((*vectors.T[::-1], ids)) if has_duplicates else np.argsort(ids)
    first_indices = order[ragged.run_bounds(ids[order])[:-1]]
    return ids[first_indices], vectors[first_indices]


def _neighbours_to_table(
    ids: np.ndarray, neighbours: np.ndarray, scores: np.ndarray
) -> pa.Table:
    valid_mask = np.isfinite(scores)
    query_id = np.repeat(ids, valid_mask.sum(axis=1))
    return pa.table(
        {
            "query_id": query_id,
            "vec_id": neighbours[valid_mask],
            "score": scores[valid_mask],
        }
    )
