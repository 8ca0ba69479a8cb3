"""Near-duplicate document detection using MinHash and locality-sensitive hashing (LSH).

Documents with identical shingle sets are deduplicated first. The rest are bucketed by signature
band. Buckets are processed in tiles of bounded size: each tile compares signatures, verifies the
candidates against their full shingle sets, and returns a spanning forest instead of all pairs.

Large buckets are first salted into random tiles. This takes linear time and, across all bands,
connects even very large groups of near duplicates. Only documents that remain in different
components are then compared across tiles, so bucket size does not need to be capped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_insights.llm.components import connected_components
from order_insights.llm.frames import (
    filter_by_keys,
    bitmap_prefilter,
    get_shuffle_partitions,
    exclude_documents,
)
from order_insights.llm.signatures import MinHash
from order_insights.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_partitions,
    map_slices,
    slice_batches,
    align_batches_to_groups,
)
from order_insights.operators.joins import join_lookup
from order_insights.sources.storage import materialize, releases_scratch

TILE_SIZE = 256

# Long documents occupy several tile slots, one per this many shingles, to bound memory per tile.
_SHINGLES_PER_TILE_SLOT = 2048
# Above this many tiles outside a bucket's largest component, pairwise comparison costs more than
# scanning all their shingles.
_HOT_BUCKET_TILES = 16


@releases_scratch
def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Each connected component of the similarity graph is labelled with its smallest id, and that
    document is kept. Words are split on ASCII whitespace with A-Z lowercased; text is never
    truncated. Null or blank text has no shingles and no edges. A row with a null id has no edges
    and no component, and is kept. Rows with the same id are one document with all of their edges.
    ``tile_size`` bounds the work per task and does not affect the result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, n_shingles long, fingerprint binary, signature binary"
    signatures = materialize(map_slices(texts, minhash.sign, schema))
    sets = materialize(
        signatures.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
        .groupBy("fingerprint", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    duplicate_sets = sets.filter(F.col("copies") > 1).select(
        "fingerprint", F.col("doc_id").alias("first")
    )
    exact_edges = materialize(
        join_lookup(signatures, duplicate_sets, "fingerprint", "inner").select(
            "doc_id", "first"
        )
    )

    members = materialize(_get_bucket_members(sets, minhash, tile_size))
    edges = _verify_candidate_pairs(_assign_random_tiles(members), sets, texts, minhash)
    roots = connected_components(edges.union(exact_edges))

    multi_tile_members = _with_component(
        members.filter(F.col("tiles") > 1), roots
    ).drop("tiles")
    unresolved = materialize(
        _find_multi_component_buckets(multi_tile_members, tile_size)
    )
    if max_minor_tiles := unresolved.agg(F.max("stray_tiles")).first()[0]:
        if max_minor_tiles > _HOT_BUCKET_TILES:
            unresolved = _find_multi_component_buckets(
                _prune_hot_buckets(unresolved, texts, minhash), tile_size
            )
        edges = _verify_candidate_pairs(
            _build_cross_component_tiles(unresolved), sets, texts, minhash
        )
        if edges.count():
            roots = connected_components(edges.union(roots))

    return _with_component(signatures.select("doc_id", "n_shingles"), roots).select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("component").eqNullSafe(F.col("doc_id")).alias("kept"),
    )


@releases_scratch
def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicate_groups`` keeps, with all their columns."""
    duplicates = near_duplicate_groups(docs, minhash).filter(~F.col("kept"))
    return exclude_documents(docs, materialize(duplicates.select("doc_id")))


def _get_bucket_members(sets: DataFrame, minhash: MinHash, tile_size: int) -> DataFrame:
    """Return the members of each multi-document LSH bucket, with its number of ``tiles``."""
    band_bytes = 2 * minhash.band_size
    bucket_keys = [
        F.xxhash64(
            F.lit(band), F.substring("signature", 1 + band * band_bytes, band_bytes)
        )
        for band in range(minhash.bands)
    ]
    members = sets.select(
        "doc_id",
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_TILE_SLOT).alias("places"),
        F.posexplode(F.array(*bucket_keys)).alias("band", "bucket"),
    )
    shared_buckets = materialize(
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.ceil(F.sum("places") / tile_size).alias("tiles"),
        )
        .filter(F.col("size") > 1)
        .drop("size")
    )
    return join_lookup(
        bitmap_prefilter(members, shared_buckets, "bucket"),
        shared_buckets,
        "bucket",
        "inner",
    )


def _assign_random_tiles(members: DataFrame) -> DataFrame:
    """Salt each member into one tile of its bucket, for all-pairs comparison within that tile."""
    return members.select(
        F.xxhash64("bucket", _bucket_salt("tiles")).alias("tile"),
        "band",
        "doc_id",
        F.col("doc_id").alias("component"),
        F.col("doc_id").alias("side"),
    )


def _find_multi_component_buckets(members: DataFrame, tile_size: int) -> DataFrame:
    """Return members of buckets with minor components besides the largest (``main``) one."""
    component_sizes = members.groupBy("bucket", "component").agg(
        F.sum("places").alias("places")
    )
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("places", "component"))["component"].alias("main"),
        F.ceil(F.max("places") / tile_size).alias("main_tiles"),
        F.ceil((F.sum("places") - F.max("places")) / tile_size).alias("stray_tiles"),
    )
    return join_lookup(
        members, bucket_stats.filter(F.col("stray_tiles") > 0), "bucket", "inner"
    )


def _prune_hot_buckets(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop members of hot buckets that cannot match a document in another component.

    A match requires ``min_percent`` of a document's shingles to occur in another component. This
    linear-time check filters out documents that only quote the same passage.
    """
    is_hot = F.col("stray_tiles") > _HOT_BUCKET_TILES
    hot_docs = materialize(
        members.filter(is_hot).select("doc_id", "component").distinct()
    )
    hot_texts = bitmap_prefilter(texts, hot_docs, "doc_id").join(hot_docs, "doc_id")
    schema = "doc_id long, component long, version long, shingle long"
    shingles = map_slices(
        hot_texts.withColumn("version", F.xxhash64("text")), minhash.spread, schema
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("crosses")
    )
    candidates = (
        join_lookup(shingles, shingle_flags.filter("crosses"), "shingle")
        .groupBy("doc_id", "version")
        .agg(
            (100 * F.count("crosses") >= minhash.min_percent * F.count("*")).alias(
                "enough"
            )
        )
        .filter("enough")
    )
    remaining = filter_by_keys(
        members.filter(is_hot), materialize(candidates), "doc_id"
    )
    remaining = remaining.unionByName(members.filter(~is_hot))
    return materialize(remaining.drop("main", "main_tiles", "stray_tiles"))


def _build_cross_component_tiles(members: DataFrame) -> DataFrame:
    """Build a tile for each pair of salts in a bucket, except pairs within its main component."""
    is_main = F.col("component") == F.col("main")
    minor_tiles = F.col("stray_tiles")
    main_salt = F.when(is_main, minor_tiles + _bucket_salt("main_tiles"))
    n_partners = F.when(is_main, minor_tiles).otherwise(
        minor_tiles + F.col("main_tiles")
    )
    replicated = members.withColumn(
        "own", main_salt.otherwise(_bucket_salt("stray_tiles"))
    ).withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
    is_self_pair = F.col("own") == F.col("partner")
    return replicated.select(
        F.xxhash64(
            "bucket", F.least("own", "partner"), F.greatest("own", "partner")
        ).alias("tile"),
        "band",
        "doc_id",
        "component",
        F.when(is_self_pair, F.col("doc_id")).otherwise(F.col("own")).alias("side"),
    )


@releases_scratch
def _verify_candidate_pairs(
    tiles: DataFrame, sets: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find candidates by signature within each tile, then verify them against their full text."""

    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartition(get_shuffle_partitions(df), "tile").sortWithinPartitions(
            "tile"
        )

    def find_candidates(batches: Batches) -> Batches:
        return map(minhash.suspects, align_batches_to_groups(batches, "tile"))

    def verify_candidates(batches: Batches) -> Batches:
        return map(
            minhash.links,
            align_batches_to_groups(
                slice_batches(batches, "text", SLICE_BYTES), "tile"
            ),
        )

    with_signature = tiles.join(sets.select("doc_id", "signature"), "doc_id")
    candidates = materialize(
        map_partitions(
            partition_by_tile(with_signature), find_candidates, with_signature.schema
        )
    )
    with_text = candidates.join(bitmap_prefilter(texts, candidates, "doc_id"), "doc_id")
    return materialize(
        map_partitions(
            partition_by_tile(with_text), verify_candidates, "one long, other long"
        )
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    with_root = join_lookup(df, roots.withColumnRenamed("node", "doc_id"), "doc_id")
    return with_root.withColumn("component", F.coalesce("root", "doc_id")).drop("root")


def _bucket_salt(tile_count_col: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "doc_id"), F.col(tile_count_col))
