"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_insights.errors import DataError
from order_insights.functions.cells import column
from order_insights.operators.joins import join_lookup

# Maximum number of 64-bit words (one per row) in ``bitmap_prefilter``, regardless of key count.
BITMAP_WORDS = 1 << 20


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct(*map(column, df.columns)).alias("row")


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_df`` on ``doc_id``, preserving the schema and null ids."""
    packed_df = docs.select("doc_id", row_as_struct(docs))
    return join_lookup(
        packed_df, excluded_df.select("doc_id"), "doc_id", "left_anti"
    ).select("row.*")


def bitmap_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys_df``, without shuffling ``df``.

    Use this to reduce the large side before an exact join. There are no false negatives. Only a
    bitmap of bounded size is broadcast; beyond tens of millions of keys it saturates and the false
    positive rate rises.
    """
    key_hash = F.xxhash64(key)
    word_idx = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_idx == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return df.join(F.broadcast(bitmap_df), is_bit_set, "left_semi")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` with ``keys_df`` on ``key``. Suits selective joins and handles key skew."""
    return join_lookup(
        bitmap_prefilter(df, keys_df, key), keys_df.select(key), key, "left_semi"
    )


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, stratify_by: str | None = None
) -> DataFrame:
    """Sample up to ``max_rows`` rows by hashing ``key``, balanced across ``stratify_by`` values.

    The sample is independent of partitioning, and only about ``max_rows`` rows pass the scan filter.
    """
    stratum = F.col(stratify_by) if stratify_by else F.lit("all")
    counts = (
        df.groupBy(stratum.alias("group")).count().orderBy("group").take(max_rows + 1)
    )
    if len(counts) > max_rows:
        raise DataError(
            f"A sample of {max_rows} rows cannot hold every value of {stratify_by}"
        )
    if not counts:
        return df
    fractions = F.create_map(
        *(
            F.lit(x)
            for value, count in counts
            for x in (value, max_rows / len(counts) / count)
        )
    )
    scaled_hash = (
        F.shiftrightunsigned(F.xxhash64(key), 11) / 2.0**53 / fractions[stratum]
    )
    return df.filter(scaled_hash < 1.25).orderBy(scaled_hash, key).limit(max_rows)
