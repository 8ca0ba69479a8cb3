"""Profile words, characters and spelling variants.

Text values are processed in full, and counts are pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from order_insights.functions.display import percent
from order_insights.operators.profiling import COLUMN, Tables, unpivot_tables
from order_insights.operators.statistics import value_counts

# A word is a run of letters, combining marks and decimal digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def count_words(tables: Tables) -> DataFrame:
    """Count each lowercased word's ``occurrences`` and containing rows (``n_rows``) per column."""
    tokenized = (
        unpivot_tables(tables)
        .dropna(subset="value")
        .withColumn(
            "words", F.regexp_extract_all(F.lower("value"), F.lit(WORD_PATTERN), 0)
        )
        .withColumn("words", F.sort_array("words"))
    )
    words = tokenized.select(
        *COLUMN, "words", F.posexplode_outer("words").alias("place", "word")
    )
    is_first_in_row = ~F.col("word").eqNullSafe(F.get("words", F.col("place") - 1))
    return (
        words.dropna(subset="word")
        .groupBy(*COLUMN, "word")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(is_first_in_row).alias("n_rows"),
        )
    )


def count_characters(tables: Tables, repetitive: bool = False) -> DataFrame:
    """Count each Unicode code point per column, with its percentage of the column's characters.

    Set ``repetitive`` for low-cardinality columns, such as city names, so that each distinct value
    is split only once.
    """
    texts = unpivot_tables(tables).filter(F.col("value") != "")
    if repetitive:
        texts = value_counts(texts, COLUMN, F.col("value"))
    else:
        texts = texts.withColumn("n_rows", F.lit(1))
    counts = (
        texts.withColumn("character", F.explode(F.split("value", "")))
        .groupBy(*COLUMN, "character")
        .agg(F.sum("n_rows").alias("occurrences"))
    )
    # Window partitions are bounded: each has at most one row per Unicode code point.
    total_chars = F.sum("occurrences").over(Window.partitionBy(*COLUMN))
    return counts.select(
        *COLUMN,
        F.ascii("character").alias("code_point"),
        "occurrences",
        percent(F.col("occurrences"), total_chars).alias("share_pct"),
    )


def find_spelling_variants(tables: Tables) -> DataFrame:
    """Map spelling variants to their most frequent spelling.

    Variants differ only in case, accents, Unicode form or padding. All columns are pooled, since
    they are expected to hold the same kind of name. Frequency ties are broken by code point order.
    """
    spellings = (
        value_counts(unpivot_tables(tables).dropna(subset="value"), [], F.col("value"))
        .withColumnRenamed("value", "spelling")
        .withColumn("name", F.collate(F.trim("spelling"), "UNICODE_CI_AI"))
    )
    most_frequent = F.min_by("spelling", F.struct(-F.col("n_rows"), "spelling"))
    preferred = spellings.groupBy("name").agg(most_frequent.alias("preferred_spelling"))
    return (
        spellings.join(preferred, "name")
        .filter(F.col("spelling") != F.col("preferred_spelling"))
        .select("spelling", "preferred_spelling", "n_rows")
    )
