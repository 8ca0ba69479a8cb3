"""Detect benchmark contamination with suffix arrays and drop the affected training documents.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it
for every suffix of every benchmark item. The search never shuffles the documents. The benchmark is
broadcast in blocks of about ``block_bytes``, and each block requires one scan of the documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_insights.llm import ragged
from order_insights.llm.frames import exclude_documents
from order_insights.llm.suffix_array import STOP_TOKEN, SuffixArray
from order_insights.llm.tasks import map_slices
from order_insights.llm.words import NOT_PUNCTUATION, Hashes, hash_words
from order_insights.sources.storage import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 4 << 20


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Measure each document's n-gram overlap with the ``text`` of the benchmark items.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Returns ``doc_id``; ``n_words``; ``spans``, the word ranges (``start``, ``length``, ``item_id``)
    matched by an item's windows; ``n_hit``, the number of words in any span; ``item_ids``, sorted
    as strings; and ``contaminated``, true if ``n_hit`` is positive and at least ``min_hit_percent``
    percent of ``n_words``.

    Texts are not truncated, and a null text has no words. Items with a null id count towards
    ``n_hit`` but are omitted from ``item_ids``, which is deduplicated. Rows with the same
    ``doc_id`` (including null) and ``text`` are treated as one document.
    """
    schema = (
        "doc_id long, version long, n_words long, "
        "spans array<struct<start: long, length: long, item_id: string>>"
    )
    search_fn = partial(_find_matching_spans, window_words=window_words)
    spans_df = (
        _search_shards(docs, benchmark, search_fn, schema, block_bytes)
        .groupBy("doc_id", "version", "n_words")
        .agg(F.sort_array(F.flatten(F.collect_set("spans"))).alias("spans"))
    )
    n_hit = F.col("n_hit")
    return spans_df.select(
        "doc_id",
        "n_words",
        "spans",
        _count_covered_words(F.col("spans")).alias("n_hit"),
        F.sort_array(F.array_distinct(F.array_compact("spans.item_id"))).alias(
            "item_ids"
        ),
    ).withColumn(
        "contaminated",
        (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words")),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop rows of ``docs`` whose ``doc_id`` is flagged as contaminated, preserving all columns."""
    contaminated_df = measure_contamination(
        docs, benchmark, window_words, min_hit_percent
    ).where("contaminated")
    return exclude_documents(docs, materialize(contaminated_df.select("doc_id")))


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest prefix match in any document for each suffix of each benchmark item.

    Returns ``item_id``, the suffix's word offset ``item_start``, the match ``length``, and the
    location of one occurrence as ``doc_id`` and ``doc_start``. Suffixes whose first word has no
    match are omitted, so null texts and empty tables produce no rows. Items with the same id
    (including null) are merged, keeping the longest match at each ``item_start``. Tie-breaking
    between equally long matches depends on how the documents are partitioned.
    """
    schema = "item_id string, item_start long, length long, doc_id long, doc_start long"
    best_match = F.max(F.struct("length", "doc_id", "doc_start")).alias("best")
    shard_matches_df = _search_shards(
        docs, benchmark, _find_longest_shard_matches, schema, block_bytes
    )
    return (
        shard_matches_df.groupBy("item_id", "item_start")
        .agg(best_match)
        .select("*", "best.*")
        .drop("best")
    )


class _TokenizedTexts:
    """Texts encoded as a flat array of token ids, with a stop token after each text.

    Out-of-vocabulary words can never match, so they are also encoded as stop tokens.
    """

    def __init__(self, words: Hashes, vocabulary: pd.Index) -> None:
        self.values = np.insert(
            vocabulary.get_indexer(words.values) + 1, words.bounds[1:], STOP_TOKEN
        )
        self.starts = words.bounds + np.arange(len(words.bounds))
        self.n_words = np.diff(words.bounds)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each flat position to a text index and a word offset within that text."""
        text_idx = np.searchsorted(self.starts, positions, side="right") - 1
        return text_idx, positions - self.starts[text_idx]


class _BenchmarkBlock:
    """A tokenized block of benchmark items, with the start position of each suffix."""

    def __init__(self, block: pa.Table) -> None:
        self.ids = block["item_id"].combine_chunks().cast(pa.string())
        words = hash_words(block["text"].combine_chunks(), NOT_PUNCTUATION)
        self.vocabulary = pd.Index(np.unique(words.values))
        self.tokens = _TokenizedTexts(words, self.vocabulary)
        self.suffixes = np.flatnonzero(self.tokens.values != STOP_TOKEN)
        self.item, self.word = self.tokens.locate(self.suffixes)
        self.words_left = self.tokens.n_words[self.item] - self.word


class _IndexedShard:
    """A shard of documents indexed by a suffix array.

    ``longest`` and ``place`` hold the length and position of each item suffix's longest match.
    """

    def __init__(self, docs: pa.RecordBatch, items: _BenchmarkBlock) -> None:
        self.docs = docs
        self.tokens = _TokenizedTexts(
            hash_words(docs["text"], NOT_PUNCTUATION), items.vocabulary
        )
        self.index = SuffixArray(self.tokens.values)
        self.longest, self.place = self.index.longest_matches(
            items.tokens.values, items.suffixes, items.words_left
        )


def _search_shards(
    docs: DataFrame,
    benchmark: DataFrame,
    search_fn: Callable[[_IndexedShard, _BenchmarkBlock], pa.RecordBatch],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text"
    )
    items_df = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    total_bytes = F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    n_blocks = max(1, -(-(items_df.agg(total_bytes).first()[0] or 0) // block_bytes))

    def search_block(block_id: int) -> DataFrame:
        block_df = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        broadcast_block = docs.sparkSession.sparkContext.broadcast(
            _BenchmarkBlock(block_df.toArrow())
        )

        def search_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
            return search_fn(
                _IndexedShard(shard, broadcast_block.value), broadcast_block.value
            )

        return map_slices(texts_df, search_shard, schema, slice_bytes=SHARD_BYTES)

    return reduce(DataFrame.union, map(search_block, range(n_blocks)))


def _find_longest_shard_matches(
    shard: _IndexedShard, items: _BenchmarkBlock
) -> pa.RecordBatch:
    has_match = shard.longest > 0
    doc_idx, doc_start = shard.tokens.locate(shard.place[has_match])
    return pa.record_batch(
        {
            "item_id": items.ids.take(items.item[has_match]),
            "item_start": items.word[has_match],
            "length": shard.longest[has_match],
            "doc_id": shard.docs["doc_id"].take(doc_idx),
            "doc_start": doc_start,
        }
    )


def _find_matching_spans(
    shard: _IndexedShard, items: _BenchmarkBlock, window_words: int
) -> pa.RecordBatch:
    """Find all full-window matches and merge overlapping or adjacent ones into spans per item."""
    window_sizes = np.minimum(items.tokens.n_words, window_words)
    has_match = shard.longest >= window_sizes[items.item]
    item_idx = items.item[has_match]
    suffix_ranges = shard.index.occurrences(
        items.tokens.values, items.suffixes[has_match], window_sizes[item_idx]
    )
    item_idx, range_starts, counts = np.unique([item_idx, *suffix_ranges], axis=1)
    item_idx = np.repeat(item_idx, counts)
    start = shard.index.suffixes[ragged.concat_ranges(range_starts, counts)]

    order = np.lexsort((start, item_idx))
    item_idx, start = item_idx[order], start[order]
    end = start + window_sizes[item_idx]
    is_boundary = np.ones(len(item_idx) + 1, bool)
    is_boundary[1:-1] = (item_idx[1:] != item_idx[:-1]) | (start[1:] > end[:-1])
    item_idx = item_idx[is_boundary[:-1]]
    start = start[is_boundary[:-1]]
    end = end[is_boundary[1:]]

    order = np.argsort(start, kind="stable")
    doc_idx, doc_start = shard.tokens.locate(start[order])
    spans = pa.StructArray.from_arrays(
        [doc_start, (end - start)[order], items.ids.take(item_idx[order])],
        ["start", "length", "item_id"],
    )
    return pa.record_batch(
        {
            "doc_id": shard.docs["doc_id"],
            "version": shard.docs["version"],
            "n_words": shard.tokens.n_words,
            "spans": ragged.to_lists(
                spans, np.searchsorted(doc_idx, np.arange(len(shard.docs) + 1))
            ),
        }
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``spans``, which must be sorted by start offset."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["start"] + span["length"])
        n_new_words = end - F.greatest(acc["end"], span["start"])
        return F.struct((acc["words"] + n_new_words).alias("words"), end.alias("end"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("words"), zero.alias("end")), merge_span
    )["words"]
