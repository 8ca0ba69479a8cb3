"""Predefined jobs that run the corpus operators on a data directory with production settings.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding). Every job takes ``(spark, data_dir)`` and reads its input tables in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from order_insights.llm import quality
from order_insights.llm.corpus import get_default_tokenizer_path, read_corpus
from order_insights.llm.decontamination import measure_contamination
from order_insights.llm.html_extraction import extract_main_text, train_block_labeller
from order_insights.llm.language_id import identify_languages, train_language_model
from order_insights.llm.line_dedup import drop_repeated_lines
from order_insights.llm.near_duplicates import near_duplicate_groups
from order_insights.llm.neighbours import build_index, nearest_neighbours
from order_insights.llm.packing import pack
from order_insights.llm.sharding import shuffle_into_shards
from order_insights.llm.tokens import SEQUENCE_TOKENS, tokenize_and_chunk, with_checksum
from order_insights.llm.warc import build_archive_index, read_warc, write_warc
from order_insights.sources.storage import Path, child, materialize, resolve_output_dir


def near_duplicates(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return near_duplicate_groups(read_corpus(spark, data_dir, "documents"))


def packed_sequences(
    spark: SparkSession, data_dir: Path, tokenizer_path: Path | None = None
) -> DataFrame:
    """Pack document chunks into training sequences and return their positions and checksums."""
    docs = read_corpus(spark, data_dir, "documents")
    chunks = tokenize_and_chunk(docs, tokenizer_path or get_default_tokenizer_path())
    return pack(with_checksum(chunks), SEQUENCE_TOKENS)


def deduplicated_lines(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Remove lines that are within one edit of an earlier line in the corpus."""
    docs = read_corpus(spark, data_dir, "documents")
    return drop_repeated_lines(docs.select("doc_id", "text"))


def benchmark_contamination(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Measure each document's overlap with the benchmark, with a digest of the matched item ids."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    statistics = materialize(
        quality.compute_text_statistics(read_corpus(spark, data_dir, "documents"))
    )
    held_out = _assign_fold(5) == 0
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    scores = quality.score_quality(
        statistics, quality.train_quality_model(statistics, labels)
    )
    predicted = (F.col("score") >= quality.MIN_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def page_texts(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus(spark, data_dir, "pages")
    texts = extract_main_text(pages, train_block_labeller(pages))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def similar_embeddings(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Find five approximate nearest neighbours among all embeddings for every 50th ``vec_id``."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 50 == 0)
    return nearest_neighbours(build_index(embeddings), queries, k=5, relax=2.0)


def document_shards(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Assign each document a position in one of 16 shuffled shards, balanced by row count."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(docs, 16, from_files=True).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(
    spark: SparkSession, data_dir: Path, output_dir: Path | None = None
) -> DataFrame:
    """Write all pages to WARC files in ``archives``, then read them back and index the records."""
    archive_dir = child(resolve_output_dir(spark, output_dir), "archives")
    write_warc(read_corpus(spark, data_dir, "pages"), archive_dir)
    index = build_archive_index(read_warc(spark, archive_dir))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
