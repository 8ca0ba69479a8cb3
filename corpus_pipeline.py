"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory containing the labels and benchmark tables. All stages except the
last preserve the columns of ``docs``, regardless of their names. Every stage accepts empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_insights.llm import quality
from order_insights.llm.corpus import get_default_tokenizer_path, read_corpus
from order_insights.llm.decontamination import drop_contaminated
from order_insights.llm.frames import row_as_struct, exclude_documents
from order_insights.llm.line_dedup import drop_repeated_lines, is_blank
from order_insights.llm.near_duplicates import drop_near_duplicates
from order_insights.llm.packing import pack
from order_insights.llm.tokens import (
    SEQUENCE_TOKENS,
    tokenize_and_chunk,
    build_training_sequences,
    with_checksum,
)
from order_insights.operators.shaping import with_columns_no_pushdown
from order_insights.session import build_session
from order_insights.sources.storage import (
    Path,
    child,
    materialize,
    delete_materialized,
    releases_scratch,
)
from order_insights.sources.tables import write_table


@releases_scratch
def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: Path) -> DataFrame:
    """Train a quality classifier on the labeled subset of ``docs`` and drop low-scoring documents.

    Null text is scored as an empty string. If there are no labels, all documents are kept. Rows
    with a null id are always kept, and rows that share an id are kept or dropped together.
    """
    text_stats = materialize(quality.compute_text_statistics(docs))
    model = quality.train_quality_model(
        text_stats, read_corpus(spark, sf_dir, "labels")
    )
    rejected = quality.score_quality(text_stats, model).filter(
        F.col("score") < quality.MIN_SCORE
    )
    return exclude_documents(docs, materialize(rejected.select("doc_id")))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: Path) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents left blank.

    Documents whose text was already null or blank are kept. ``n_chars`` is recomputed when lines
    are removed.
    """
    deduped = drop_repeated_lines(
        docs.select("doc_id", "text", row_as_struct(docs.drop("text")))
    )
    deduped = with_columns_no_pushdown(deduped, {"text": F.col("text")})
    is_modified = F.col("n_removed") > 0
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_modified, F.length("text")).otherwise(
            columns["n_chars"]
        )
    remaining = deduped.filter(~(is_modified & is_blank("text")))
    return remaining.select(*(value.alias(name) for name, value in columns.items()))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: Path
) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster.

    Rows with no words or a null id are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: Path) -> DataFrame:
    """Drop document ids where at least 5% of the text overlaps the benchmark.

    Rows with no words or a null id are kept.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: Path) -> DataFrame:
    """Tokenize and chunk every row, then assign each chunk to a training sequence.

    Null text produces a single end-of-text token.
    """
    return pack(
        with_checksum(tokenize_and_chunk(docs, get_default_tokenizer_path())),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality_filter", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: Path) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    return _run_stages(STAGES, spark, sf_dir)


@releases_scratch
def write_training_set(
    spark: SparkSession, data_dir: Path, output_dir: Path
) -> DataFrame:
    """Clean the documents in a data directory and pack them into sequences of token ids.

    Overwrites the Parquet tables ``documents`` and ``sequences`` and returns the latter, which has
    the output schema of ``build_training_sequences``.
    """
    tokenizer_path = get_default_tokenizer_path()
    docs = write_table(
        _run_stages(STAGES[:-1], spark, data_dir), child(output_dir, "documents")
    )
    packed_chunks = pack(tokenize_and_chunk(docs, tokenizer_path), SEQUENCE_TOKENS)
    return write_table(
        build_training_sequences(packed_chunks), child(output_dir, "sequences")
    )


def _run_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: Path
) -> DataFrame:
    @releases_scratch
    def materialize_stage(
        stage: Callable[..., DataFrame], docs: DataFrame
    ) -> DataFrame:
        return materialize(stage(spark, docs, sf_dir))

    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in stages:
        previous_docs, docs = docs, materialize_stage(stage, docs)
        delete_materialized(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=write_training_set.__doc__.splitlines()[0]
    )
    parser.add_argument(
        "data_dir", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="gets the tables documents and sequences")
    paths = vars(parser.parse_args())
    write_training_set(build_session(), **paths)
