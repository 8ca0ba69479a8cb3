"""Tests for the corpus pipeline on a synthetic corpus with cases for each stage to filter."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from order_insights.llm.corpus import get_default_tokenizer_path
from order_insights.sources.storage import list_entries, materialize
from tests.llm.support import documents, generate_text, make_text_table, write_corpus
from tests.support import sample_dir

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean_rows = [(seed, generate_text(seed, 3 * seed)) for seed in range(60)]
    low_quality_rows = [
        (seed, generate_text(seed, seed).upper().replace(" ", "$$$ "))
        for seed in range(60, 80)
    ]
    question = generate_text(999, 20)
    overlapping_rows = [
        (100, generate_text(50, 150)),
        (101, f"{generate_text(40, 120)}!\n{generate_text(101, 50)}"),
        (102, f"{generate_text(55, 165)} and three more"),
        (103, f"{generate_text(103, 80)} {question}"),
    ]
    edge_cases = [
        (104, None),
        (None, generate_text(105, 40)),
        (106, generate_text(106, 20_000)),
    ]
    edge_cases += [(107, generate_text(107, 30))] * 2
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id not in range(60, 80))}
        for doc_id in range(107)
    ]
    data_dir = write_corpus(
        tmp_path,
        labels=pa.Table.from_pylist(labels, LABELS_SCHEMA),
        benchmark=make_text_table("item_id", [question]),
    )
    rows = [*clean_rows, *low_quality_rows, *overlapping_rows, *edge_cases]
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df = docs_df.withColumn("n_removed", F.lit("mine"))

    expected_ids = [doc_id for doc_id, _ in rows]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, (range(60, 80), [100], [102], [103])
    ):
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        expected_ids = [doc_id for doc_id in expected_ids if doc_id not in dropped_ids]
        assert docs_df.dtypes == input_df.dtypes
        assert sorted(str(row.doc_id) for row in docs_df.collect()) == sorted(
            map(str, expected_ids)
        )
    trimmed_row = (
        docs_df.filter("doc_id = 101")
        .select("text", "n_chars", "n_removed", "row")
        .first()
    )
    assert trimmed_row == (
        generate_text(101, 50),
        len(generate_text(101, 50)),
        "mine",
        "row",
    )

    first_chunks_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir).filter(
        "piece = 0"
    )
    assert sorted(str(row.doc_id) for row in first_chunks_df.collect()) == sorted(
        map(str, expected_ids)
    )


def test_training_set_contains_token_ids_of_every_retained_document(spark, tmp_path):
    chunks_by_doc = defaultdict(dict)
    for row in corpus_pipeline.write_training_set(
        spark, sample_dir("sf0.001"), tmp_path
    ).collect():
        token_ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(token_ids) == 2048 and not any(token_ids[row.n_tokens :])
        for offset, length, doc_id, start in row.pieces:
            chunks_by_doc[doc_id][start] = token_ids[offset : offset + length]

    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    retained_docs = pq.read_table(tmp_path / "documents").to_pylist()
    assert len(retained_docs) == len(chunks_by_doc) > 100
    for doc in retained_docs:
        doc_tokens = [
            token
            for _, chunk in sorted(chunks_by_doc[doc["doc_id"]].items())
            for token in chunk
        ]
        assert doc_tokens == [
            *tokenizer.encode(doc["text"], add_special_tokens=False).ids,
            0,
        ]


def test_pipeline_handles_empty_tables_and_retains_only_final_checkpoint(
    spark, tmp_path
):
    data_dir = write_corpus(
        tmp_path,
        documents=make_text_table("doc_id", []),
        labels=LABELS_SCHEMA.empty_table(),
        benchmark=make_text_table("item_id", []),
    )
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    entries_before = list_entries(spark, checkpoint_dir)
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert packed_df.isEmpty() and packed_df.columns[-2:] == ["sequence_id", "offset"]
    assert len(list_entries(spark, checkpoint_dir)) == len(entries_before) + 1
