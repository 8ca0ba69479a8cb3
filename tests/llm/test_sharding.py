"""Tests for shuffling into shards: exact shard sizes and hypergeometric sampling."""

import zlib
from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest

from order_insights.llm import plans
from order_insights.llm.sharding import (
    sample_hypergeometric_row,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import documents, generate_text, read_arrow_table
from tests.support import assert_same_rows, collect_sorted_rows


def assert_exact_shards(rows, n_shards):
    expected_slots = sorted((i % n_shards, i // n_shards) for i in range(len(rows)))
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_document_shards_assigns_each_document_once(spark, sample):
    rows = plans.document_shards(spark, sample).collect()
    docs = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_arrow_table(sample, "documents").to_pylist()
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in docs.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert_exact_shards(rows, 16)


@pytest.mark.parametrize("n_rows", [0, 2, 50])
def test_sharding_preserves_edge_case_rows(spark, n_rows):
    docs_df = documents(
        spark, [(None, None), (1, generate_text(0, 100_000)), *[(2, "")] * 48][:n_rows]
    )
    rows = shuffle_into_shards(docs_df.selectExpr("*", "'x' AS slot"), 3).collect()
    assert_same_rows([row[:-2] for row in rows], docs_df.collect())
    assert_exact_shards(rows, 3)


def test_shuffle_is_seeded_and_uncorrelated_with_input_order(spark):
    ids_df = spark.range(6000, numPartitions=5)
    baseline, same_seed_rows, other_seed_rows = (
        collect_sorted_rows(shuffle_into_shards(ids_df, 3, seed)) for seed in (1, 1, 2)
    )
    assert baseline == same_seed_rows != other_seed_rows
    assert np.abs(np.corrcoef(np.array(baseline).T)[0, 1:]).max() < 0.05


def test_shards_are_written_in_slot_order_and_never_overwritten(spark, tmp_path):
    ids_df = spark.range(301, numPartitions=5)
    write_shards(ids_df, tmp_path, 3)
    written_ids = []
    for shard, size in enumerate([101, 100, 100]):
        files = sorted((tmp_path / f"shard={shard}").glob("part-*"))
        rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert len(files) > 1 and [row["slot"] for row in rows] == list(range(size))
        written_ids += [row["id"] for row in rows]
    assert written_ids != sorted(written_ids) == list(range(301))
    with pytest.raises(FileExistsError):
        write_shards(ids_df, tmp_path, 3)


def test_count_matrix_follows_hypergeometric_distribution():
    row_sums = np.array([2, 0, 3, 1])
    column_sums = np.array([3, 3])
    n_trials = 2000
    observed_counts = Counter(
        tuple(
            sample_hypergeometric_row(row_sums, column_sums, partition, seed)[0]
            for partition in range(4)
        )
        for seed in range(n_trials)
    )
    for column, count in observed_counts.items():
        probability = np.prod(list(map(comb, row_sums, column))) / comb(6, 3)
        assert sum(column) == 3 and abs(count - n_trials * probability) < 4 * np.sqrt(
            n_trials * probability
        )


def test_marginal_totals_are_exact_for_100_billion_rows():
    row_sums = np.array([3, 0, 5, 2]) * 10**10
    column_sums = np.full(16, 10**11 // 16)
    matrix = np.array(
        [
            sample_hypergeometric_row(row_sums, column_sums, partition, 0)
            for partition in range(4)
        ]
    )
    assert (matrix.sum(axis=1) == row_sums).all() and (
        matrix.sum(axis=0) == column_sums
    ).all()
