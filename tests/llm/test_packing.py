"""Test token chunks against the reference tokenizer, and sequence packing against its bounds."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from order_insights.errors import DataError
from order_insights.llm import plans, tokens
from order_insights.llm.corpus import get_default_tokenizer_path
from order_insights.llm.packing import pack
from tests.llm.support import (
    documents,
    generate_text,
    read_arrow_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

EDGE_CASE_TEXTS = [
    "",
    " \n ",
    "It's  ΟΔΟΣ é ́x\xa0y 12😀",
    "a<|endoftext|>b \0",
    "z" * 3000,
    "^ x^2",
]


def expected_pieces(rows, max_tokens):
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            chunk = np.array(token_ids[start : start + max_tokens], "<u4")
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_valid_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_plan_packs_all_tokens_with_minimal_padding(spark, sample):
    docs = read_arrow_table(sample, "documents").to_pydict()
    chunks = expected_pieces(zip(docs["doc_id"], docs["text"]), 2048)
    rows = plans.packed_sequences(spark, sample).collect()
    assert_same_rows(
        [row[:5] for row in rows],
        [(*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in chunks],
    )
    assert (
        count_valid_sequences(rows, 2048)
        <= 1.005 * sum(row.length for row in rows) / 2048
    )


def test_tokenizes_and_chunks_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (7, "a " * 15), (7, "a " * 16)]
    rows.append((8, generate_text(0, 5000)))
    chunks = tokens.tokenize_and_chunk(
        documents(spark, rows), get_default_tokenizer_path(), max_tokens=16
    )
    assert_same_rows(chunks.collect(), list(expected_pieces(rows, 16)))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_after_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = tokens.Encoder(tokenizer.to_str())
    for seed in (0, 1, 0, 2, 1):
        texts = [*EDGE_CASE_TEXTS, generate_text(seed, 100)]
        token_ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize(
    ("lengths", "most"),
    [
        ([1] * 2500, 25),
        ([60] * 200 + [45] * 200 + [40] * 200 + [100] * 5, 305),
        (random.Random(0).choices(range(15, 50), k=900), 305),
    ],
    ids=["tiny", "ties", "awkward"],
)
def test_packs_efficiently_across_partitions(spark, lengths, most):
    chunks = with_conflicting_columns(
        make_df(spark, "length int, offset string", [(n, "x") for n in lengths])
    )
    rows = pack(chunks, capacity=100, lane_rows=250).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert {row.id for row in rows} == {"id"}
    assert count_valid_sequences(rows, 100) <= most


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(DataError, match="from 1 to 100"):
        pack(make_df(spark, "length int", [(5,), (length,)]), capacity=100)
