"""Property-based tests for word hashing and batch slicing against a pure Python reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from order_insights.llm.tasks import slice_batches, align_batches_to_groups
from order_insights.llm.words import hash_shingles, hash_words

TEXTS = st.lists(st.none() | st.text("aAbÉé\0 \n\xa0", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hashes_match_iff_shingles_are_equal(texts):
    shingle_hashes = hash_shingles(
        hash_words(pa.array(["skipped", *texts], pa.string())[1:]), 3
    )
    pairs = set()
    for text_index, text in enumerate(texts):
        words = re.findall(r"[^ \n]+", (text or "").replace("A", "a"))
        shingles = [
            tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
        ]
        pairs |= set(zip(shingles, shingle_hashes.of(text_index), strict=True))
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
@settings(deadline=None, database=None)
def test_aligned_batches_never_split_groups(keys, slice_bytes):
    columns = {
        "key": pa.array(sorted(keys), "int64"),
        "text": pa.array("x" * len(keys), "string"),
    }
    slices = list(slice_batches([pa.record_batch(columns)], "text", slice_bytes))
    assert all(0 < len(batch) <= slice_bytes for batch in slices)
    keys_per_batch = [
        batch["key"].to_pylist() for batch in align_batches_to_groups(slices, "key")
    ]
    assert all(keys_per_batch) and sum(keys_per_batch, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))
