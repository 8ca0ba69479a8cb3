"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import json
import os
from itertools import chain
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from order_insights.llm import ragged
from order_insights.llm.tasks import map_slices
from order_insights.sources.storage import Path

SEQUENCE_TOKENS = 2048

_SLICE_BYTES = 4 << 20
_REMEMBERED_BYTES = 48 << 20
_WORD_BATCH_SIZE = 128
_WORD_SEPARATOR = "^"

# Each Python worker reuses its encoder across tasks until it receives another job's broadcasts.
_encoder_cache: WeakKeyDictionary[Broadcast, Encoder] = WeakKeyDictionary()


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: Path,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into chunks of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Null or empty text yields only the EOS token. Rows
    are encoded independently, even with a null or duplicate ID. ``tokenizer_path`` is a
    ``tokenizers`` JSON file on the driver; its contents are broadcast to the executors.
    """
    with open(tokenizer_path, encoding="utf-8") as tokenizer_file:
        tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
            tokenizer_file.read()
        )

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds = _get_encoder(tokenizer_broadcast).encode(
            batch["text"].fill_null("")
        )
        pa.default_memory_pool().release_unused()
        ids = np.insert(ids, bounds[1:], eos_id).astype("<u4", copy=False)
        chunk_bounds, chunk_counts = ragged.chunk_lists(
            bounds + np.arange(len(bounds)), max_tokens
        )
        chunk_indices = ragged.concat_ranges(0, chunk_counts)
        buffers = [
            None,
            pa.py_buffer((4 * chunk_bounds).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(
                    np.repeat(np.arange(len(batch)), chunk_counts)
                ),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * max_tokens,
                "length": np.diff(chunk_bounds),
                "ids": pa.Array.from_buffers(pa.binary(), len(chunk_indices), buffers),
            }
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_slices(texts, tokenize_batch, schema, slice_bytes=_SLICE_BYTES)


def with_checksum(chunks: DataFrame) -> DataFrame:
    """Replace each chunk's ``ids`` with a CRC-32 checksum to keep the manifest small."""
    return chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def build_training_sequences(
    packed_chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks packed to ``capacity`` into one row per ``sequence_id``.

    ``ids`` holds the chunks' ``n_tokens`` token IDs, right-padded to ``capacity`` with ``pad_id``.
    ``pieces`` lists each chunk's ``offset``, ``length``, ``doc_id`` and ``start`` so a trainer can
    mask cross-document attention. Each aggregation group holds at most one sequence.
    """
    chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), chunks.alias("pieces")
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


class Encoder:
    """A tokenizer wrapper that caches token IDs per word when this does not change the output.

    Caching applies to tokenizers that use an end-of-word suffix and discard whitespace, since their
    words are tokenized independently. Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probes = [f" a \t\r\n\v\f{_WORD_SEPARATOR} ", "a", _WORD_SEPARATOR]
        text_ids, word_ids, self._divider = self._encode_each(probes).tolist()
        has_suffix = bool(json.loads(tokenizer_json)["model"].get("end_of_word_suffix"))
        self._by_word = (
            has_suffix
            and text_ids == word_ids + self._divider
            and len(self._divider) == 1
        )
        self._words = pa.array([], pa.string())
        self._ids = self._encode_each([])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the offsets that delimit each text."""
        if not self._by_word:
            ids = self._encode_each(texts.to_pylist())
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets.to_numpy()]

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up or encode distinct words, evicting the newer half of the cache when it is full."""
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(len(words)).to_numpy()
        )
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[input_indices] = np.arange(len(self._words))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        uncached = words.take(misses).to_numpy(zero_copy_only=False)
        starts = range(0, len(uncached), _WORD_BATCH_SIZE)
        new_ids = [
            self._encode_words(uncached[i : i + _WORD_BATCH_SIZE].tolist())
            for i in starts
        ]
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        return self._ids.take(cache_indices[:-1])

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words as one string for speed, or individually if any contains the separator."""
        [encoding] = self._tokenizer.encode_batch_fast(
            [f" {_WORD_SEPARATOR} ".join(["", *words, ""])], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        sep_indices = np.flatnonzero(ids == self._divider[0])
        if len(sep_indices) != len(words) + 1:
            return self._encode_each(words)
        return ragged.to_lists(
            np.delete(ids, sep_indices), sep_indices - np.arange(len(sep_indices))
        )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(enc.ids for enc in encodings), np.uint32)
        return ragged.to_lists(
            ids, ragged.lengths_to_bounds([len(enc) for enc in encodings])
        )


def _get_encoder(tokenizer_broadcast: Broadcast) -> Encoder:
    if tokenizer_broadcast not in _encoder_cache:
        # A task has one core, so the tokenizer must not start threads of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _encoder_cache[tokenizer_broadcast] = Encoder(tokenizer_broadcast.value)
    return _encoder_cache[tokenizer_broadcast]
