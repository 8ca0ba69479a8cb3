"""Vectorized byte extraction, word hashing and shingling for batches of text, using NumPy."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from order_insights.llm import ragged

# SplitMix64 multipliers and increment (2**64 divided by the golden ratio).
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Hashes(NamedTuple):
    """A ragged array with one list of 64-bit hashes per text."""

    values: np.ndarray
    bounds: np.ndarray

    def of(self, text_index: int) -> np.ndarray:
        """Return the hashes of the text at ``text_index``."""
        return self.values[self.bounds[text_index] : self.bounds[text_index + 1]]


def alphabet(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table marking the byte values that match ``pattern``."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = alphabet(rb"[^\x20\x09-\x0D]")
NOT_PUNCTUATION = alphabet(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets, treating nulls as empty."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary_texts.buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def hash_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Hashes:
    """Hash the words of each text after ASCII lowercasing. A word is a run of ``word_bytes``."""
    padded = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    data, text_bounds = text_bytes(padded)
    data = data.lower() + b" " * 8
    in_word = np.frombuffer(data.translate(word_bytes), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]

    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_blocks(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(blocks[pos] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64)
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_tail_blocks)
    offsets = 8 * ragged.concat_ranges(1, n_tail_blocks)
    tail_hashes = hash_blocks(
        starts[word_indices] + offsets, lengths[word_indices] - offsets
    )
    hashes[long_words] += ragged.sum_lists(
        tail_hashes, ragged.lengths_to_bounds(n_tail_blocks)
    )
    return Hashes(hashes, np.searchsorted(starts, text_bounds))


def hash_shingles(words: Hashes, width: int) -> Hashes:
    """Hash every shingle of ``width`` words. Shorter texts with at least one word yield one hash."""
    word_counts = np.diff(words.bounds)
    starts = words.bounds[:-1] + np.arange(len(word_counts)) * width
    padded = np.zeros(len(words.values) + (len(word_counts) + 1) * width, np.uint64)
    padded[ragged.concat_ranges(starts, word_counts)] = words.values
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes *= _GOLDEN_GAMMA
        hashes += padded[offset : offset + len(hashes)]
    n_shingles = np.maximum(word_counts - width + 1, word_counts > 0)
    return Hashes(
        mix64(hashes[ragged.concat_ranges(starts, n_shingles)]),
        ragged.lengths_to_bounds(n_shingles),
    )


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct hashes in ascending order."""
    sorted_hashes = np.sort(hashes)
    return sorted_hashes[ragged.run_bounds(sorted_hashes)[:-1]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values in place."""
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values
