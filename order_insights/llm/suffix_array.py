"""A suffix array over one shard of word tokens, with vectorised search for many patterns.

Word tokens are positive integers. ``STOP_TOKEN`` is a sentinel that never matches, even itself.
Every text and pattern ends with one, so no match can cross a boundary.
"""

from __future__ import annotations

import numpy as np

STOP_TOKEN = 0

_WORD_BATCH_SIZE = 1 << 20


class SuffixArray:
    """The positions of all words in ``tokens``, sorted lexicographically by suffix."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.suffixes = _sort_suffixes(tokens)

    def longest_matches(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and position of each pattern's longest matching prefix.

        Each pattern is the slice ``patterns[start : start + length]``.
        """
        if not len(self.suffixes):
            return np.zeros_like(starts), np.zeros_like(starts)
        index = self._bisect(patterns, starts, lengths, past_equal=False)
        left, right = (self.suffixes.take(i, mode="clip") for i in (index - 1, index))
        left_lcp, right_lcp = (
            self._common(pos, patterns, starts, lengths) for pos in (left, right)
        )
        return np.maximum(left_lcp, right_lcp), np.where(
            left_lcp > right_lcp, left, right
        )

    def occurrences(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pattern's first matching index in ``suffixes`` and its number of matches."""
        first = self._bisect(patterns, starts, lengths, past_equal=False)
        return first, self._bisect(patterns, starts, lengths, past_equal=True) - first

    def _bisect(
        self,
        patterns: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        past_equal: bool,
    ) -> np.ndarray:
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.suffixes))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            positions = self.suffixes[middle]
            start = starts[active]
            length = lengths[active]
            lcp = self._common(positions, patterns, start, length)
            is_smaller = self.tokens[positions + lcp] < patterns[start + lcp]
            search_right = np.where(lcp == length, past_equal, is_smaller)
            low[active[search_right]] = middle[search_right] + 1
            high[active[~search_right]] = middle[~search_right]
        return low

    def _common(
        self,
        positions: np.ndarray,
        patterns: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix and its pattern.

        Suffixes start at ``positions``, and tokens are compared in increasing strides.
        """
        lcp = np.zeros_like(starts)
        active = np.flatnonzero(self.tokens[positions] == patterns[starts])
        stride = 2
        while len(active):
            stride = max(1, min(2 * stride, _WORD_BATCH_SIZE // len(active)))
            offsets = lcp[active, None] + np.arange(stride)
            suffix_tokens = self.tokens.take(
                positions[active, None] + offsets, mode="clip"
            )
            mismatch = suffix_tokens != patterns.take(
                starts[active, None] + offsets, mode="clip"
            )
            mismatch |= offsets >= lengths[active, None]
            done = mismatch.any(axis=1)
            lcp[active] += np.where(done, mismatch.argmax(axis=1), stride)
            active = active[~done]
        return lcp


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only the remaining ties on each pass."""
    size = len(tokens)
    rank = np.arange(
        size
    )  # Stop tokens keep their position as their rank, below all word ranks.
    order = np.flatnonzero(tokens != STOP_TOKEN)
    indices = np.arange(len(order))
    tied = order.copy()
    keys = tokens[order].astype(np.int64)
    prefix_length = 1
    while len(indices):
        by_key = np.argsort(keys)
        tied, keys = tied[by_key], keys[by_key]
        order[indices] = tied
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[tied] = size + np.maximum.accumulate(indices * is_boundary[:-1])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        indices = indices[still_tied]
        tied = tied[still_tied]
        keys = rank[tied] * (2 * size) + rank[tied + prefix_length]
        prefix_length *= 2
    return order
