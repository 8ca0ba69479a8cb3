"""Executor-side near-duplicate detection: MinHash signatures and similarity edges within tiles.

A tile is a size-limited subset of one LSH band's bucket. Each row has a ``doc_id``, a ``band``, a
``signature``, its currently known connected ``component`` and a ``side``. Rows with the same
component or the same side do not need to be compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from order_insights.llm import ragged
from order_insights.llm.words import distinct, hash_shingles, hash_words

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and batch operations for finding near-duplicate documents.

    Two documents are linked if the Jaccard similarity of their sets of ``shingle_words``-word
    shingles is at least ``min_percent``. With the defaults, the false negative rate is about 6e-6
    for a pair exactly at the threshold, and below 1e-7 for a pair at 80%.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_size: int = 4
    seed: int = 0

    @property
    def n_hashes(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_size

    @property
    def min_agreement(self) -> int:
        """Minimum matching hashes for a candidate: five sigma below the mean at the threshold."""
        threshold = self.min_percent / 100
        expected = self.n_hashes * threshold
        return math.floor(expected - 5 * math.sqrt(expected * (1 - threshold)))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        shingles = hash_shingles(hash_words(texts), self.shingle_words)
        return [distinct(shingles.of(i)) for i in range(len(texts))]

    def sign(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Compute each document's shingle set size, 128-bit set fingerprint and MinHash signature.

        The hash functions are ``a * x + b`` modulo 2**32 with odd ``a``. Each MinHash value is
        XOR-folded to 16 bits, which is enough for equality checks.
        """
        rng = np.random.default_rng(self.seed)
        multipliers, offsets = rng.integers(
            2**32, size=(2, self.n_hashes, 1), dtype=np.uint32
        )
        multipliers |= 1
        sets = self.shingle_sets(docs["text"])
        minhashes = np.full((len(sets), self.n_hashes), 2**32 - 1, np.uint32)
        for doc_minhashes, shingles in zip(minhashes, sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                hashed = multipliers * shingles[
                    start : start + _SHINGLE_BATCH_SIZE
                ].astype(np.uint32)
                hashed += offsets
                np.minimum(doc_minhashes, hashed.min(axis=1), out=doc_minhashes)
        signatures = (minhashes ^ (minhashes >> 16)).astype("<u2")
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "signature": [signature.tobytes() for signature in signatures],
            }
        )

    def spread(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Explode ``text`` into one row per distinct ``shingle``, repeating the other columns."""
        sets = self.shingle_sets(docs["text"])
        row_indices = np.repeat(
            np.arange(len(sets)), [len(shingles) for shingles in sets]
        )
        shingles = pa.array(np.concatenate(sets).view(np.int64))
        return (
            docs.drop_columns("text")
            .take(row_indices)
            .append_column("shingle", shingles)
        )

    def suspects(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Return the candidate rows, whose signature is similar to another in the same tile."""
        matched = np.zeros(len(tiles), bool)
        component = tiles["component"].to_numpy()

        def needs_comparison(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return (component[left] != component[right]) & ~(
                matched[left] & matched[right]
            )

        for left, right in self._close_pairs(tiles, needs_comparison):
            matched[left] = matched[right] = True
        return tiles.filter(matched)

    def links(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Return a spanning forest of each tile's edges, verified against the full ``text``."""
        sets = self.shingle_sets(tiles["text"])
        component = tiles["component"].to_numpy().copy()
        verified_pairs = []
        for pairs in self._close_pairs(
            tiles, lambda a, b: component[a] != component[b]
        ):
            for left, right in zip(*pairs):
                if component[left] != component[right] and self._similar(
                    sets[left], sets[right]
                ):
                    component[component == component[right]] = component[left]
                    verified_pairs.append((left, right))
        edges = tiles["doc_id"].to_numpy()[
            np.array(verified_pairs, np.int64).reshape(-1, 2)
        ]
        return pa.record_batch({"one": edges[:, 0], "other": edges[:, 1]})

    def _close_pairs(
        self,
        tiles: pa.RecordBatch,
        predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of same-tile rows with similar signatures, by increasing row offset.

        A pair that matches in several bands is only emitted for the first of them.
        """
        band = tiles["band"].to_numpy()
        side = tiles["side"].to_numpy()
        signature_bytes = b"".join(tiles["signature"].to_pylist())
        signatures = np.frombuffer(signature_bytes, "<u2").reshape(
            len(tiles), self.n_hashes
        )
        bounds = ragged.run_bounds(tiles["tile"].to_numpy())
        tile_end = np.repeat(bounds[1:], np.diff(bounds))
        rows = np.arange(len(tiles))
        for offset in range(1, np.diff(bounds).max()):
            rows = rows[rows + offset < tile_end[rows]]
            left = rows[
                (side[rows] != side[rows + offset]) & predicate(rows, rows + offset)
            ]
            matches = signatures[left] == signatures[left + offset]
            is_similar = matches.sum(axis=1, dtype=np.int16) >= self.min_agreement
            if is_similar.any():
                band_matches = (
                    matches[is_similar]
                    .reshape(-1, self.bands, self.band_size)
                    .all(axis=2)
                )
                left = left[is_similar][
                    band_matches.argmax(axis=1) == band[left[is_similar]]
                ]
                yield left, left + offset

    def _similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap > 0 and 100 * overlap >= self.min_percent * (
            len(left) + len(right) - overlap
        )
