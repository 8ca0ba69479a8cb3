"""Extract the main text of web pages by classifying blocks with a bidirectional LSTM.

Each leaf block is encoded as a feature vector of its hashed tag path and hashed words. The model
processes a page's blocks in both directions, so each is classified with full-page context (based on
Leonhardt et al., "Boilerplate Removal using a Neural Sequence Labeling Model", 2020).

Pages are unlabelled, so weak labels are derived from markup for articles, menus, adverts and so on.
A few templates may dominate a crawl, so most training pages are augmented by reordering their
blocks and masking some or all of their markup. This teaches the model to also classify blocks by
their words, their links and the markup on the rest of the page.
"""

from __future__ import annotations

from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_insights.llm import ragged
from order_insights.llm.frames import bounded_sample
from order_insights.llm.html_blocks import (
    PATH_BITS,
    Block,
    Zone,
    extract_leaf_blocks,
    label_main_content,
)
from order_insights.llm.recurrent import Examples, MemoryUnit, Tagger
from order_insights.llm.tasks import map_slices
from order_insights.llm.words import hash_words

SAMPLE_PAGES = 1_000
TRAINING_BLOCKS = 64

_WORD_BUCKETS = 32
# Feature layout: markup features (tag path and zone), word buckets, then three scalar features.
_NUM_MARKUP_FEATURES = PATH_BITS + len(Zone)
_NUM_FEATURES = _NUM_MARKUP_FEATURES + _WORD_BUCKETS + 3
# Weight the zone above the path bits so that patterns common to all sites are learned first.
_ZONE_SCALE, _PATH_SCALE = 3.0, 0.1
_LINK_DENSITY_INDEX = _NUM_FEATURES - 2
_PAGES_PER_BATCH = 32
# Some batches extend pages with repeated blocks. Trained only on short pages, the model would
# learn hidden states that decay or drift over long sequences.
_LONG_PAGE_BLOCKS = 200
_LONG_PAGES = 6
_LONG_BATCH_SHARE = 0.3


def train_block_labeller(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    hidden_size: int = 16,
    steps: int = 150,
    seed: int = 0,
    training_blocks: int = TRAINING_BLOCKS,
) -> Tagger:
    """Train the model on up to ``sample_pages`` pages and ``training_blocks`` blocks per page.

    If the sample contains no text, the model is left untrained and keeps every block.
    """
    sample_df = bounded_sample(pages.select("page_id", "html"), "page_id", sample_pages)
    schema = "vectors binary, labels binary"
    build_examples = partial(_build_training_examples, most_blocks=training_blocks)
    rows = sorted(map_slices(sample_df, build_examples, schema, "html").collect())
    examples = [
        (
            np.frombuffer(features, "<f2").reshape(-1, _NUM_FEATURES),
            np.frombuffer(labels, np.uint8),
        )
        for features, labels in rows
        if labels
    ]
    tagger = Tagger(MemoryUnit, _NUM_FEATURES, hidden_size, 2, seed)
    if examples:
        rng = np.random.default_rng(seed)
        tagger.fit(lambda: _sample_training_batch(examples, rng), steps, rate=0.03)
    return tagger


def extract_main_text(pages: DataFrame, labeller: Tagger) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text``, ``n_blocks`` and ``n_kept`` for each row.

    Retained blocks are joined by blank lines in document order. Pages are parsed in full regardless
    of length, depth or malformed nesting. Null HTML is treated as empty, and a page with no main
    content yields an empty string. Blocks with a probability of exactly 0.5 are retained. Null and
    duplicate ids are passed through.
    """

    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        page_blocks = [extract_leaf_blocks(html) for html in batch["html"].to_pylist()]
        bounds = ragged.lengths_to_bounds([len(page) for page in page_blocks])
        features = featurize_blocks(list(chain.from_iterable(page_blocks)))
        is_main = labeller.probabilities(features, bounds)[1] >= 0.5
        main_texts = [
            [block.text for block in compress(page, is_main[start:end])]
            for page, start, end in zip(page_blocks, bounds, bounds[1:])
        ]
        return pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": ["\n\n".join(texts) for texts in main_texts],
                "n_blocks": np.diff(bounds),
                "n_kept": [len(texts) for texts in main_texts],
            }
        )

    input_df = pages.select(F.col("page_id").cast("long"), "url", "html")
    schema = "page_id long, url string, text string, n_blocks long, n_kept long"
    return map_slices(input_df, extract_batch, schema, "html")


def featurize_blocks(blocks: list[Block]) -> np.ndarray:
    """Build the model's feature matrix, with one row per block."""
    if not blocks:
        return np.zeros((0, _NUM_FEATURES), np.float32)
    texts, paths, zones, link_densities = zip(*blocks)
    packed_paths = b"".join(path.to_bytes(PATH_BITS // 8, "little") for path in paths)
    path_bits = np.unpackbits(np.frombuffer(packed_paths, np.uint8)).reshape(
        -1, PATH_BITS
    )

    words = hash_words(pa.array(texts, pa.string()))
    n_words = np.diff(words.bounds)
    bucket_idx = np.repeat(np.arange(len(blocks)) * _WORD_BUCKETS, n_words)
    bucket_idx += (words.values % _WORD_BUCKETS).view(np.int64)
    counts = np.bincount(bucket_idx, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        len(blocks), -1
    )

    feature_groups = [
        path_bits * np.float32(_PATH_SCALE),
        _ZONE_SCALE * np.eye(len(Zone))[list(zones)],
        counts / (n_words[:, None] + _WORD_BUCKETS),
        np.column_stack([np.log1p(n_words) / 3, link_densities, np.ones(len(blocks))]),
    ]
    return np.concatenate(feature_groups, axis=1, dtype=np.float32)


def _build_training_examples(batch: pa.RecordBatch, most_blocks: int) -> pa.RecordBatch:
    features, labels = [], []
    for html in batch["html"].to_pylist():
        blocks = extract_leaf_blocks(html)
        start = len(html or "") % max(1, len(blocks) - most_blocks + 1)
        window = slice(start, start + most_blocks)
        features.append(featurize_blocks(blocks[window]).astype("<f2").tobytes())
        labels.append(bytes(label_main_content(blocks)[window]))
    return pa.record_batch({"vectors": features, "labels": labels})


def _sample_training_batch(examples: list[tuple], rng: np.random.Generator) -> Examples:
    page_idx = rng.integers(len(examples), size=_PAGES_PER_BATCH)
    pages = [_augment_layout(*examples[i], rng) for i in page_idx]
    if rng.random() < _LONG_BATCH_SHARE:
        pages[:_LONG_PAGES] = [
            _augment_with_repeats(*page, rng) for page in pages[:_LONG_PAGES]
        ]
    features, labels = zip(*pages)
    bounds = ragged.lengths_to_bounds([len(page_labels) for page_labels in labels])
    return np.concatenate(features), bounds, np.concatenate(labels)


def _augment_with_repeats(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Repeat a few of a page's blocks many times to simulate a long article, menu or thread."""
    repeats = 1 + rng.multinomial(
        _LONG_PAGE_BLOCKS, rng.dirichlet(np.full(len(labels), 0.3))
    )
    return features.repeat(repeats, axis=0), labels.repeat(repeats)


def _augment_layout(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Randomly return the page unchanged or with its blocks resampled and reordered.

    An augmented page has zone markup on the article, on the boilerplate only, or on no blocks.
    """
    features = features.astype(np.float32)
    mode = ("whole", "article", "rest", "nothing")[
        rng.choice(4, p=[0.15, 0.35, 0.25, 0.25])
    ]
    if mode == "whole" or not labels.any():
        return features, labels

    def sample_subset(indices: np.ndarray, min_size: int = 0) -> np.ndarray:
        return rng.permutation(indices)[: rng.integers(min_size, len(indices) + 1)]

    content_idx = np.flatnonzero(labels)
    main_idx = sample_subset(content_idx, mode != "rest")
    boilerplate_idx = sample_subset(np.flatnonzero(labels == 0))
    if mode != "nothing":
        # Add hard negatives: comments and teasers differ from article text only by their location.
        boilerplate_idx = np.concatenate(
            [boilerplate_idx, sample_subset(content_idx, not len(main_idx))]
        )
    sampled_idx = np.concatenate([main_idx, boilerplate_idx])
    features = features[sampled_idx]
    is_main = np.arange(len(sampled_idx)) < len(main_idx)

    is_unmarked = {
        "article": ~is_main & (rng.random(len(sampled_idx)) < rng.random()),
        "rest": is_main
        | ((features[:, _LINK_DENSITY_INDEX] >= 0.5) & (rng.random() < 0.5)),
        "nothing": np.ones(len(sampled_idx), bool),
    }[mode]
    zones = np.where(
        is_main, Zone.ARTICLE, rng.choice([Zone.FRAME, Zone.ASIDE], len(sampled_idx))
    )
    features[:, :_NUM_MARKUP_FEATURES] = 0
    features[
        np.arange(len(sampled_idx)),
        PATH_BITS + np.where(is_unmarked, Zone.UNMARKED, zones),
    ] = _ZONE_SCALE
    # Set random path bits to simulate uninformative tag paths from other sites.
    features[:, rng.integers(PATH_BITS, size=4)] = _PATH_SCALE

    # Keep the article mostly contiguous, with few boilerplate blocks interleaved.
    order = np.argsort(rng.uniform(-1, 1, len(sampled_idx)) * np.where(is_main, 0.1, 1))
    return features[order], is_main[order].astype(np.uint8)
