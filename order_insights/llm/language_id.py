"""Language identification with a byte-level bidirectional gated recurrent network.

The model predicts language probabilities for every byte and averages them per document. Texts are
split into consecutive windows and processed in batches, so the cost is linear in the number of
bytes, no shuffle is needed, and each document's result is independent of other rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_insights.llm import ragged
from order_insights.llm.frames import bounded_sample
from order_insights.llm.recurrent import Examples, GatedUnit, Tagger
from order_insights.llm.tasks import map_slices
from order_insights.llm.words import text_bytes

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 8_000
EXCERPT_CHARACTERS = 512
WINDOW_BYTES = 64

_TRAINING_BATCH_SIZE = 96
_INFERENCE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LanguageModel:
    """A trained tagger and the languages corresponding to its class labels."""

    languages: tuple[str, ...]
    tagger: Tagger

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over all its bytes."""
        data, bounds = _encode_texts(texts)
        window_bounds, windows_per_text = ragged.chunk_lists(bounds, WINDOW_BYTES)
        window_sums = [np.zeros((0, len(self.languages)))]
        for batch_start in range(0, len(window_bounds) - 1, _INFERENCE_BATCH_SIZE):
            batch_bounds = window_bounds[
                batch_start : batch_start + _INFERENCE_BATCH_SIZE + 1
            ]
            byte_probs = self.tagger.probabilities(
                data[batch_bounds[0] : batch_bounds[-1]], batch_bounds - batch_bounds[0]
            )
            window_sums.append(
                np.add.reduceat(
                    byte_probs, batch_bounds[:-1] - batch_bounds[0], axis=1
                ).T
            )
        text_sums = ragged.sum_lists(
            np.concatenate(window_sums), ragged.lengths_to_bounds(windows_per_text)
        )
        return np.minimum(text_sums / np.maximum(np.diff(bounds), 1)[:, None], 1)


def train_language_model(
    docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    hidden_size: int = 8,
    steps: int = 120,
    seed: int = 0,
    excerpt_characters: int = EXCERPT_CHARACTERS,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` using backpropagation through time.

    Training uses up to ``excerpt_characters`` characters from each of at most ``sample_documents``
    documents, balanced across languages. Rows with a null language and excerpts with no letters
    are excluded. The defaults suit a handful of languages; increase ``hidden_size`` and ``steps``
    to support more.
    """
    n_start_positions = F.greatest(F.length("text") - excerpt_characters + 1, F.lit(1))
    excerpt = F.substring(
        "text", F.pmod(F.hash("doc_id"), n_start_positions) + 1, excerpt_characters
    )
    labelled_df = docs.filter(F.col("lang").isNotNull()).select(
        "doc_id", "lang", excerpt.alias("text")
    )
    sample = bounded_sample(labelled_df, "doc_id", sample_documents, "lang").toArrow()
    sample = sample.filter(_has_letter(sample["text"])).sort_by("lang")
    languages, counts = np.unique(sample["lang"].to_numpy(), return_counts=True)
    tagger = Tagger(GatedUnit, 256, hidden_size, len(languages), seed)
    if len(languages) > 1:
        data, bounds = _encode_texts(sample["text"].combine_chunks())
        rng = np.random.default_rng(seed)
        tagger.fit(
            lambda: _sample_training_batch(data, bounds, counts, rng), steps, rate=0.08
        )
    return LanguageModel(tuple(languages), tagger)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and probability ``score``.

    Predictions use the full text and no other columns. Texts that are null or contain no letters
    get ``und`` with score 0, as do all texts if the model has no languages. Ties resolve to the
    language that sorts first. Null and duplicate ids are passed through.
    """
    language_codes = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        predictions = np.full(len(batch), len(model.languages))
        scores = np.zeros(len(batch))
        if model.languages:
            has_letter = _has_letter(batch["text"]).to_numpy(zero_copy_only=False)
            probs = model.probabilities(batch["text"])[has_letter]
            predictions[has_letter], scores[has_letter] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        columns = {
            "doc_id": batch["doc_id"],
            "lang_pred": language_codes.take(predictions),
            "score": scores,
        }
        return pa.record_batch(columns)

    texts_df = docs.select(F.col("doc_id").cast("long"), "text")
    return map_slices(
        texts_df, predict_batch, "doc_id long, lang_pred string, score double"
    )


def _sample_training_batch(
    data: np.ndarray, bounds: np.ndarray, counts: np.ndarray, rng: np.random.Generator
) -> Examples:
    """Sample random windows from excerpts sorted by language, given the per-language ``counts``.

    Window lengths vary so that the model also learns to classify texts of only one or two words.
    """
    language_idx = rng.integers(len(counts), size=_TRAINING_BATCH_SIZE)
    excerpt_idx = ragged.lengths_to_bounds(counts)[language_idx] + rng.integers(
        counts[language_idx]
    )
    excerpt_lengths = np.diff(bounds)[excerpt_idx]
    window_lengths = np.minimum(
        excerpt_lengths, rng.integers(WINDOW_BYTES, size=len(excerpt_idx)) + 1
    )
    starts = bounds[excerpt_idx] + rng.integers(excerpt_lengths - window_lengths + 1)
    windows = data[ragged.concat_ranges(starts, window_lengths)]
    return (
        windows,
        ragged.lengths_to_bounds(window_lengths),
        np.repeat(language_idx, window_lengths),
    )


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = text_bytes(texts)
    return np.frombuffer(data.lower(), np.uint8), bounds


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)
