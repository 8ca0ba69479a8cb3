"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over a few document-level text statistics. Executors aggregate
the moments over all labelled rows, so no sampling is needed and only two small matrices are
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_insights.llm import ragged
from order_insights.llm.tasks import Batches, map_partitions, map_slices
from order_insights.llm.words import (
    alphabet,
    distinct,
    hash_shingles,
    hash_words,
    text_bytes,
)
from order_insights.operators.joins import join_lookup

MIN_SCORE = 0.3

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASS_PATTERNS = {
    "capitals": rb"[A-Z]",
    "spaces": rb"\s",
    "stops": rb"[.,;:]",
    "exclamations": rb"[!?]",
    "symbols": rb"[#$%&*+<=>\\^`{|}~\[\]]",
}
STATISTICS = (
    *_BYTE_CLASS_PATTERNS,
    "doubled_words",
    "commonest_word",
    "repeated_words",
    "repeated_phrases",
    "log_words",
)

# Smooth the ratios for short texts by adding this many words to each denominator.
_PLAIN_WORDS, _BYTES_PER_WORD = 4, 6
_BYTE_CLASS_MATRIX = np.array(
    [list(alphabet(pattern)) for pattern in _BYTE_CLASS_PATTERNS.values()], float
).T


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian, with its covariance stored as the inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        """Build a Gaussian, factorising the covariance once for reuse during scoring."""
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(np.diag(cholesky)).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log of the class prior times the density, up to an additive constant."""
        mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(axis=1)
        return self.log_weight - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A bad/good document classifier. Falls back to ``good_share`` if a class has no examples."""

    good_share: float
    classes: tuple[Gaussian, ...] = ()

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> QualityModel:
        """Build a model from the per-class sums of outer products of ``[1, *statistics]``."""
        counts = moments[:, 0, 0]
        good_prior = (counts[1] + 1) / (counts.sum() + 2)
        if not counts.all():
            return cls(good_prior)
        means, covariances = zip(*map(_mean_and_covariance, moments))
        pooled_cov = np.average(covariances, axis=0, weights=counts)
        variances = np.diag(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]))
        jitter = 1e-6 * np.eye(len(pooled_cov))
        classes = []
        for prior, mean, class_cov in zip(
            (1 - good_prior, good_prior), means, covariances
        ):
            blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
            shrunk_cov = (1 - shrinkage) * blended_cov + shrinkage * variances
            classes.append(Gaussian.of(prior, mean, shrunk_cov + jitter))
        return cls(good_prior, tuple(classes))

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each row of ``features``."""
        if not self.classes:
            return np.full(len(features), self.good_share)
        log_bad, log_good = (
            gaussian.log_density(features) for gaussian in self.classes
        )
        return np.exp(-np.logaddexp(0, log_bad - log_good))


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and full-text ``statistics``, in ``STATISTICS`` order.

    Ratios are arcsine square root transformed to stabilise their variance. Null text is treated as
    empty, and all statistics of an empty text are zero.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_slices(
        texts, _compute_batch_statistics, "doc_id long, statistics array<double>"
    )


def train_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit a model to the ``compute_text_statistics`` rows with a ``quality`` label of 0 or 1.

    Each class covariance is regularised towards the pooled covariance by ``pooling``, then towards
    the overall variances by ``shrinkage``. Other labels, null ids and labels without a matching
    document are ignored; duplicate labels for an id resolve to the lowest. If either class is
    missing, every document scores the smoothed fraction of good labels, or 0.5 with no labels.
    """
    valid_labels = labels.select("doc_id", "quality").filter(
        F.col("quality").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("long").alias("quality")
    )
    labelled = join_lookup(
        statistics.select("doc_id", "statistics"), valid_labels, "doc_id", "inner"
    )
    partial_sums = map_partitions(labelled, _sum_moments, "cell long, total double")
    moments = _zero_moments()
    for flat_index, total in partial_sums.groupBy("cell").sum("total").collect():
        moments.flat[flat_index] = total
    return QualityModel.from_moments(moments, pooling, shrinkage)


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` for each row of ``compute_text_statistics``.

    Scores range from 0 (bad) to 1 (good), and identical texts get identical scores. Null and
    duplicate ids are passed through.
    """

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            scores = model.score(ragged.to_matrix(batch["statistics"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    features = statistics.select("doc_id", "statistics")
    return map_partitions(features, score_batches, "doc_id long, score double")


def _compute_batch_statistics(docs: pa.RecordBatch) -> pa.RecordBatch:
    data, bounds = text_bytes(docs["text"])
    byte_values = np.frombuffer(data, np.uint8)
    words = hash_words(docs["text"])
    trigrams = hash_shingles(words, 3)
    byte_counts = np.zeros((len(docs), 256))
    repeat_counts = np.zeros((len(docs), 4))
    for row in range(len(docs)):
        byte_counts[row] = np.bincount(
            byte_values[bounds[row] : bounds[row + 1]], minlength=256
        )
        doc_words = words.of(row)
        doc_trigrams = trigrams.of(row)
        runs = ragged.run_bounds(np.sort(doc_words))
        repeat_counts[row] = (
            np.count_nonzero(doc_words[1:] == doc_words[:-1]),
            (runs[1:] - runs[:-1]).max(initial=1) - 1,
            len(doc_words) - (len(runs) - 1),
            len(doc_trigrams) - len(distinct(doc_trigrams)),
        )
    n_bytes = np.diff(bounds)[:, None]
    n_words = np.diff(words.bounds)[:, None]
    byte_ratios = (
        byte_counts @ _BYTE_CLASS_MATRIX / (n_bytes + _PLAIN_WORDS * _BYTES_PER_WORD)
    )
    ratios = np.hstack([byte_ratios, repeat_counts / (n_words + _PLAIN_WORDS)])
    statistics = np.hstack([np.arcsin(np.sqrt(ratios)), np.log1p(n_words)])
    return pa.record_batch(
        {"doc_id": docs["doc_id"], "statistics": ragged.from_matrix(statistics)}
    )


def _zero_moments() -> np.ndarray:
    return np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))


def _sum_moments(batches: Batches) -> Iterator[pa.RecordBatch]:
    moments = _zero_moments()
    for batch in filter(len, batches):
        features = np.insert(ragged.to_matrix(batch["statistics"]), 0, 1, axis=1)
        for label in (0, 1):
            class_features = features[batch["quality"].to_numpy() == label]
            moments[label] += class_features.T @ class_features
    yield pa.record_batch({"cell": np.arange(moments.size), "total": moments.ravel()})


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
