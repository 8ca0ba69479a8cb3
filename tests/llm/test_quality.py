"""Tests for the quality classifier: held-out accuracy and agreement with the reference formula."""

import numpy as np
import pyarrow as pa
import pytest

from order_insights.llm import plans
from order_insights.llm.quality import (
    score_quality,
    compute_text_statistics,
    train_quality_model,
)
from tests.llm.support import documents, generate_text, read_arrow_table, write_corpus
from tests.support import assert_same_rows, make_df

LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_arrow_table(sample, "labels").to_pylist()
    }
    rows = plans.document_quality(spark, sample).collect()
    held_out = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in labels
    }
    assert (
        np.mean([labels[doc_id] == predicted for doc_id, predicted in held_out.items()])
        >= 0.98
    )

    flipped_labels = [
        {"doc_id": doc_id, "quality": label ^ (doc_id in held_out)}
        for doc_id, label in labels.items()
    ]
    tables = {
        "documents": read_arrow_table(sample, "documents"),
        "labels": pa.Table.from_pylist(flipped_labels),
    }
    rescored_df = plans.document_quality(spark, write_corpus(tmp_path, **tables))
    assert_same_rows(rescored_df.collect(), rows)


def test_scores_match_regularized_gaussian_posterior(spark):
    texts = [generate_text(seed, 20 + seed) for seed in range(30)]
    texts += [
        f"{generate_text(seed, seed)} {'$ ' * (seed % 3)}" for seed in range(30, 50)
    ]
    is_positive = np.arange(50) < 30
    edge_cases = [
        (50, None),
        (51, ""),
        (None, generate_text(0, 100_000)),
        (52, "same"),
        (52, "same"),
    ]
    stats_df = compute_text_statistics(
        documents(spark, [*enumerate(texts), *edge_cases])
    )
    labels = [
        *enumerate(map(int, is_positive)),
        (49, 1),
        (50, None),
        (51, 7),
        (None, 0),
        (99, 0),
    ]
    model = train_quality_model(
        stats_df, make_df(spark, LABELS_SCHEMA, labels), 0.2, 0.3
    )

    features = np.array([row.statistics for row in stats_df.collect()])
    class_samples = [features[:50][~is_positive], features[:50][is_positive]]
    pooled_cov = sum(
        len(samples) / 50 * np.cov(samples.T, ddof=0) for samples in class_samples
    )
    log_joint = []
    for samples in class_samples:
        blended_cov = 0.8 * np.cov(samples.T, ddof=0) + 0.2 * pooled_cov
        covariance = 0.7 * blended_cov + np.diag(0.3 * features[:50].var(axis=0) + 1e-6)
        centered = features - samples.mean(axis=0)
        mahalanobis_sq = (centered * np.linalg.solve(covariance, centered.T).T).sum(
            axis=1
        )
        log_joint.append(
            np.log(len(samples) + 1)
            - (mahalanobis_sq + np.linalg.slogdet(covariance)[1]) / 2
        )
    scores = [row.score for row in score_quality(stats_df, model).collect()]
    assert scores == pytest.approx(
        np.exp(log_joint[1] - np.logaddexp(*log_joint)), abs=1e-6
    )
    assert not features[50:52].any()


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    stats_df = compute_text_statistics(documents(spark, [(1, "some words"), (2, None)]))
    model = train_quality_model(stats_df, make_df(spark, LABELS_SCHEMA, labels))
    assert [row.score for row in score_quality(stats_df, model).collect()] == [
        score
    ] * 2
