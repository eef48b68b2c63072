"""Tests for the quality classifier. The low-quality texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from reeltally.llm import quality
from reeltally.llm.queries import quality_scores, read_table
from tests.llm.corpora import count_rows_by, documents, make_edge_case_documents
from tests.support import column, make_dataframe, collect_rows

LABELS_DDL = "doc_id bigint, quality int"
STATISTICS_DDL = "doc_id bigint, statistics array<double>"


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 3.0])
    features = quality.FourierFeatures.draw(np.zeros(3), scales, 20_000, seed=0)(
        points
    )[:, :-1]
    squared_distances = (((points[:, None] - points) / scales) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


def test_isotonic_regression_pools_adjacent_violators():
    positives = np.array([0, 3, 0, 2])
    counts = np.array([2, 3, 1, 2])
    scores, rates = quality.fit_isotonic_regression(np.arange(4.0), positives, counts)
    assert (scores.tolist(), rates.tolist()) == ([0, 1.25, 3], [0, 0.75, 1])


def test_distributed_fit_solves_ridge_regression_and_learns_circular_boundary(spark):
    points = np.zeros((26_000, len(quality.STATISTICS)))
    points[:, :2] = np.random.default_rng(2).normal(size=(len(points), 2))
    in_circle = ((points**2).sum(axis=1) < 1.4).astype(int)
    statistics = make_dataframe(spark, STATISTICS_DDL, enumerate(points.tolist()))
    labels = make_dataframe(spark, LABELS_DDL, enumerate(in_circle[:25_000].tolist()))
    model = quality.train_quality_model(statistics, labels, features=64, bandwidth=0.3)

    features = model.features(points[:25_000])
    gradient = (
        features.T @ (features @ model.weights - in_circle[:25_000])
        + 0.1 * model.weights
    )
    assert gradient == pytest.approx(0, abs=1e-4)
    held_out = quality.score_quality(
        statistics.filter("doc_id >= 25000"), model
    ).orderBy("doc_id")
    assert (
        np.mean((np.array(column(held_out, "score")) - in_circle[25_000:]) ** 2) < 0.02
    )


@pytest.mark.parametrize(
    ("labels", "scores"),
    [
        ([], {0.5}),
        ([(4, None), (None, 1), (999, 0)], {0.5}),
        ([(9, 1)], {1.0}),
        ([(1, 0), (4, 0), (4, 0), (7, 0)], {0.0}),
        ([(9, 0), (9, 1)], {0.5}),
    ],
)
def test_edge_case_rows_and_labels_produce_valid_scores(spark, labels, scores):
    docs = documents(spark, make_edge_case_documents())
    statistics = quality.document_statistics(docs)
    model = quality.train_quality_model(
        statistics, make_dataframe(spark, LABELS_DDL, labels), features=16
    )
    result = quality.score_quality(statistics, model)
    assert count_rows_by(result, "doc_id") == count_rows_by(docs, "doc_id")
    assert set(column(result, "score")) == scores
    assert np.isfinite(column(statistics, "statistics")).all()
    assert (
        collect_rows(
            quality.score_quality(quality.document_statistics(docs.limit(0)), model)
        )
        == []
    )


def test_held_out_balanced_accuracy_exceeds_threshold(spark, sample_dir):
    held_out = quality_scores(spark, sample_dir).filter("held_out")
    labeled = held_out.join(read_table(spark, sample_dir, "labels"), "doc_id")
    recalls = labeled.groupBy("quality").agg(
        expr("avg(int(predicted = quality)) AS recall")
    )
    assert sum(column(recalls, "recall")) / 2 > 0.9
