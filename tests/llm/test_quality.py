"""Tests for the quality model's components and its accuracy on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedwright.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    isotonic_regression,
)
from feedwright.llm.queries import (
    is_held_out,
    quality_scores,
    read_table,
    fit_default_quality_model,
)
from feedwright.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.scale import large_data_paths

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_statistics_for_null_and_short_text():
    null_stats, text_stats = compute_text_statistics(
        pa.array([None, "- Go go é1!\n- Go go é1!\nso...\n"])
    )
    expected = {
        "upper_case": 2 / 30,
        "non_ascii": 2 / 30,
        "symbols": 2 / 30,
        "repeated_words": 5 / 9,
        "commonest_word": 4 / 9,
        "stutters": 2 / 9,
        "repeated_word_pairs": 3 / 9,
        "repeated_lines": 1 / 3,
        "finished_lines": 1,
        "ellipsis_lines": 1 / 3,
        "bullet_lines": 2 / 3,
    }
    assert not null_stats.any()
    assert {
        name: text_stats[STATISTICS.index(name)] for name in expected
    } == pytest.approx(expected)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(scales, 5000, seed=1)(points)[:, 1:]
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 2)
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.04)


def test_isotonic_regression_pools_adjacent_violators_by_weight():
    assert isotonic_regression(
        np.array([0.1, 0.6, 0.8, 0.1, 0.9]), np.array([1, 1, 1, 2, 5])
    ) == pytest.approx([0.1, 0.4, 0.4, 0.4, 0.9])


def test_distributed_fit_matches_closed_form_ridge_solution(spark):
    texts = [
        generate_text(i, 20 + i).upper() if i % 3 == 0 else generate_text(i, 20 + i)
        for i in range(90)
    ]
    labels = [int(i % 3 > 0) for i in range(90)]
    model = fit_quality_model(
        documents(spark, list(enumerate(texts))),
        spark.createDataFrame(list(enumerate(labels)), LABEL_SCHEMA),
        ridge=0.5,
    )
    design_matrix = model.features(compute_text_statistics(pa.array(texts)))
    expected = np.linalg.solve(
        design_matrix.T @ design_matrix + 0.5 * np.eye(design_matrix.shape[1]),
        design_matrix.T @ labels,
    )
    np.testing.assert_allclose(model.weights, expected, atol=1e-8)
    assert model.examples == 90 and (np.diff(model.probabilities) >= 0).all()


def test_held_out_accuracy_and_calibration(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    held_out_df = (
        quality_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    accuracy, brier_score = held_out_df.selectExpr(
        "avg(int(predicted = quality))", "avg(pow(score - quality, 2))"
    ).first()
    assert accuracy > 0.97 and brier_score < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    labels_df = read_table(spark, sample_dir, "labels")
    flipped_df = labels_df.withColumn(
        "quality",
        F.when(is_held_out(4), 1 - F.col("quality")).otherwise(F.col("quality")),
    )
    np.testing.assert_allclose(
        fit_default_quality_model(docs_df, flipped_df).weights,
        fit_default_quality_model(docs_df, labels_df).weights,
        atol=1e-8,
    )


def test_shuffle_and_broadcast_joins_produce_same_model(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    labels_df = read_table(spark, sample_dir, "labels")
    with large_data_paths(spark):
        shuffle_model = fit_default_quality_model(docs_df, labels_df)
    broadcast_model = fit_default_quality_model(docs_df, labels_df)
    assert broadcast_model.examples == shuffle_model.examples > 0
    np.testing.assert_allclose(
        broadcast_model.weights, shuffle_model.weights, atol=1e-8
    )


def test_edge_case_rows(spark, odd_documents):
    labels = [
        (-3, 0),
        (2, 0),
        (5, 1),
        (5, 1),
        (6, None),
        (7, 0),
        (None, 1),
        (99, 1),
        (3, 7),
        (2**40, 1),
    ]
    model = fit_quality_model(
        odd_documents,
        with_conflicting_columns(spark.createDataFrame(labels, LABEL_SCHEMA)),
    )
    scores = odd_documents.select("doc_id", model.score()).collect()
    assert model.examples == 6 and len(scores) == len(EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[-3] == dict(scores)[1] < dict(scores)[6]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(5, 1)], 1.0), ([(5, 0), (7, 0)], 0.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(
    spark, odd_documents, no_documents, labels, score
):
    model = fit_quality_model(
        odd_documents, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert odd_documents.select(model.score()).distinct().collect() == [(score,)]
    assert no_documents.select(model.score()).isEmpty()
