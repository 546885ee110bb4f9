"""Test the quality classifier against the regularized discriminant analysis formula and held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from tastegrid.llm import queries
from tastegrid.llm.quality import (
    STATISTICS,
    QualityClassifier,
    document_statistics,
    with_statistics,
)
from tastegrid.llm.ragged import RaggedArray
from tests.llm.corpus import documents


def test_statistics_match_hand_computed_values():
    text_stats, empty_stats = document_statistics(
        RaggedArray.of_texts(["Go go 4# é!\nGo go 4# é!".encode(), b""])
    )
    assert np.expm1(text_stats[:2]) == pytest.approx([8, 23 / 8])
    char_ratios = np.array([2, 2, 7, 1, 0, 2, 2]) / 23
    word_ratios = [3 / 8, 4 / 8, 2 / 8, 2 / 6, 1 / 2]
    assert np.sin(text_stats[2:]) ** 2 == pytest.approx([*char_ratios, *word_ratios])
    assert not empty_stats.any()


def test_scores_match_regularized_discriminant_analysis(spark, scattered):
    rng = np.random.default_rng(0)
    n_features = len(STATISTICS)
    points_by_class = [
        rng.normal(0.3, 1.4, (40, n_features)),
        rng.normal(0, 1, (90, n_features)),
    ]
    rows = [
        (point.tolist(), label)
        for label, class_points in enumerate(points_by_class)
        for point in class_points
    ]
    train_df = spark.createDataFrame(
        [*rows, (None, 1), (rows[0][0], None)], "statistics array<double>, quality int"
    )
    model = QualityClassifier.fit(train_df, pooling=0.3, shrinkage=0.2)

    points = np.vstack(points_by_class)
    covariances = [
        np.cov(class_points.T, bias=True) for class_points in points_by_class
    ]
    pooled_cov = (40 * covariances[0] + 90 * covariances[1]) / 130
    densities = []
    for class_points, covariance in zip(points_by_class, covariances):
        shrunk_cov = 0.8 * (0.7 * covariance + 0.3 * pooled_cov) + 0.2 * np.diag(
            points.var(axis=0) + 1e-6
        )
        centered = points - class_points.mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(shrunk_cov), centered
        )
        densities.append(
            (len(class_points) + 1)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    assert model.probabilities(points) == pytest.approx(densities[1] / sum(densities))


def test_handles_edge_case_rows(odd_docs, odd_rows):
    train_df = with_statistics(odd_docs).withColumn(
        "quality", (col("n_chars") > 100).cast("int")
    )
    scores = QualityClassifier.fit(train_df).score(odd_docs).collect()
    assert len(scores) == len(odd_rows)
    assert all(
        0 <= row.score <= 1 and (row.score > 0.5) == (len(row.text or "") > 100)
        for row in scores
    )
    assert len({row.score for row in scores if not row.text}) <= 1


@pytest.mark.parametrize(("quality", "score"), [(None, 0.5), (1, 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, quality, score):
    docs = with_statistics(documents(spark, [(1, "one"), (2, "two words")]))
    docs = docs.withColumn("quality", lit(quality).cast("int"))
    assert [
        row.score for row in QualityClassifier.fit(docs).score(docs).collect()
    ] == pytest.approx([score] * 2)


def test_held_out_accuracy(spark, data_dirs):
    predictions_df = queries.quality_scores(spark, data_dirs["larger"]).where(
        "held_out"
    )
    labeled_df = predictions_df.join(
        queries.read_corpus_table(spark, data_dirs["larger"], "labels"), "doc_id"
    )
    assert labeled_df.agg(expr("avg(int(quality = predicted))")).first()[0] >= 0.95
