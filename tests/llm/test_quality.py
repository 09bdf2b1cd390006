from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from landfall.llm import queries
from landfall.llm.pu_learning import estimate_prior, minimize, non_negative_risk
from landfall.llm.quality import QualityModel
from landfall.sources.tables import read_tables
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents


def generate_positive_unlabelled_data(
    prior: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return positive samples, unlabelled samples and the latter's true labels. The last feature is a bias term."""
    rng = np.random.default_rng(0)
    y_true = rng.random(4000) < prior
    positives = rng.normal(2, 1, (2000, 2))
    unlabelled = rng.normal(np.where(y_true, 2, -2)[:, None], 1, (4000, 2))
    return (
        *(
            np.column_stack([samples, np.ones(len(samples))])
            for samples in (positives, unlabelled)
        ),
        y_true,
    )


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.85])
def test_recovers_prior_and_classes_without_negative_labels(prior):
    positives, unlabelled, y_true = generate_positive_unlabelled_data(prior)
    estimate = estimate_prior(positives.sum(axis=1), unlabelled.sum(axis=1))
    weights = minimize(
        lambda w: non_negative_risk(w, positives, unlabelled, estimate)[1],
        np.zeros(3),
        np.inf,
    )
    assert (
        estimate == pytest.approx(prior, abs=0.03)
        and np.mean((unlabelled @ weights > 0) == y_true) > 0.98
    )


def test_gradient_matches_finite_differences_and_risk_is_non_negative():
    (positives, unlabelled, _), weights = generate_positive_unlabelled_data(
        0.5
    ), np.array([0.3, -0.1, 0.2])
    risk, gradient = non_negative_risk(weights, positives, unlabelled, 0.5)
    perturbed_risks = [
        non_negative_risk(weights + step, positives, unlabelled, 0.5)[0]
        for step in 1e-6 * np.eye(3)
    ]
    numerical_gradient = (np.array(perturbed_risks) - risk) / 1e-6
    assert numerical_gradient == pytest.approx(gradient, abs=1e-4)
    assert (
        0
        <= non_negative_risk(np.array([9.0, 9, 0]), positives, unlabelled, 0.9)[0]
        < 0.01
    )


def test_handles_edge_case_rows(spark, data_root):
    docs, labels = read_tables(spark, str(data_root / "sf0.01"), "documents", "labels")
    model = queries.fit_quality_model(docs, labels.unionByName(labels))
    clean_text = (
        docs.join(labels, "doc_id")
        .filter("quality = 1 AND n_chars > 1000")
        .orderBy("doc_id")
        .first()
        .text
    )
    # The last text is synthetic: a high-quality prefix followed by a large amount of spam.
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, clean_text),
        (5, clean_text),
        (5, clean_text),
        (6, clean_text + " buy$$$" * 300_000),
    ]
    edge_case_docs = make_documents(spark, rows)
    actual = model.score(edge_case_docs).select("doc_id", F.round("score")).collect()
    assert_same_rows(
        actual, [(1, 0), (2, 0), (3, 0), (None, 1), (5, 1), (5, 1), (6, 0)]
    )
    assert model.drop_rejected(edge_case_docs).columns == edge_case_docs.columns
    assert_same_rows(
        model.drop_rejected(edge_case_docs).select("doc_id", "text").collect(),
        rows[3:6],
    )
    assert model.score(edge_case_docs.limit(0)).collect() == []


def test_accepts_all_non_empty_texts_when_fit_without_positives(spark):
    docs = make_documents(spark, [(1, "any text"), (2, None)])
    assert_same_rows(
        QualityModel.fit(docs.limit(0), docs).score(docs).collect(),
        [(1, 1.0), (2, 0.0)],
    )


def test_retains_clean_corpus(spark, data_root):
    docs, labels = read_tables(spark, str(data_root / "sf0.01"), "documents", "labels")
    clean_docs = docs.join(labels.filter("quality = 1"), "doc_id", "left_semi")
    model = QualityModel.fit(
        clean_docs.filter("doc_id < 300"), clean_docs, max_examples=300
    )
    assert model.drop_rejected(clean_docs).count() >= 0.99 * clean_docs.count()


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    scores = queries.quality_scores(spark, data_dir)
    test_rows = scores.filter("held_out").join(labels, "doc_id").collect()
    assert all(
        np.mean([row.predicted == label for row in test_rows if row.quality == label])
        > 0.95
        for label in (0, 1)
    )

    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    flipped = when(held_out, 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        queries.quality_scores(spark, str(tmp_path)).collect(), scores.collect()
    )
