"""Test the quality classifier's components against exact solutions, and the full model against held-out labels."""

import zlib

import numpy as np
import pytest

from macropanel.llm.quality import (
    STATISTICS,
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    filter_by_quality,
    score_quality,
    compute_statistics_matrix,
)
from macropanel.llm.queries import quality_scores, training_labels
from tests.llm.support import (
    assert_clashing_columns_survive,
    documents,
    edge_case_rows,
    generate_text,
    records,
    stored,
    with_clashing_columns,
)

# Clean texts and deliberately corrupted copies of them.
GOOD_TEXTS = [generate_text(seed, 30 + seed) + "." for seed in range(30)]
JUNK_TEXTS = [text.upper().replace(" ", "!!## ") for text in GOOD_TEXTS]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def fitted(spark):
    rows = [(doc_id, int(doc_id < 30)) for doc_id in range(60)] + [
        (None, 1),
        (0, None),
        (0, 1),
        (999, 0),
    ]
    return fit_quality_model(
        with_clashing_columns(
            documents(spark, GOOD_TEXTS + JUNK_TEXTS), "label", "quality"
        ),
        labels(spark, rows),
    )


@pytest.fixture(scope="module")
def model(spark):
    return fitted(spark)


def test_model_is_unchanged_when_labels_exceed_broadcast_limit(
    spark, model, monkeypatch
):
    monkeypatch.setattr("macropanel.llm.quality._MAX_BROADCAST_LABELS", 0)
    assert np.allclose(fitted(spark).weights, model.weights)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = FourierFeatures.drawn(
        np.zeros(3), np.full(3, 2.0), count=20_000, seed=0
    )(points)
    assert (
        np.abs(
            features @ features.T
            - np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
        ).max()
        < 0.03
    )


def test_aggregated_normal_equations_match_least_squares_weights(model):
    statistics = compute_statistics_matrix(
        [text.encode() for text in GOOD_TEXTS + JUNK_TEXTS]
    )
    design_matrix = np.vstack([model.features(statistics), 0.1**0.5 * np.eye(256)])
    expected = np.linalg.lstsq(
        design_matrix, np.r_[[0.5] * 30, [-0.5] * 30, np.zeros(256)]
    )[0]
    assert statistics.shape[1] == len(STATISTICS) and np.allclose(
        model.weights, expected
    )


def test_isotonic_regression_matches_max_min_formula():
    outcomes = (np.random.default_rng(1).random(40) < np.linspace(0.1, 0.9, 40)).astype(
        float
    )
    expected = [
        max(min(outcomes[a : b + 1].mean() for b in range(n, 40)) for a in range(n + 1))
        for n in range(40)
    ]
    curve = fit_isotonic_curve(
        [(score, outcome, 1) for score, outcome in enumerate(outcomes)]
    )
    assert np.allclose(np.interp(range(40), *curve), expected)


def test_filter_drops_low_quality_documents_and_preserves_columns(spark, model):
    docs = with_clashing_columns(
        documents(spark, [generate_text("new", 45) + ".", JUNK_TEXTS[3] * 2]), "score"
    )
    (row,) = records(filter_by_quality(docs, model))
    assert list(row) == docs.columns and (row["doc_id"], row["score"]) == (0, "mine")


def test_scores_edge_case_rows(spark, model):
    rows = records(
        score_quality(
            with_clashing_columns(documents(spark, edge_case_rows()), "score"), model
        )
    )
    assert len(rows) == len(edge_case_rows())
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    assert len({row["score"] for row in rows if not row["text"]}) == 1
    assert_clashing_columns_survive(rows)


def test_model_without_training_data_accepts_all_documents(spark):
    empty_model = fit_quality_model(documents(spark, []), labels(spark, []))
    assert score_quality(documents(spark, ["a"]), empty_model).select(
        "score", "predicted"
    ).collect() == [(0.5, 1)]
    assert score_quality(documents(spark, []), empty_model).isEmpty()


def test_held_out_accuracy(spark, data_dir):
    rows_by_id = {
        row["doc_id"]: row for row in records(quality_scores(spark, data_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    assert not any(
        rows_by_id[label["doc_id"]]["held_out"]
        for label in records(training_labels(spark, data_dir))
    )
    labeled = [
        (rows_by_id[label["doc_id"]], label["quality"])
        for label in stored(data_dir, "labels")
    ]
    for target in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == target
                    for row, label in labeled
                    if row["held_out"] and label == target
                ]
            )
            >= 0.95
        )
    assert (
        np.mean(
            [(row["score"] - label) ** 2 for row, label in labeled if row["held_out"]]
        )
        < 0.02
    )
