"""Tests for dense matrix generation and model training, using NumPy as the reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.ml import matrix
from tallyhouse.ml.descent import gradient_descent
from tallyhouse.operators.layout import partition_count
from tallyhouse.plans import matrices
from tallyhouse.settings import overridden
from tallyhouse.sources.tables import FEATURE_MATRIX, create_literal_df
from tests.exact_models import ExactLogistic, sigmoid
from tests.helpers import assert_rows, is_cache_empty


def _read_complete_rows(data_dir):
    rows = sorted(
        (row["sample_id"], row["features"])
        for row in pq.read_table(FEATURE_MATRIX.location(data_dir)).to_pylist()
        if len(row["features"] or []) == 50
        and np.isfinite(np.array(row["features"], dtype=float)).all()
    )
    values = np.array([features for _, features in rows])
    return (
        [sample_id for sample_id, _ in rows],
        values,
        (values[:, 0] + values[:, 1] > 0).astype(float),
    )


def test_generated_features_are_independent_standard_normal_draws(spark, large_dir):
    pdf = matrices.generate_labelled_features(spark, large_dir).toPandas()
    values = np.stack(pdf.features).astype(float)
    std_error = 1 / np.sqrt(len(pdf))
    assert pdf.row_id.tolist() == list(
        range(pq.read_table(FEATURE_MATRIX.location(large_dir)).num_rows)
    )
    assert values.shape[1] == 50
    assert np.abs(values.mean(axis=0)).max() < 5 * std_error
    assert np.abs(values.var(axis=0) - 1).max() < 8 * std_error
    assert np.abs(np.corrcoef(values.T) - np.eye(50)).max() < 6 * std_error
    assert np.abs(np.corrcoef(values.T**2) - np.eye(50)).max() < 6 * std_error
    assert (np.abs(values) > 2).mean() == pytest.approx(0.0455, abs=0.002)
    assert len(np.unique(values, axis=0)) == len(pdf)
    assert (pdf.label == (values[:, 0] + values[:, 1] > 0)).all()


def test_generated_row_depends_only_on_seed_and_id(spark, monkeypatch):
    baseline_rows = matrix.generate(spark, 5, width=3, seed=-1).collect()
    monkeypatch.setattr(matrix, "VALUES_PER_PARTITION", 3)
    larger_df = matrix.generate(spark, 50, width=3, seed=-1)
    assert partition_count(larger_df) >= 50
    assert larger_df.collect()[:5] == baseline_rows
    assert matrix.generate(spark, 5, width=3, seed=2).collect() != baseline_rows
    assert {len(row.features) for row in baseline_rows} == {3}


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_gradient_descent_matches_numpy(spark, request, data):
    data_dir = request.getfixturevalue(data)
    _, values, labels = _read_complete_rows(data_dir)
    weights, intercept = np.zeros(50), 0.0
    for _ in range(20):
        errors = sigmoid(values @ weights + intercept) - labels
        weights = 0.99 * weights - errors @ values / len(labels)
        intercept = intercept - errors.mean()
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        actual_df = matrices.feature_matrix_gradient_descent(spark, data_dir)
    assert_rows(actual_df, enumerate([*weights, intercept]), ordered=True)
    assert is_cache_empty(spark)


def test_gradient_descent_returns_zero_weights_for_empty_input(spark, empty_dir):
    assert_rows(
        matrices.feature_matrix_gradient_descent(spark, empty_dir),
        enumerate([0.0] * 51),
    )


def test_gradient_descent_handles_very_large_doubles(spark):
    df = create_literal_df(
        spark, [([1e150], 1), ([-1e150], 0)], "features array<double>, label int"
    )
    assert_rows(
        gradient_descent(df, width=1, steps=2, step_size=0.5, penalty=0),
        [(0, 2.5e149), (1, 0.0)],
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_classifier_matches_reference_fit_and_is_accurate_on_holdout(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    ids, values, labels = _read_complete_rows(data_dir)
    scores = (
        matrices.feature_matrix_classifier(spark, data_dir)
        .orderBy("sample_id")
        .toPandas()
    )
    train = (scores.split == "train").to_numpy()
    assert scores.sample_id.tolist() == ids
    assert (scores.label == labels).all()
    assert (
        np.abs(
            scores.probability
            - ExactLogistic(values[train], labels[train]).probabilities(values)
        ).mean()
        < 0.002
    )
    assert (scores.prediction == labels)[~train].mean() > 0.85
