"""ROC and precision-recall areas against brute force, and their binned estimates."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tallyhouse.ml import curves
from tallyhouse.sources.tables import SCORE_LOG
from tests.exact_models import pr_auc, roc_auc
from tests.helpers import assert_rows, collect_rows


def _create_scores_df(spark, scores, labels):
    return spark.createDataFrame(
        pd.DataFrame({"model_name": "m", "score": scores, "label": np.int32(labels)})
    )


def _assert_estimates_are_close(scores_df):
    exact = {
        row.model_name: row
        for row in curves.compute_exact_auc(scores_df, ["model_name"]).collect()
    }
    binned = {
        row.model_name: row
        for row in curves.compute_binned_auc(scores_df, ["model_name"]).collect()
    }
    assert binned.keys() == exact.keys()
    for model, row in exact.items():
        assert binned[model][:3] == row[:3]
        assert binned[model].auc_roc == pytest.approx(row.auc_roc, abs=0.002)
        assert binned[model].auc_pr == pytest.approx(row.auc_pr, abs=0.005)


def test_exact_auc_matches_brute_force_and_depends_only_on_ranking(spark):
    rng = np.random.default_rng(1)
    scores = rng.random(600).round(2)
    labels = rng.random(600) < scores
    expected = [
        (
            "m",
            labels.sum(),
            (~labels).sum(),
            roc_auc(scores, labels),
            pr_auc(scores, labels),
        )
    ]
    scores_df = _create_scores_df(spark, scores, labels)
    assert_rows(curves.compute_exact_auc(scores_df, ["model_name"]), expected)
    assert_rows(
        curves.compute_exact_auc(
            scores_df.withColumn("score", col("score") * 1e-9 - 40), ["model_name"]
        ),
        expected,
    )


@pytest.mark.parametrize("data", ["large_dir", "awkward_dir", "empty_dir"])
def test_binned_auc_approximates_exact_auc(spark, request, data):
    _assert_estimates_are_close(SCORE_LOG.read(spark, request.getfixturevalue(data)))


def test_binned_auc_handles_rare_high_scoring_positives(spark):
    scores = np.linspace(0, 1, 60_000)
    _assert_estimates_are_close(
        _create_scores_df(spark, scores, (scores > 0.9994) & (scores < 0.9998))
    )


def test_binned_auc_separates_heavily_tied_scores_from_higher_scores(spark):
    scores = np.array([0.9, 0.8] + [0.5] * 30_000)
    _assert_estimates_are_close(
        _create_scores_df(
            spark, scores, (scores > 0.5) | (np.arange(len(scores)) % 4 == 0)
        )
    )


def test_fewer_points_give_a_coarser_estimate(spark):
    rng = np.random.default_rng(2)
    scores = rng.random(3000)
    labels = rng.random(3000) < scores
    scores_df = _create_scores_df(spark, scores, labels)
    coarse_auc, fine_auc = (
        curves.compute_binned_auc(scores_df, ["model_name"], num_points).first().auc_roc
        for num_points in (2, 200)
    )
    assert (
        abs(fine_auc - roc_auc(scores, labels))
        < 0.001
        < abs(coarse_auc - roc_auc(scores, labels))
    )


def test_confusion_metrics_use_custom_threshold(spark):
    scores_df = _create_scores_df(spark, [0.1, 0.2, 0.3, 0.4], [0, 1, 0, 1])
    assert collect_rows(
        curves.compute_confusion_metrics(scores_df, ["model_name"], threshold=0.2)
    ) == [("m", 1, 1, 1, 1, 0.5, 0.5, 0.5)]
