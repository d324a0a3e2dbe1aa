"""Compute evaluation metrics for each model in the score log."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.ml import curves
from tallyhouse.sources.tables import SCORE_LOG

_MODEL = ("model_name",)

WITH_POINTS_SQL = """
WITH usable AS (
    SELECT * FROM score_log WHERE label IN (0, 1) AND NOT isnan(score)
), points AS (
    SELECT model_name, score,
           (sum(sum(label)) OVER down_to)::BIGINT AS hits, (sum(sum(1 - label)) OVER down_to)::BIGINT AS misses,
           (sum(sum(label)) OVER model)::BIGINT AS positives, (sum(sum(1 - label)) OVER model)::BIGINT AS negatives
    FROM usable
    GROUP BY model_name, score
    WINDOW model AS (PARTITION BY model_name), down_to AS (PARTITION BY model_name ORDER BY score DESC)
)"""


def auc_roc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each model.

    This is the probability that a positive example scores higher than a negative one, with ties counted
    as 0.5. The AUC is null if either class is missing.
    """
    return curves.compute_exact_auc(SCORE_LOG.read(spark, data_dir), _MODEL).drop(
        "auc_pr"
    )


AUC_ROC_EXACT_SQL = f"""{WITH_POINTS_SQL}, ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
              + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mid_rank
    FROM usable
)
SELECT model_name, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives,
       (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc_roc
FROM ranked
GROUP BY model_name
"""


def auc_pr_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the precision-recall curve for each model.

    This differentiates models better than ROC AUC when the positive class is rare.
    """
    return curves.compute_exact_auc(SCORE_LOG.read(spark, data_dir), _MODEL).drop(
        "auc_roc"
    )


AUC_PR_EXACT_SQL = f"""{WITH_POINTS_SQL}, steps AS (
    SELECT *, hits - lag(hits, 1, 0) OVER down_to AS gain, hits / (hits + misses) AS precision_here,
           coalesce(lag(hits / (hits + misses)) OVER down_to, precision_here) AS precision_before
    FROM points
    WINDOW down_to AS (PARTITION BY model_name ORDER BY score DESC)
)
SELECT model_name, positives, negatives,
       sum(gain * (precision_here + precision_before) / 2) / nullif(positives, 0) AS auc_pr
FROM steps
GROUP BY model_name, positives, negatives
"""


def auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC and PR AUC for each model using about 1,000 bins.

    Scores are scanned twice but never shuffled, making this suitable for routine monitoring. Label
    counts are exact.
    """
    return curves.compute_binned_auc(SCORE_LOG.read(spark, data_dir), _MODEL)


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves for threshold selection.

    Each distinct score is a threshold; examples scoring at or above it are predicted positive.
    """
    return curves.compute_curve_points(SCORE_LOG.read(spark, data_dir), _MODEL)


ROC_PR_CURVE_SQL = f"""{WITH_POINTS_SQL}
SELECT model_name, score AS threshold, hits AS true_positives, misses AS false_positives,
       hits / nullif(positives, 0) AS recall_rate, misses / nullif(negatives, 0) AS false_positive_rate,
       hits / (hits + misses) AS precision_rate
FROM points
"""


def confusion_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision and recall at a threshold of 0.5.

    A score of exactly 0.5 is a negative prediction. A metric is null when its denominator is zero.
    """
    return curves.compute_confusion_metrics(SCORE_LOG.read(spark, data_dir), _MODEL)


CONFUSION_BY_MODEL_SQL = f"""{WITH_POINTS_SQL}
SELECT model_name,
       count(*) FILTER (score > 0.5 AND label = 1) AS true_positives,
       count(*) FILTER (score > 0.5 AND label = 0) AS false_positives,
       count(*) FILTER (score <= 0.5 AND label = 0) AS true_negatives,
       count(*) FILTER (score <= 0.5 AND label = 1) AS false_negatives,
       (true_positives + true_negatives) / count(*) AS accuracy,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM usable
GROUP BY model_name
"""
