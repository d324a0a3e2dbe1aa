"""Generate, label, mean-centre and train models on a dense 50-feature matrix."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.matrix import classify_matrix
from tallyhouse.ml import matrix
from tallyhouse.ml.descent import gradient_descent
from tallyhouse.sources.tables import FEATURE_MATRIX

IS_COMPLETE_ROW_SQL = (
    "len(features) = 50 AND len([value FOR value IN features IF isfinite(value)]) = 50"
)


def generate_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a reproducible labelled matrix of normally distributed features.

    This gives load tests a training set of any size with known ground truth. The stored matrix is read
    only to determine the number of rows to generate.
    """
    return matrix.generate(spark, FEATURE_MATRIX.read(spark, data_dir).count())


def label_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row by the sign of the sum of its first two features.

    Rows that do not consist of exactly 50 finite values are kept with a null label.
    """
    return matrix.with_label(FEATURE_MATRIX.read(spark, data_dir)).select(
        "sample_id", "label"
    )


LABEL_FEATURE_MATRIX_SQL = f"""
SELECT sample_id, CASE WHEN {IS_COMPLETE_ROW_SQL} THEN (features[1]::DOUBLE + features[2] > 0)::INT END AS label
FROM feature_matrix
"""


def feature_matrix_centred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the mean vector from every complete row.

    Incomplete rows are excluded from both the means and the output.
    """
    return matrix.centre(FEATURE_MATRIX.read(spark, data_dir)).select(
        "sample_id", "centred"
    )


FEATURE_MATRIX_CENTRED_SQL = f"""
WITH cells AS (
    SELECT sample_id, generate_subscripts(features, 1) AS place, unnest(features)::DOUBLE AS value
    FROM feature_matrix
    WHERE {IS_COMPLETE_ROW_SQL}
)
SELECT sample_id, list(value - mean ORDER BY place) AS centred
FROM cells JOIN (SELECT place, avg(value) AS mean FROM cells GROUP BY place) USING (place)
GROUP BY sample_id
"""


def feature_matrix_gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression model with 20 iterations of data-parallel, full-batch gradient descent.

    The result contains one weight per feature, followed by the intercept. Unlike with a quasi-Newton
    solver, each iteration can be verified by hand.
    """
    return gradient_descent(
        matrix.labelled_rows(FEATURE_MATRIX.read(spark, data_dir)), matrix.DEFAULT_WIDTH
    )


def feature_matrix_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression model on the matrix, score the rows and evaluate on a held-out set.

    The label is a known function of two features, so a poor test score indicates a training bug rather
    than a data problem.
    """
    return classify_matrix(spark, FEATURE_MATRIX.location(data_dir)).scores
