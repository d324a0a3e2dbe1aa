"""Jobs that generate dense feature matrices and train classifiers on them."""

import logging

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.ml.classifiers import logistic_regression
from tallyhouse.ml.holdout import HoldoutResult, train_and_test
from tallyhouse.ml.matrix import DEFAULT_WIDTH, generate, labelled_rows
from tallyhouse.operators.splits import DEFAULT_SEED, with_split
from tallyhouse.sources.folders import require_disjoint_paths
from tallyhouse.sources.parquet import publish_parquet

log = logging.getLogger(__name__)


def generate_matrix(
    spark: SparkSession,
    output: str,
    rows: int,
    width: int = DEFAULT_WIDTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate and write a reproducible labelled matrix of standard normal features."""
    return publish_parquet(generate(spark, rows, width, seed), output)


def classify_matrix(
    spark: SparkSession,
    matrix: str,
    output: str | None = None,
    key: str = "sample_id",
    width: int = DEFAULT_WIDTH,
    seed: int = DEFAULT_SEED,
) -> HoldoutResult:
    """Train a logistic regression on 80% of the complete rows, evaluate it on the rest, and score both sets."""
    require_disjoint_paths(spark, [matrix], [output])
    split_df = with_split(
        labelled_rows(spark.read.parquet(matrix), width), key, seed=seed
    )
    examples_df = split_df.withColumn("features", array_to_vector("features"))
    (holdout,) = train_and_test(
        examples_df, key, {"logistic": logistic_regression()}, {"logistic": output}
    ).values()
    log.info(
        "on the test rows: ROC area %s, precision-recall area %s",
        holdout.auc_roc,
        holdout.auc_pr,
    )
    return holdout
