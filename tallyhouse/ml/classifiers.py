"""Binary classifiers over a ``features`` vector and a 0/1 ``label``."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.ml.encoding import FEATURES
from tallyhouse.operators.layout import repartition_deterministically
from tallyhouse.operators.splits import DEFAULT_SEED

DEFAULT_PENALTY = 0.01
DECISION_THRESHOLD = 0.5
# Random forests use this base partition count, plus one partition per FOREST_ROWS_PER_PARTITION training rows.
FOREST_PARTITIONS = 8
FOREST_ROWS_PER_PARTITION = 250_000

# Class metadata saves a random forest a pass over the labels, and forces two classes even if only one
# occurs. Do not set it for logistic regression, which would then treat all-zero labels as all ones.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

Item = TypeVar("Item")
Result = TypeVar("Result")


def logistic_regression(
    penalty: float = DEFAULT_PENALTY, max_iterations: int = 20
) -> LogisticRegression:
    """Create a logistic regression minimising mean log loss plus ``penalty``/2 times the sum of squared coefficients.

    The L2 penalty applies to features scaled to unit sample standard deviation, and excludes the intercept.
    """
    return LogisticRegression(
        regParam=penalty,
        maxIter=max_iterations,
        family="binomial",
        standardization=True,
    )


def converged_logistic_regression(
    penalty: float = DEFAULT_PENALTY,
) -> LogisticRegression:
    """Create a ``logistic_regression`` with an iteration limit high enough to converge."""
    return logistic_regression(penalty, max_iterations=500)


def random_forest(
    num_trees: int = 100, max_depth: int = 5, seed: int = DEFAULT_SEED
) -> RandomForestClassifier:
    """Create a random forest that uses Gini impurity and considers sqrt(n) of the n features at each split."""
    return RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed, featureSubsetStrategy="sqrt"
    )


def repartition_for_classifiers(
    rows: DataFrame, key: str, num_train_rows: int, classifiers: Iterable[Estimator]
) -> DataFrame:
    """Repartition ``rows`` deterministically if any of the classifiers is a random forest.

    MLlib's bootstrap sampling depends on partitioning and row order. Both are derived only from the key and row
    count, so the same rows and seed always produce the same forest. Logistic regression needs no shuffle.
    """
    if not any(
        isinstance(classifier, RandomForestClassifier) for classifier in classifiers
    ):
        return rows
    return repartition_deterministically(
        rows, key, FOREST_PARTITIONS + num_train_rows // FOREST_ROWS_PER_PARTITION
    )


def fit_classifier(classifier: Estimator, rows: DataFrame) -> Model:
    """Fit on the ``features`` and ``label`` of ``rows``. MLlib makes several passes, so persist ``rows`` first."""
    train_df = rows.select(FEATURES, "label")
    if isinstance(classifier, RandomForestClassifier):
        train_df = train_df.withMetadata("label", _BINARY_LABEL_METADATA)
    return classifier.fit(train_df)


def predict(model: Transformer, rows: DataFrame) -> DataFrame:
    """Add the scalar ``probability`` of label 1, and the 0/1 ``prediction``."""
    return (
        model.transform(rows)
        .withColumn("probability", vector_to_array("probability")[1])
        .withColumn("prediction", (col("probability") > DECISION_THRESHOLD).cast("int"))
    )


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Sequence[Item],
    parallelism: int | None = None,
) -> list[Result]:
    """Map ``func`` over ``items`` on ``parallelism`` threads (default: one per item), so concurrent fits use idle cores."""
    with ThreadPoolExecutor(max_workers=parallelism or len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
