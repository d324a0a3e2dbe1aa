"""Classifiers that predict high income from the other census fields."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyhouse.census.records import (
    CATEGORY_COLUMNS,
    NUMERIC_COLUMNS,
    is_complete,
    is_usable,
)
from tallyhouse.ml.classifiers import (
    converged_logistic_regression,
    fit_classifier,
    repartition_for_classifiers,
    predict,
    random_forest,
)
from tallyhouse.ml.encoding import (
    FEATURES,
    FeatureEncoding,
    fit_encoding,
    load_encoding,
)
from tallyhouse.ml.holdout import HoldoutResult, train_and_test
from tallyhouse.operators.caching import held
from tallyhouse.operators.quality import trim_string_columns
from tallyhouse.operators.splits import DEFAULT_SEED, TRAIN, part, with_split
from tallyhouse.sources import folders
from tallyhouse.sources.tables import create_literal_df

_STORED_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class IncomeModel:
    """A feature encoding and the classifier fitted on it. The vocabulary remains a DataFrame regardless of size."""

    encoding: FeatureEncoding
    classifier: Model


@dataclass(frozen=True)
class Evaluation:
    """A fitted model for use with ``score``, its scores for all usable records, and its test set metrics.

    ``model`` is None if the training set is empty. The AUC metrics are None unless the test set has both labels.
    """

    model: IncomeModel | None
    scores: DataFrame
    train_rows: int
    test_rows: int
    unusable_rows: int
    auc_roc: float | None
    auc_pr: float | None


def fit_census_encoding(trimmed_df: DataFrame) -> FeatureEncoding:
    """Fit the feature encoding on records with no null numeric fields."""
    return fit_encoding(
        trimmed_df.filter(is_complete()), CATEGORY_COLUMNS, NUMERIC_COLUMNS
    )


def split_usable(
    prepared_df: DataFrame, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the usable records with a ``split`` column for an 80/20 train/test split."""
    return with_split(prepared_df.filter(is_usable()), key, seed=seed)


def get_training_examples(
    prepared_df: DataFrame, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the training set used by ``run_experiment``, with its ``features`` column."""
    train_df = part(split_usable(prepared_df, key, seed), TRAIN)
    return fit_census_encoding(train_df).with_features(train_df)


def run_experiment(
    prepared_df: DataFrame,
    key: str,
    classifiers: Mapping[str, Estimator],
    seed: int = DEFAULT_SEED,
    output_paths: Mapping[str, str | None] | None = None,
    *,
    lazy_scores: bool = False,
) -> dict[str, Evaluation]:
    """Train and evaluate each classifier on the same 80/20 train/test split of the usable records.

    The encoding is fitted on the training set only. ``output_paths`` may give a path for each classifier's scores.
    Scores without a path are checkpointed, or recomputed on every read if ``lazy_scores`` is set.
    """
    usable_df = split_usable(prepared_df, key, seed)
    encoding = fit_census_encoding(part(usable_df, TRAIN))
    examples_df = repartition_for_classifiers(
        encoding.with_features(usable_df),
        key,
        encoding.num_records,
        classifiers.values(),
    )
    total_rows = prepared_df.count()

    def build_evaluation(holdout: HoldoutResult) -> Evaluation:
        model = None if holdout.model is None else IncomeModel(encoding, holdout.model)
        sizes = holdout.train_rows, holdout.test_rows
        return Evaluation(
            model,
            holdout.scores,
            *sizes,
            total_rows - sum(sizes),
            holdout.auc_roc,
            holdout.auc_pr,
        )

    holdouts = train_and_test(
        examples_df, key, classifiers, output_paths, lazy_scores=lazy_scores
    )
    return {name: build_evaluation(holdout) for name, holdout in holdouts.items()}


def fit_on_full_dataset(
    prepared_df: DataFrame, classifier: Estimator, key: str = "record_id"
) -> IncomeModel:
    """Fit the encoding and classifier on all usable records."""
    usable_df = prepared_df.filter(is_usable())
    encoding = fit_census_encoding(usable_df)
    if not encoding.num_records:
        raise ValueError("there are no usable records to train on")
    encoded_df = repartition_for_classifiers(
        encoding.with_features(usable_df), key, encoding.num_records, [classifier]
    )
    with held(encoded_df.select("label", FEATURES)) as examples_df:
        return IncomeModel(encoding, fit_classifier(classifier, examples_df))


def get_logistic_coefficients(prepared_df: DataFrame) -> DataFrame:
    """Fit a logistic regression to convergence and return its scaled-feature coefficients and intercept."""
    spark = prepared_df.sparkSession
    model = fit_on_full_dataset(prepared_df, converged_logistic_regression())
    coefficients = model.classifier.coefficients.toArray()
    weights_df = spark.createDataFrame(
        pa.table({"slot": np.arange(len(coefficients)), "coefficient": coefficients})
    )
    intercept_df = create_literal_df(
        spark,
        [("intercept", None, None, model.classifier.intercept)],
        "column_name string, category string, feature_std double, coefficient double",
    )
    return (
        model.encoding.slots.join(weights_df, "slot")
        .select(*intercept_df.columns)
        .union(intercept_df)
    )


def get_forest_feature_importances(prepared_df: DataFrame) -> DataFrame:
    """Fit a random forest and return impurity-based importances per column, summed over its one-hot features."""
    model = fit_on_full_dataset(prepared_df, random_forest())
    columns = (*CATEGORY_COLUMNS, *NUMERIC_COLUMNS)
    end_offsets = np.cumsum([model.encoding.widths[name] for name in columns])
    importances = np.split(model.classifier.featureImportances.toArray(), end_offsets)
    return create_literal_df(
        prepared_df.sparkSession,
        [
            (name, model.encoding.num_records, float(values.sum()))
            for name, values in zip(columns, importances)
        ],
        "column_name string, train_rows bigint, importance double",
    )


def save_model(spark: SparkSession, model: IncomeModel, location: str) -> None:
    """Save the classifier as an MLlib pipeline along with its encoding and scaling, overwriting ``location``."""
    folders.require_safe_overwrite(
        spark, location, expected=("metadata", "stages", "encoding")
    )
    PipelineModel([model.classifier]).write().overwrite().save(location)
    model.encoding.store(f"{location}/encoding")
    folders.mark(spark, f"{location}/{_STORED_MARKER}")


def is_model_saved(spark: SparkSession, location: str) -> bool:
    """Return whether ``save_model`` completed for this location."""
    return folders.exists(spark, f"{location}/{_STORED_MARKER}")


def load_model(spark: SparkSession, location: str) -> IncomeModel:
    """Load a saved model. Raise ``FileNotFoundError`` if it is missing or partially written."""
    if not is_model_saved(spark, location):
        raise FileNotFoundError(f"no complete model is stored at {location}")
    return IncomeModel(
        load_encoding(spark, f"{location}/encoding"),
        PipelineModel.load(location).stages[-1],
    )


def score(
    model: IncomeModel, df: DataFrame, keep: Sequence[str] = ("intake_id",)
) -> DataFrame:
    """Score a batch or streaming DataFrame of untrimmed records and return the ``keep`` columns with the scores.

    ``num_unknown`` counts the categorical values that the model cannot encode. Records with a
    null numeric field get a null ``probability`` and ``prediction``.
    """
    scored_df = predict(
        model.classifier, model.encoding.with_features(trim_string_columns(df))
    )
    score_columns = [
        when(is_complete(), col(name)).alias(name)
        for name in ("probability", "prediction")
    ]
    return scored_df.select(*keep, "num_unknown", *score_columns)
