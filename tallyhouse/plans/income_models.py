"""Train, tune, explain and apply models that predict high income."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.census import income
from tallyhouse.census.records import (
    CATEGORY_COLUMNS,
    NUMERIC_COLUMNS,
    is_usable,
    prepare,
)
from tallyhouse.jobs import income as jobs
from tallyhouse.ml.scaling import partition_sweep
from tallyhouse.ml.tuning import cross_validate_penalties
from tallyhouse.sources.tables import CENSUS, CENSUS_INTAKE, CENSUS_LINES
from tallyhouse.sources.workspace import new_scratch_dir


def income_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression, score the usable records and evaluate on the test set.

    The features and model are fitted only on the 80% 'train' split. Logs the split sizes and the test
    set's ROC AUC and PR AUC.
    """
    return jobs.evaluate_logistic(spark, CENSUS.location(data_dir)).scores


def income_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest, score the usable records and evaluate on the test set.

    Uses the same split, features and metrics as ``income_logistic_job``, so the two are comparable.
    """
    return jobs.evaluate_forest(spark, CENSUS.location(data_dir)).scores


def income_model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both classifiers from raw CSV lines on the same split and select the better one.

    This is the end-to-end census pipeline. It returns one row per model; the one with the higher test
    ROC AUC is selected.
    """
    return jobs.compare_models(spark, CENSUS_LINES.location(data_dir))


def income_model_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both classifiers, release the better one, and score records with the saved models.

    Returns one row per usable record and model, with that model's test AUC metrics. The probabilities come
    from the reloaded models, which verifies that the released model is the one that was evaluated.
    """
    return jobs.release_income_model(
        spark, CENSUS.location(data_dir), new_scratch_dir(spark, "income-release")
    ).scores


def income_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the coefficients of a logistic regression fitted on all usable records.

    The coefficients apply to scaled features, so they are directly comparable. The intercept has its
    own row.
    """
    return income.get_logistic_coefficients(prepare(CENSUS.read(spark, data_dir)))


def income_forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's feature importance for each census column.

    One-hot features are aggregated by source column. The importances sum to 1, unless no tree has a
    split.
    """
    return income.get_forest_feature_importances(prepare(CENSUS.read(spark, data_dir)))


def income_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the logistic model, then score new records with the saved model.

    Returns one row per record. ``num_unknown`` counts unseen or null categorical values. Records with a
    missing numeric value have no score.
    """
    scratch_dir = new_scratch_dir(spark, "income-scores")
    jobs.train_income_model(spark, CENSUS.location(data_dir), f"{scratch_dir}/model")
    return jobs.score_intake(
        spark,
        CENSUS_INTAKE.location(data_dir),
        f"{scratch_dir}/model",
        f"{scratch_dir}/scores.parquet",
    )


def income_penalty_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the logistic model's regularisation penalty with three-fold cross-validation.

    All penalties are evaluated on the same folds. ``is_best`` marks the highest mean ROC AUC, with ties
    going to the larger penalty.
    """
    usable_df = prepare(CENSUS.read(spark, data_dir)).filter(is_usable())
    return cross_validate_penalties(
        usable_df, "record_id", CATEGORY_COLUMNS, NUMERIC_COLUMNS
    )


def income_fit_partition_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the logistic fit with 1, 2, 4, 8 and 16 partitions, and identify the fastest.

    More partitions increase parallelism but add overhead to each iteration. Timings are measured, so
    they vary between runs. The benchmark uses at most one million training records.
    """
    return partition_sweep(
        income.get_training_examples(
            prepare(CENSUS.read(spark, data_dir)), "record_id"
        ),
        "record_id",
    )
