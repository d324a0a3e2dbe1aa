"""Jobs that train, compare, save, release and apply income models."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.census import income
from tallyhouse.census.income import Evaluation, IncomeModel
from tallyhouse.census.records import prepare
from tallyhouse.jobs.census import prepare_census
from tallyhouse.ml.classifiers import (
    converged_logistic_regression,
    logistic_regression,
    random_forest,
)
from tallyhouse.operators.caching import held
from tallyhouse.operators.splits import DEFAULT_SEED
from tallyhouse.sources.folders import exists, require_disjoint_paths
from tallyhouse.sources.parquet import publish_parquet, write_parquet
from tallyhouse.sources.tables import create_literal_df

log = logging.getLogger(__name__)

LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"

_MODEL_DIRS = {LOGISTIC: "logistic", FOREST: "forest"}
_MANIFEST = "manifest.parquet"
_COMPARISON_SCHEMA = (
    "model string, usable_rows bigint, train_rows bigint, test_rows bigint, auc_roc double, auc_pr double, "
    "is_better boolean"
)


@dataclass(frozen=True)
class Release:
    """Each model's evaluation, the name of the released model, and the scores from the saved models."""

    evaluations: dict[str, Evaluation]
    released: str | None
    scores: DataFrame


def _log_evaluations(evaluations: dict[str, Evaluation]) -> dict[str, Evaluation]:
    for name, result in evaluations.items():
        log.info(
            "%s: %d train, %d test and %d unusable",
            name,
            result.train_rows,
            result.test_rows,
            result.unusable_rows,
        )
        log.info(
            "%s on the test rows: ROC area %s, precision-recall area %s",
            name,
            result.auc_roc,
            result.auc_pr,
        )
    return evaluations


def _evaluate(
    spark: SparkSession,
    census: str,
    name: str,
    classifier: Estimator,
    output: str | None,
    seed: int,
) -> Evaluation:
    require_disjoint_paths(spark, [census], [output])
    df = prepare(spark.read.parquet(census))
    return _log_evaluations(
        income.run_experiment(df, "record_id", {name: classifier}, seed, {name: output})
    )[name]


def evaluate_logistic(
    spark: SparkSession,
    census: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> Evaluation:
    """Train a logistic regression on 80% of the usable records, evaluate it on the rest, and score both sets."""
    return _evaluate(spark, census, LOGISTIC, logistic_regression(), output, seed)


def evaluate_forest(
    spark: SparkSession,
    census: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> Evaluation:
    """Train a random forest on 80% of the usable records, evaluate it on the rest, and score both sets."""
    return _evaluate(spark, census, FOREST, random_forest(seed=seed), output, seed)


def _evaluate_both(df: DataFrame, key: str, seed: int) -> dict[str, Evaluation]:
    classifiers = {LOGISTIC: logistic_regression(), FOREST: random_forest(seed=seed)}
    return _log_evaluations(
        income.run_experiment(df, key, classifiers, seed, lazy_scores=True)
    )


def _select_best_model(evaluations: Mapping[str, Evaluation]) -> str:
    """Select the model with the higher ROC AUC. If tied or unavailable, prefer the cheaper logistic regression."""
    return max((LOGISTIC, FOREST), key=lambda name: evaluations[name].auc_roc or 0.0)


def _build_comparison_table(
    spark: SparkSession, evaluations: Mapping[str, Evaluation]
) -> DataFrame:
    def build_row(name: str, result: Evaluation) -> tuple:
        sizes = result.train_rows, result.test_rows
        return (
            name,
            sum(sizes),
            *sizes,
            result.auc_roc,
            result.auc_pr,
            name == _select_best_model(evaluations),
        )

    return create_literal_df(
        spark, (build_row(*item) for item in evaluations.items()), _COMPARISON_SCHEMA
    )


def compare_models(
    spark: SparkSession, lines: str, seed: int = DEFAULT_SEED, gapless: bool = False
) -> DataFrame:
    """Train both classifiers on the same split of the census CSV lines and report which performs better.

    The split is keyed on line id. For text files, ``gapless`` ids make it reproducible across cluster sizes.
    """
    with held(prepare_census(spark, lines, gapless=gapless).rows) as df:
        evaluations = _evaluate_both(df, "line_id", seed)
    log.info("the better model is the %s", _select_best_model(evaluations))
    return _build_comparison_table(spark, evaluations)


def release_income_model(
    spark: SparkSession, census: str, release: str, seed: int = DEFAULT_SEED
) -> Release:
    """Train both classifiers on the same split, save them with their test AUC metrics, and release the better one.

    ``release`` contains a directory per model and a manifest. The manifest is cleared first and written last, so
    an interrupted run releases nothing rather than a mix of two runs. Nothing is written if the training set is empty.
    """
    require_disjoint_paths(spark, [census], [release])
    df = prepare(spark.read.parquet(census))
    evaluations = _evaluate_both(df, "record_id", seed)
    manifest_df = _build_comparison_table(spark, evaluations).withColumnRenamed(
        "is_better", "is_released"
    )
    keep_columns = ("record_id", "split", "label")
    released_name, scores = None, {
        name: result.scores for name, result in evaluations.items()
    }
    if evaluations[LOGISTIC].train_rows:
        write_parquet(manifest_df.limit(0), f"{release}/{_MANIFEST}")
        usable_df = income.split_usable(df, "record_id", seed)
        for name, model_dir in _MODEL_DIRS.items():
            income.save_model(spark, evaluations[name].model, f"{release}/{model_dir}")
            scores[name] = income.score(
                income.load_model(spark, f"{release}/{model_dir}"),
                usable_df,
                keep_columns,
            )
        write_parquet(manifest_df.coalesce(1), f"{release}/{_MANIFEST}")
        released_name = _select_best_model(evaluations)
        log.info("released the %s", released_name)

    def with_metrics(name: str) -> DataFrame:
        metrics = [
            lit(getattr(evaluations[name], attr)).cast("double").alias(attr)
            for attr in ("auc_roc", "auc_pr")
        ]
        is_released = lit(name == released_name).alias("is_released")
        return scores[name].select(
            lit(name).alias("model"),
            *keep_columns,
            "probability",
            *metrics,
            is_released,
        )

    return Release(
        evaluations,
        released_name,
        reduce(DataFrame.union, map(with_metrics, evaluations)),
    )


def load_released_model(spark: SparkSession, release: str) -> IncomeModel:
    """Load the model released by ``release_income_model``."""
    released_row = (
        spark.read.parquet(f"{release}/{_MANIFEST}").filter("is_released").first()
    )
    if not released_row:
        raise FileNotFoundError(f"no model is released at {release}")
    return income.load_model(spark, f"{release}/{_MODEL_DIRS[released_row.model]}")


def train_income_model(spark: SparkSession, census: str, model: str) -> IncomeModel:
    """Fit a logistic regression on all usable records and save it with its encoding and scaling."""
    require_disjoint_paths(spark, [census], [model])
    fitted = income.fit_on_full_dataset(
        prepare(spark.read.parquet(census)), converged_logistic_regression()
    )
    income.save_model(spark, fitted, model)
    log.info(
        "stored a model of %d features, from %d records",
        fitted.encoding.width,
        fitted.encoding.num_records,
    )
    return fitted


def score_intake(
    spark: SparkSession, intake: str, model: str, output: str
) -> DataFrame:
    """Score new records with a saved or released model, overwriting the output table."""
    require_disjoint_paths(spark, [intake, model], [output])
    load = (
        load_released_model
        if exists(spark, f"{model}/{_MANIFEST}")
        else income.load_model
    )
    return publish_parquet(
        income.score(load(spark, model), spark.read.parquet(intake)), output
    )
