"""Holdout validation: fit on the train split and evaluate on the test split."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.ml.classifiers import fit_classifier, predict, run_in_parallel
from tallyhouse.ml.curves import compute_exact_auc
from tallyhouse.ml.encoding import FEATURES
from tallyhouse.operators.caching import held
from tallyhouse.operators.splits import TEST, TRAIN, part, split_sizes
from tallyhouse.sources.parquet import publish_parquet
from tallyhouse.sources.workspace import checkpoint


@dataclass(frozen=True)
class HoldoutResult:
    """A fitted classifier, its scores for both splits, and its AUC metrics on the test split.

    If the train split is empty, there is no model and all scores are null. The AUC metrics require
    both classes in the test split.
    """

    model: Model | None
    scores: DataFrame
    train_rows: int
    test_rows: int
    auc_roc: float | None = None
    auc_pr: float | None = None


def train_and_test(
    rows: DataFrame,
    key: str,
    classifiers: Mapping[str, Estimator],
    output_paths: Mapping[str, str | None] | None = None,
    *,
    lazy_scores: bool = False,
) -> dict[str, HoldoutResult]:
    """Fit each classifier on the train split, score all rows and evaluate on the test split.

    ``rows`` must have ``key``, ``split``, ``label`` and ``features``, and is computed once for all classifiers.
    Each classifier's scores are written once: as Parquet if ``output_paths`` has a path for its name, otherwise
    as a checkpoint. With ``lazy_scores``, only the test rows needed for AUC are checkpointed, and the
    returned scores are recomputed on each read. Nothing stays cached.
    """
    columns = [key, "split", "label"]
    with held(rows.select(*columns, FEATURES)) as examples:
        split_counts = split_sizes(examples)
        sizes = split_counts.get(TRAIN, 0), split_counts.get(TEST, 0)

        def fit_and_evaluate(name: str) -> HoldoutResult:
            model = (
                fit_classifier(classifiers[name], part(examples, TRAIN))
                if TRAIN in split_counts
                else None
            )
            if model is None:
                scores = examples.selectExpr(
                    *columns, "double(NULL) AS probability", "int(NULL) AS prediction"
                )
            else:
                scores = predict(model, examples).select(
                    *columns, "probability", "prediction"
                )
            output_path = (output_paths or {}).get(name)
            if lazy_scores and not output_path:
                test_scores = checkpoint(part(scores, TEST))
            else:
                scores = (
                    publish_parquet(scores, output_path)
                    if output_path
                    else checkpoint(scores)
                )
                test_scores = part(scores, TEST)
            auc_df = compute_exact_auc(
                test_scores.withColumn("score", col("probability")), ["split"]
            )
            return HoldoutResult(
                model,
                scores,
                *sizes,
                *(auc_df.select("auc_roc", "auc_pr").dropna().first() or ()),
            )

        return dict(
            zip(
                classifiers,
                run_in_parallel(rows.sparkSession, fit_and_evaluate, list(classifiers)),
            )
        )
