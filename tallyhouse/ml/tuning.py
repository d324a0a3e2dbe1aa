"""Tune the regularisation penalty of a logistic regression with k-fold cross-validation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from tallyhouse.ml.classifiers import (
    converged_logistic_regression,
    fit_classifier,
    predict,
    run_in_parallel,
)
from tallyhouse.ml.curves import compute_exact_auc
from tallyhouse.ml.encoding import FEATURES, fit_encoding
from tallyhouse.operators.caching import held
from tallyhouse.operators.splits import DEFAULT_SEED, with_fold
from tallyhouse.sources.tables import create_literal_df
from tallyhouse.sources.workspace import checkpoint

DEFAULT_PENALTIES = (0.001, 0.01, 0.1, 1.0)


def cross_validate_penalties(
    df: DataFrame,
    key: str,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    penalties: Sequence[float] = DEFAULT_PENALTIES,
    num_folds: int = 3,
    seed: int = DEFAULT_SEED,
    parallel_fits: int = 2,
) -> DataFrame:
    """Return each penalty's mean held-out ROC AUC. ``is_best`` marks the highest; ties go to the larger penalty.

    To avoid leakage, the held-out fold is excluded when fitting both the encoding and the model. Unlike
    ``CrossValidator`` over a pipeline, this fits and applies each fold's encoding once for all penalties.

    One fold's vectors are cached at a time. Each of the ``parallel_fits`` holds a copy of its training data.
    """
    folds_df = with_fold(df, key, num_folds, seed)
    penalties = sorted({float(penalty) for penalty in penalties})
    scores = [
        _score_held_out_fold(
            folds_df, fold, categorical_cols, numeric_cols, penalties, parallel_fits
        )
        for fold in range(num_folds)
    ]
    results = (
        compute_exact_auc(reduce(DataFrame.union, scores), ["penalty", "fold"])
        .groupBy("penalty")
        .agg(
            F.sum(col("positives") + col("negatives")).alias("rows"),
            avg("auc_roc").alias("area"),
        )
        .collect()
    )
    best = max(results, key=lambda row: (row.area or 0.0, row.penalty))
    return create_literal_df(
        df.sparkSession,
        [(*row, row is best) for row in sorted(results)],
        "penalty double, usable_rows bigint, mean_auc_roc double, is_best boolean",
    )


def _score_held_out_fold(
    folds_df: DataFrame,
    fold: int,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    penalties: Sequence[float],
    parallel_fits: int,
) -> DataFrame:
    is_held_out = col("fold") == fold
    encoding = fit_encoding(
        folds_df.filter(~is_held_out), categorical_cols, numeric_cols
    )
    if not encoding.num_records:
        raise ValueError("there are no usable records to train on")
    with held(
        encoding.with_features(folds_df).select("fold", "label", FEATURES)
    ) as examples:
        # Populate the cache first so that concurrent fits do not each try to compute it.
        examples.count()

        def fit_and_score(penalty: float) -> DataFrame:
            model = fit_classifier(
                converged_logistic_regression(penalty), examples.filter(~is_held_out)
            )
            return predict(model, examples.filter(is_held_out)).select(
                lit(penalty).alias("penalty"),
                "fold",
                "label",
                col("probability").alias("score"),
            )

        scores = run_in_parallel(
            folds_df.sparkSession, fit_and_score, penalties, parallel_fits
        )
        return checkpoint(reduce(DataFrame.union, scores))
