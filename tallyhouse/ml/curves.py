"""Per-group binary classification metrics, computed from a ``score`` and a 0/1 ``label`` column.

Rows with an invalid score or label are dropped. Tied scores are aggregated before the first
shuffle and no group is sorted in a single task, so the data may be heavily skewed towards one model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    flatten,
    get,
    isnan,
    lit,
    sort_array,
    try_divide,
)

from tallyhouse.ml.classifiers import DECISION_THRESHOLD
from tallyhouse.operators.joins import join_per_key
from tallyhouse.operators.running_totals import (
    bucket_by_descending_value,
    quantile_cuts,
    with_running_totals,
)
from tallyhouse.operators.sketches import approx_quantiles
from tallyhouse.sources.workspace import checkpoint

_COUNT_COLUMNS = ("positives", "negatives")


def _filter_valid_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(
        col("label").isin(0, 1) & col("score").isNotNull() & ~isnan("score")
    )


def _label_counts() -> list[Column]:
    return [
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    ]


def _exact_curve_points(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return label counts per distinct score, with running totals by descending score and group totals."""
    valid_df = _filter_valid_scores(scores)
    counts = valid_df.groupBy(*group_cols, "score").agg(*_label_counts())
    bucketed_df = bucket_by_descending_value(
        counts, "score", quantile_cuts(valid_df, "score")
    )
    return with_running_totals(bucketed_df, group_cols, [desc("score")], _COUNT_COLUMNS)


def _trapezoidal_auc(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ROC and PR AUC with the trapezoidal rule.

    The previous point is derived by subtracting a point's own counts from its running totals.
    """
    positives = col("positives")
    negatives = col("negatives")
    tp = col("positives_so_far")
    predicted_positives = tp + col("negatives_so_far")
    precision = tp / predicted_positives
    prev_precision = coalesce(
        try_divide(tp - positives, predicted_positives - positives - negatives),
        precision,
    )
    num_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return points.groupBy(*group_cols).agg(
        F.sum(positives).alias("positives"),
        F.sum(negatives).alias("negatives"),
        try_divide(F.sum(negatives * (tp - positives / 2)), num_pairs).alias("auc_roc"),
        try_divide(
            F.sum(positives * (precision + prev_precision) / 2), F.sum(positives)
        ).alias("auc_pr"),
    )


def compute_curve_points(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the ROC and precision-recall curve points, using each distinct score as a ``threshold``."""
    tp = col("positives_so_far")
    fp = col("negatives_so_far")
    return _exact_curve_points(scores, group_cols).select(
        *group_cols,
        col("score").alias("threshold"),
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        try_divide(tp, "positives_total").alias("recall_rate"),
        try_divide(fp, "negatives_total").alias("false_positive_rate"),
        (tp / (tp + fp)).alias("precision_rate"),
    )


def compute_exact_auc(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``positives``, ``negatives`` and the exact ``auc_roc`` and ``auc_pr`` for each group.

    ``auc_roc`` is the fraction of correctly ranked positive-negative pairs, with ties counting as
    half. The precision-recall curve starts at the precision of its first point. An AUC is null if
    a class it requires is absent.
    """
    return _trapezoidal_auc(_exact_curve_points(scores, group_cols), group_cols)


def compute_binned_auc(
    scores: DataFrame, group_cols: Sequence[str], num_points: int = 1000
) -> DataFrame:
    """Approximate ``compute_exact_auc`` from about ``num_points`` curve points, without shuffling the scores.

    Half of the bin edges are quantiles of the positives and half of the negatives, so both classes
    stay finely binned even under severe class imbalance. A score equal to an edge gets its own bin,
    which separates a large group of tied scores from neighbouring scores.
    """
    if num_points < 2:
        raise ValueError("a curve needs at least two points")
    valid_df = _filter_valid_scores(scores)
    edges_per_label = num_points // 2
    probabilities = [(i + 0.5) / edges_per_label for i in range(edges_per_label)]
    quantiles = approx_quantiles(
        valid_df, [*group_cols, "label"], "score", probabilities, size=8 * num_points
    )
    edges = quantiles.groupBy(*group_cols).agg(
        sort_array(flatten(collect_list("quantiles"))).alias("edges")
    )
    binned_df = _with_bin_index(
        join_per_key(valid_df, checkpoint(edges), group_cols), 2 * edges_per_label
    )
    on_edge = get("edges", col("reached") - 1).eqNullSafe(col("score"))
    bins = binned_df.groupBy(
        *group_cols, (2 * col("reached") - on_edge.cast("int")).alias("bin")
    ).agg(*_label_counts())
    window = Window.partitionBy(*group_cols).orderBy(desc("bin"))
    return _trapezoidal_auc(
        bins.withColumns(
            {f"{name}_so_far": F.sum(name).over(window) for name in _COUNT_COLUMNS}
        ),
        group_cols,
    )


def _with_bin_index(df: DataFrame, max_edges: int) -> DataFrame:
    """Add ``reached``, the number of sorted ``edges`` at or below ``score``, using an unrolled binary search."""
    df = df.withColumn("reached", lit(0))
    for bit in reversed(range(max_edges.bit_length())):
        step = 1 << bit
        df = df.withColumn(
            "reached",
            expr(f"reached + if(get(edges, reached + {step - 1}) <= score, {step}, 0)"),
        )
    return df


def compute_confusion_metrics(
    scores: DataFrame, group_cols: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return the confusion matrix, accuracy, precision and recall, predicting 1 for scores above ``threshold``."""
    predicted = col("score") > threshold
    actual = col("label") == 1
    tp = count_if(predicted & actual)
    return (
        _filter_valid_scores(scores)
        .groupBy(*group_cols)
        .agg(
            tp.alias("true_positives"),
            count_if(predicted & ~actual).alias("false_positives"),
            count_if(~predicted & ~actual).alias("true_negatives"),
            count_if(~predicted & actual).alias("false_negatives"),
            try_divide(count_if(predicted == actual), count("*")).alias("accuracy"),
            try_divide(tp, count_if(predicted)).alias("precision_rate"),
            try_divide(tp, count_if(actual)).alias("recall_rate"),
        )
    )
