"""Data-parallel gradient descent for logistic regression on a dense matrix.

Each step is a reduce followed by a broadcast: every task sums the gradients of its partition,
Spark aggregates the partial sums, and the updated weights are sent in the next step's task closures.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.ml.classifiers import DEFAULT_PENALTY
from tallyhouse.operators.caching import held
from tallyhouse.sources.tables import create_literal_df

Batches = Iterator[pa.RecordBatch]


def gradient_descent(
    df: DataFrame,
    width: int,
    steps: int = 20,
    step_size: float = 1.0,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Run ``steps`` full-batch updates from zero weights and return (slot, weight) rows.

    ``df`` must have a 0/1 ``label`` and ``features`` of exactly ``width`` finite values. Slot ``width``
    is the intercept, which is excluded from the L2 ``penalty``. Every step reads the same cached
    blocks, so the query plan does not grow and a lost block is simply recomputed.
    """
    weights = np.zeros(width + 1)
    weight_decay = np.append(np.full(width, penalty), 0.0)
    with held(_pack_batches(df)) as blocks:
        for _ in range(steps):
            weights = weights - step_size * (
                weight_decay * weights + _mean_gradient(blocks, weights)
            )
    return create_literal_df(
        df.sparkSession, enumerate(weights.tolist()), "slot int, weight double"
    )


def _pack_batches(df: DataFrame) -> DataFrame:
    """Pack each Arrow batch into one row of raw bytes, which NumPy can later read without conversion."""

    def pack(batches: Batches) -> Batches:
        for batch in batches:
            values = batch["features"].flatten().to_numpy()
            labels = batch["label"].to_numpy().astype(np.int8)
            yield pa.record_batch(
                {
                    "values": [values.tobytes()],
                    "value_type": [values.dtype.str],
                    "labels": [labels.tobytes()],
                }
            )

    return df.select("features", "label").mapInArrow(
        pack, "values binary, value_type string, labels binary"
    )


def _mean_gradient(blocks: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Return the gradient of the mean log loss at ``weights``, or zeros if the input is empty."""

    def sum_gradients(batches: Batches) -> Batches:
        total, num_rows = np.zeros_like(weights), 0
        for batch in batches:
            for feature_bytes, dtype, label_bytes in zip(*batch.columns):
                labels = np.frombuffer(label_bytes.as_buffer(), np.int8)
                features = np.frombuffer(
                    feature_bytes.as_buffer(), dtype.as_py()
                ).astype(np.float64)
                features = features.reshape(len(labels), len(weights) - 1)
                # Compute the sigmoid via tanh to avoid overflow.
                residuals = (
                    0.5
                    + 0.5 * np.tanh((features @ weights[:-1] + weights[-1]) / 2)
                    - labels
                )
                total += np.append(residuals @ features, residuals.sum())
                num_rows += len(labels)
        if num_rows:
            yield pa.record_batch(
                {
                    "slot": np.arange(len(total)),
                    "total": total,
                    "rows": np.full(len(total), num_rows),
                }
            )

    partial_sums = blocks.mapInArrow(
        sum_gradients, "slot bigint, total double, rows bigint"
    )
    gradient = np.zeros_like(weights)
    for slot, mean in (
        partial_sums.groupBy("slot").agg(F.sum("total") / F.sum("rows")).collect()
    ):
        gradient[slot] = mean
    return gradient
