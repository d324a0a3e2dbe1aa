"""Benchmark model training across partition counts to find the fastest."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.draws import uniform
from tallyhouse.ml.classifiers import fit_classifier, logistic_regression
from tallyhouse.ml.encoding import FEATURES
from tallyhouse.operators.caching import held
from tallyhouse.operators.layout import repartition_round_robin
from tallyhouse.sources.tables import create_literal_df

DEFAULT_PARTITION_COUNTS = (1, 2, 4, 8, 16)
DEFAULT_SWEEP_ROWS = 1_000_000
# Must differ from the train/test split seed, or the sample would be correlated with the split.
_SAMPLE_SEED = 7


def serial_fraction(speedup: float, parallelism: float) -> float | None:
    """Estimate the serial fraction of the work from Amdahl's law (the Karp-Flatt metric).

    Its reciprocal bounds the speedup achievable with any number of workers. A value above 1 means
    that the parallel overhead outweighed the gain.
    """
    if parallelism <= 1:
        return None
    return (parallelism / speedup - 1) / (parallelism - 1)


def _timed_fit(df: DataFrame) -> tuple[float, float]:
    """Return the fit time in seconds, excluding the time to cache ``df``, and the final loss."""
    with held(df):
        df.count()
        start_time = time.perf_counter()
        model = fit_classifier(logistic_regression(), df)
        return time.perf_counter() - start_time, model.summary.objectiveHistory[-1]


def partition_sweep(
    df: DataFrame,
    key: str,
    partition_counts: Sequence[int] = DEFAULT_PARTITION_COUNTS,
    max_rows: int = DEFAULT_SWEEP_ROWS,
) -> DataFrame:
    """Time the same logistic regression fit at each partition count.

    Encoding, repartitioning and a warm-up fit are excluded from the timings. ``speedup`` and
    ``serial_fraction`` are relative to the smallest count, and ``final_loss`` shows that
    partitioning does not change the model.

    Because the smallest count may run as a single task, the fit uses at most ``max_rows`` labelled rows,
    sampled by ``key``; ``train_rows`` reports the sample size.
    """
    counts = sorted(set(partition_counts))
    timings, losses = {}, {}
    sample_df = df.filter(uniform(key, _SAMPLE_SEED) * df.count() < max_rows).select(
        "label", FEATURES
    )
    with held(sample_df.limit(max_rows)) as examples:
        train_rows = examples.count()
        fit_classifier(logistic_regression(max_iterations=2), examples)
        for count in counts:
            timings[count], losses[count] = _timed_fit(
                repartition_round_robin(examples, count)
            )

    def build_result_row(count: int) -> tuple:
        speedup = timings[counts[0]] / timings[count]
        serial = serial_fraction(speedup, count / counts[0])
        return (
            count,
            train_rows,
            losses[count],
            timings[count],
            speedup,
            serial,
            count == min(counts, key=timings.get),
        )

    return create_literal_df(
        df.sparkSession,
        map(build_result_row, counts),
        "num_partitions int, train_rows bigint, final_loss double, fit_seconds double, speedup double, "
        "serial_fraction double, is_fastest boolean",
    )
