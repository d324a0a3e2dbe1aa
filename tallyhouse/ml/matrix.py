"""Distributed dense feature matrices: one row per sample, with a ``features`` array."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
    when,
    zip_with,
)

from tallyhouse.functions.draws import normal_vector
from tallyhouse.functions.vectors import is_finite_vector
from tallyhouse.operators.splits import DEFAULT_SEED

DEFAULT_WIDTH = 50
# 128 MiB of floats.
VALUES_PER_PARTITION = 2**25


def _sign_label() -> Column:
    features = col("features")
    return (features[0] + features[1] > 0).cast("int")


def generate(
    spark: SparkSession, rows: int, width: int = DEFAULT_WIDTH, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a labelled matrix of standard normal floats. Each row depends only on the seed and its ``row_id``."""
    if width < 2:
        raise ValueError("the label needs at least two features")
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(rows * width / VALUES_PER_PARTITION),
    )
    ids = spark.range(rows, numPartitions=num_partitions).toDF("row_id")
    return ids.withColumn("features", normal_vector("row_id", width, seed)).withColumn(
        "label", _sign_label()
    )


def with_label(matrix: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``label``: 1 if the sum of the first two features is positive, else 0; null for incomplete rows."""
    return matrix.withColumn(
        "label", when(is_finite_vector("features", width), _sign_label())
    )


def filter_complete_rows(matrix: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Return the rows whose ``features`` contain exactly ``width`` values, all finite."""
    return matrix.filter(is_finite_vector("features", width))


def labelled_rows(matrix: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Drop incomplete rows and add ``label``."""
    return filter_complete_rows(matrix, width).withColumn("label", _sign_label())


def centre(matrix: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Drop incomplete rows and add ``centred``: the features minus the mean vector of the remaining rows.

    Each task emits ``width`` partial sums, and the means are applied through a scalar subquery, so
    the matrix itself is never shuffled.
    """
    complete_df = filter_complete_rows(matrix, width)
    means = (
        complete_df.select(posexplode("features"))
        .groupBy("pos")
        .agg(avg("col").alias("mean"))
    )
    mean_vector = means.agg(
        sort_array(collect_list(struct("pos", "mean")))["mean"]
    ).scalar()
    centred = zip_with("features", "_means", lambda value, mean: value - mean)
    return (
        complete_df.withColumn("_means", mean_vector)
        .withColumn("centred", centred)
        .drop("_means")
    )
