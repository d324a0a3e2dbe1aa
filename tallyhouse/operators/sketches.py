"""Approximate aggregates. Only fixed-size sketches are shuffled, regardless of group size.

A large table has hundreds of thousands of partitions, each with a sketch for every frequent group.
Sketches are merged in two stages so that no single task has to merge them all.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnan,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    spark_partition_id,
)

SKETCHES_PER_MERGE = 1000
# A quantile sketch of size k has a normalised rank error of at most about 3/k.
QUANTILE_SKETCH_SIZE = 16_384
_QUANTILE_SKETCH_SIZES = range(8, 2**16)
_REGISTER_BITS = 14


def _build_group_sketches(
    rows: DataFrame,
    by: Sequence[str],
    sketch_agg: Column,
    merge_fn: Callable[[str], Column],
) -> DataFrame:
    """Compute ``num_rows`` and ``sketch`` for each group. Empty input produces no rows."""
    return (
        rows.withColumn("_source", floor(spark_partition_id() / SKETCHES_PER_MERGE))
        .groupBy(*by, "_source")
        .agg(count("*").alias("num_rows"), sketch_agg.alias("sketch"))
        .groupBy(*by)
        .agg(F.sum("num_rows").alias("num_rows"), merge_fn("sketch").alias("sketch"))
        .filter(col("num_rows") > 0)
    )


def approx_distinct(rows: DataFrame, by: Sequence[str], value: Column) -> DataFrame:
    """Return each group's exact ``num_rows`` and estimated ``num_distinct`` non-null values (about 0.8% error).

    The HyperLogLog estimate depends only on the set of values, not on their order or duplicates.
    """
    sketches_df = _build_group_sketches(
        rows, by, hll_sketch_agg(value, _REGISTER_BITS), hll_union_agg
    )
    # Union each sketch with itself: an unmerged sketch estimates from its update history, whereas
    # a merged one uses only its registers.
    return sketches_df.select(
        *by,
        "num_rows",
        hll_sketch_estimate(hll_union("sketch", "sketch")).alias("num_distinct"),
    )


def approx_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    probabilities: Sequence[float],
    size: int = QUANTILE_SKETCH_SIZE,
) -> DataFrame:
    """Return each group's exact ``num_rows`` and an array of approximate ``quantiles`` at ``probabilities``.

    Quantiles are not interpolated, and null and NaN are excluded. The KLL sketch is exact up to ``size``
    rows; beyond that it samples randomly, so results may vary between runs within its error bound.
    """
    size = min(max(size, _QUANTILE_SKETCH_SIZES[0]), _QUANTILE_SKETCH_SIZES[-1])
    sketches_df = _build_group_sketches(
        rows.filter(isnotnull(value) & ~isnan(value)),
        by,
        kll_sketch_agg_double(col(value).cast("double"), size),
        lambda sketch: kll_merge_agg_double(sketch, size),
    )
    ranks = expr(
        f"array({', '.join(f'{float(probability)}D' for probability in probabilities)})"
    )
    return sketches_df.select(
        *by,
        "num_rows",
        kll_sketch_get_quantile_double("sketch", ranks).alias("quantiles"),
    )
