"""Running totals over groups of any size.

A window over a whole group sorts it in a single task. To avoid that, the sort order is first split
into *range buckets* of roughly equal size. Each bucket is summed in its own window, offset by the
total of the preceding buckets. The ``_stretch`` column holds the bucket ID, which increases with
the sort order.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, first, lit, spark_partition_id

from tallyhouse.operators.sketches import approx_quantiles
from tallyhouse.settings import get_shuffle_partitions
from tallyhouse.sources.workspace import checkpoint

_RANGE_BUCKET = "_stretch"
_IS_CARRY = "_is_carry"
_BUCKETS_PER_PARTITION = 4


def quantile_cuts(df: DataFrame, value_col: str) -> list[float]:
    """Return boundaries that split a numeric column into a few equal-frequency buckets per shuffle partition."""
    num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    quantile_rows = approx_quantiles(
        df,
        [],
        value_col,
        [i / num_buckets for i in range(1, num_buckets)],
        size=8 * num_buckets,
    ).collect()
    return sorted(
        {
            boundary
            for row in quantile_rows
            for boundary in row.quantiles
            if math.isfinite(boundary)
        }
    )


def bucket_by_descending_value(
    df: DataFrame, value_col: str, boundaries: Sequence[float]
) -> DataFrame:
    """Assign range buckets for a descending sort on ``value_col``, which must not contain null or NaN."""
    splits = [-math.inf, *(boundaries or [0.0]), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=value_col, outputCol=_RANGE_BUCKET
    ).transform(df)
    return bucketed_df.withColumn(_RANGE_BUCKET, -col(_RANGE_BUCKET).cast("int"))


def bucket_by_sort_order(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign range buckets for any sort order, at the cost of a shuffle and a checkpoint.

    Range boundaries are resampled each time the plan runs; the checkpoint keeps them stable.
    """
    return checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            _RANGE_BUCKET, spark_partition_id()
        )
    )


def with_running_totals(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive running total ``<col>_so_far`` and a group total ``<col>_total`` for each value column.

    ``bucketed_df`` must come from one of the bucketing functions above, using the same sort order.
    ``order_by`` must not have ties within a group.
    """
    bucket_window = Window.partitionBy(*group_cols).orderBy(_RANGE_BUCKET)
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Prepend a carry row with the preceding buckets' total to each bucket, which avoids a join.
    carry_df = (
        bucketed_df.groupBy(*group_cols, _RANGE_BUCKET)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            *group_cols,
            _RANGE_BUCKET,
            lit(True).alias(_IS_CARRY),
            *(F.sum(name).over(preceding_window).alias(name) for name in value_cols),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in value_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy(_RANGE_BUCKET, *group_cols)
        .orderBy(asc_nulls_last(_IS_CARRY), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {f"{name}_so_far": F.sum(name).over(running_window) for name in value_cols}
    totals |= {
        f"{name}_total": first(f"{name}_total").over(running_window)
        for name in value_cols
    }
    return (
        bucketed_df.unionByName(carry_df, allowMissingColumns=True)
        .withColumns(totals)
        .filter(col(_IS_CARRY).isNull())
        .drop(_RANGE_BUCKET, _IS_CARRY)
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a zero-based int row number per group as ``output_col``. ``order_by`` must not have ties.

    The result is eagerly checkpointed, so it is cheap to reuse.
    """
    counted_df = with_running_totals(
        bucket_by_sort_order(df.withColumn(output_col, lit(1)), group_cols, order_by),
        group_cols,
        order_by,
        [output_col],
    )
    return checkpoint(
        counted_df.select(
            *df.columns, (col(f"{output_col}_so_far") - 1).cast("int").alias(output_col)
        )
    )
