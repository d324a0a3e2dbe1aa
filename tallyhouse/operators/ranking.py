"""Group shares and top-N rankings. As with SQL ``RANK``, ties share a rank and leave a gap after it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    collect_list,
    desc,
    rank,
    row_number,
    sort_array,
)


def share_within_group(value_col: str, group_cols: Sequence[str]) -> Column:
    """Compute each row's fraction of its group's ``value_col`` total. Intended for small, pre-aggregated groups."""
    return col(value_col) / F.sum(value_col).over(Window.partitionBy(*group_cols))


def rank_within_group(value_col: str, group_cols: Sequence[str]) -> Column:
    """Rank each group's rows by ``value_col`` descending. Intended for small, pre-aggregated groups."""
    return rank().over(Window.partitionBy(*group_cols).orderBy(desc(value_col)))


def top_n_with_ties(df: DataFrame, value_col: str, n: int, rank_col: str) -> DataFrame:
    """Return rows whose global rank by descending, non-null ``value_col`` is at most ``n``, adding ``rank_col``.

    These ranks depend only on the ``n`` largest values, so only those are collected and tied rows
    are never shuffled, however many there are. ``df`` is scanned twice.
    """
    top_values = (
        df.select(value_col)
        .orderBy(desc(value_col))
        .limit(n)
        .agg(collect_list(value_col))
        .scalar()
    )
    return (
        df.withColumn("_greatest", top_values)
        .filter(col(value_col) >= array_min("_greatest"))
        .withColumn(
            rank_col,
            array_position(sort_array("_greatest", asc=False), col(value_col)).cast(
                "int"
            ),
        )
        .drop("_greatest")
    )


def top_n_values_per_group(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's values whose rank is at most ``n``, giving up to ``n`` rows per group.

    ``counts_df`` has one row per group and value, with the value's frequency in ``count_col``.
    Spark applies the row number limit within each task, before the shuffle.
    """
    desc_window = Window.partitionBy(*group_cols).orderBy(desc(value_col))
    return (
        counts_df.withColumn("_place", row_number().over(desc_window))
        .filter(col("_place") <= n)
        .select(
            *group_cols,
            value_col,
            (F.sum(count_col).over(desc_window) - col(count_col) + 1).alias(rank_col)
        )
        .filter(col(rank_col) <= n)
    )
