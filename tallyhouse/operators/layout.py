"""Repartition DataFrames and measure partition sizes. Repartitioning never drops, adds or modifies rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    inline,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.operators.salting import SALT, find_hot_keys, with_salt


def partition_count(df: DataFrame) -> int:
    """Return the number of partitions. This triggers any shuffles in the plan."""
    return df.rdd.getNumPartitions()


def repartition_by_key(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Hash-partition by ``key``, so all rows with the same key land in one partition.

    A hot key produces an oversized partition. Prefer ``cluster_by_key`` unless each key must stay
    in a single partition.
    """
    return df.repartition(num_partitions, key)


def cluster_by_key(
    df: DataFrame, key: str, num_partitions: int, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Cluster each key into as few adjacent partitions as its share of the rows requires.

    An initial pass counts rows per key. Hot keys are then salted using the ``spread_by`` columns
    and the source partition ID.
    """
    salted_df = with_salt(df, find_hot_keys(df, [key], num_partitions), spread_by)
    first_partition = pmod(F.hash(key), lit(num_partitions))
    return salted_df.repartitionById(
        num_partitions, (first_partition + col(SALT)) % num_partitions
    ).drop(SALT)


def repartition_round_robin(df: DataFrame, num_partitions: int) -> DataFrame:
    """Distribute rows round-robin across ``num_partitions`` partitions, regardless of their values."""
    return df.repartition(num_partitions)


def repartition_by_size(df: DataFrame, target_rows: int) -> tuple[DataFrame, int]:
    """Repartition evenly, targeting ``target_rows`` per partition; return the DataFrame and partition count.

    Larger tables get more partitions rather than larger ones. An initial pass counts the rows.
    """
    if target_rows < 1:
        raise ValueError("a partition must hold at least one row")
    num_partitions = max(-(-df.count() // target_rows), 1)
    return repartition_round_robin(df, num_partitions), num_partitions


def repartition_deterministically(
    df: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Partition and sort by a unique ``key``, independent of file layout, core count and input order.

    Call this after any joins: Spark optimises away a sort that only feeds a join.
    """
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


def compact(df: DataFrame, max_partitions: int) -> DataFrame:
    """Coalesce to at most ``max_partitions`` partitions without a shuffle.

    This also limits the parallelism of every transformation since the last shuffle.
    """
    return df.coalesce(max_partitions)


def count_rows_per_partition(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``num_rows`` for each observed combination of ``group_cols`` and ``partition_id``."""
    partition_ids_df = df.select(
        *group_cols, spark_partition_id().alias("partition_id")
    )
    return partition_ids_df.groupBy(*group_cols, "partition_id").agg(
        count("*").alias("num_rows")
    )


def compute_partition_skew(df: DataFrame) -> DataFrame:
    """Return ``num_rows`` and two skew metrics for each partition, including empty ones.

    ``share`` is the partition's fraction of all rows; ``skew`` is its size divided by the mean size.
    """
    zero_counts_df = df.sparkSession.range(partition_count(df)).select(
        col("id").cast("int").alias("partition_id"), lit(0).alias("num_rows")
    )
    sizes_df = (
        count_rows_per_partition(df)
        .unionByName(zero_counts_df)
        .groupBy("partition_id")
        .agg(F.sum("num_rows").alias("num_rows"))
    )
    # Collect all sizes into one row so the totals are computed in the same pass.
    summary_df = sizes_df.agg(
        sort_array(collect_list(struct("partition_id", "num_rows"))).alias("sizes"),
        F.sum("num_rows").alias("total"),
        avg("num_rows").alias("mean"),
    )
    return summary_df.select(inline("sizes"), "total", "mean").select(
        "partition_id",
        "num_rows",
        try_divide("num_rows", "total").alias("share"),
        try_divide("num_rows", "mean").alias("skew"),
    )


def summarise_partition_sizes(df: DataFrame, num_partitions: int) -> DataFrame:
    """Return one row with the total, min and max row counts across the ``num_partitions`` partitions of ``df``."""
    return count_rows_per_partition(df).agg(
        lit(num_partitions).alias("num_partitions"),
        zeroifnull(F.sum("num_rows")).alias("total_rows"),
        when(count("*") == num_partitions, F.min("num_rows"))
        .otherwise(0)
        .alias("min_rows"),
        zeroifnull(F.max("num_rows")).alias("max_rows"),
    )
