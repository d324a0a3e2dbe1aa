"""Repartition tables and report the resulting row distribution."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

from tallyhouse.ml.scaling import DEFAULT_PARTITION_COUNTS
from tallyhouse.operators import layout
from tallyhouse.plans.trip_inputs import load_clean, load_valid
from tallyhouse.sources.tables import CENSUS
from tallyhouse.trips.cleaning import PICKUP_TIME
from tallyhouse.trips.measures import build_measure_exprs

BOROUGH_PARTITIONS = 50
COMPACT_PARTITIONS = 4
RECORDS_PER_PARTITION = 8_000


def trips_grouped_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition clean trips by borough into 50 partitions and report the row distribution.

    Use this when a step needs all rows for a borough in a single partition. The trade-off is skew: most
    partitions are empty and one holds most of the trips.
    """
    partitioned_df = layout.repartition_by_key(
        load_clean(spark, data_dir), "pickup_borough", BOROUGH_PARTITIONS
    )
    return layout.count_rows_per_partition(
        partitioned_df, "pickup_borough"
    ).withColumnRenamed("num_rows", "num_trips")


def trips_clustered_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clean trips by borough into 50 partitions and report the row distribution.

    Each small borough stays in a single partition. Large boroughs are split across several, so no
    partition is many times the mean size.
    """
    clustered_df = layout.cluster_by_key(
        load_clean(spark, data_dir), "pickup_borough", BOROUGH_PARTITIONS, [PICKUP_TIME]
    )
    return layout.count_rows_per_partition(
        clustered_df, "pickup_borough"
    ).withColumnRenamed("num_rows", "num_trips")


def census_rebalanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition census records evenly into 1, 2, 4, 8 and 16 partitions and report size statistics for each.

    Partitions should be balanced because every training iteration waits for the largest one.
    """
    census_df = CENSUS.read(spark, data_dir)
    size_summaries = [
        layout.summarise_partition_sizes(
            layout.repartition_round_robin(census_df, count), count
        )
        for count in DEFAULT_PARTITION_COUNTS
    ]
    return reduce(DataFrame.union, size_summaries)


def census_sized_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split census records into even partitions of up to about 8,000 rows and add each row's partition ID.

    Unlike a fixed partition count, a target size keeps training tasks small as the table grows.
    """
    partitioned_df, num_partitions = layout.repartition_by_size(
        CENSUS.read(spark, data_dir), RECORDS_PER_PARTITION
    )
    return partitioned_df.withColumns(
        {"num_partitions": lit(num_partitions), "partition_id": spark_partition_id()}
    )


def trips_compacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce valid trips into at most four partitions and report partition counts and trip totals.

    Coalescing avoids a shuffle and is useful when a filter leaves many small partitions.
    """
    valid_df = load_valid(spark, data_dir)
    compacted_df = layout.compact(valid_df, COMPACT_PARTITIONS)
    return compacted_df.agg(
        lit(layout.partition_count(valid_df)).alias("partitions_before"),
        lit(layout.partition_count(compacted_df)).alias("partitions_after"),
        *build_measure_exprs(["total_revenue"]),
    )


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean trips per partition to detect skew before an expensive step.

    Empty partitions are included. ``skew`` is the partition size divided by the mean partition size.
    """
    return layout.compute_partition_skew(load_clean(spark, data_dir)).withColumnRenamed(
        "num_rows", "num_trips"
    )
