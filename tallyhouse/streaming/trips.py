"""Incrementally update trip tables and reports as trip files arrive.

No stream uses a watermark, because late trips must never be dropped. To keep state bounded, reports
whose key space grows over time bypass Spark's state store and merge each micro-batch into the
affected date partitions. Every trip is counted exactly once, even after a restart.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.clock import hour_start
from tallyhouse.operators.joins import fits_broadcast
from tallyhouse.operators.quality import all_positive, count_valid, with_removal_stats
from tallyhouse.settings import overridden
from tallyhouse.sources import folders
from tallyhouse.sources.merged_table import UpsertTable, get_data_location
from tallyhouse.sources.parquet import read_parquet, write_parquet
from tallyhouse.sources.tables import TRIPS, create_literal_df
from tallyhouse.streaming.files import (
    Stream,
    append_to_table,
    read_parquet_stream,
    start,
)
from tallyhouse.trips import cleaning, reports
from tallyhouse.trips.measures import CURRENCY_DECIMALS, summarise
from tallyhouse.trips.zones import read_zones

# Spark commits one state store per shuffle partition in every batch; a few dozen groups need only a few partitions.
_SUMMARY_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}


def _build_batch_merge_writer(
    trips_df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    table: UpsertTable,
) -> DataStreamWriter:
    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(f"batch-{batch_id}", aggregate_fn(batch_df))

    return trips_df.writeStream.foreachBatch(merge_batch)


def follow_clean_trips(
    spark: SparkSession,
    trips: str,
    zones: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> Stream:
    """Clean incoming trips and append them to a table partitioned by pickup borough."""
    folders.require_disjoint_paths(spark, [trips, zones], [output])
    trips_df = read_parquet_stream(spark, trips, TRIPS.schema, files_per_batch)
    return append_to_table(
        cleaning.clean_trips(trips_df, read_zones(spark, zones)),
        output,
        every,
        "pickup_borough",
    )


def follow_borough_summary(
    spark: SparkSession,
    trips: str,
    zones: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> Stream:
    """Maintain the trip summary by borough and distance category.

    The zone lookup bounds the number of groups, so the aggregates are kept in Spark's state store
    and each micro-batch overwrites the entire summary table.
    """
    folders.require_disjoint_paths(spark, [trips, zones], [output])
    trips_df = read_parquet_stream(spark, trips, TRIPS.schema, files_per_batch)
    zones_df = read_zones(spark, zones)
    summary_df = summarise(
        cleaning.clean_trips(trips_df, zones_df),
        reports.SUMMARY_KEYS,
        reports.SUMMARY_MEASURES,
        CURRENCY_DECIMALS,
    )
    table_path = get_data_location(output)
    if not folders.exists(spark, table_path):
        write_parquet(create_literal_df(spark, [], summary_df.schema), table_path)
    writer = summary_df.writeStream.outputMode("complete").foreachBatch(
        lambda df, _: write_parquet(df, table_path)
    )
    # If the lookup is too large to broadcast, the join shuffles the trips and needs the full partition count.
    with overridden(spark, _SUMMARY_STATE_CONF if fits_broadcast(zones_df) else {}):
        query = start(writer, output, every)
    return Stream(
        query,
        lambda: read_parquet(spark, table_path, summary_df.schema).orderBy(
            reports.borough_summary_order()
        ),
    )


def follow_hourly_zone_demand(
    spark: SparkSession,
    trips: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> Stream:
    """Maintain hourly trip counts and revenue per pickup zone. Late-arriving trips update past hours."""
    folders.require_disjoint_paths(spark, [trips], [output])
    table = UpsertTable(
        spark,
        output,
        "pickup_date date, hour_start timestamp_ntz, pulocationid bigint, num_trips bigint, total_revenue double",
        keys=["pickup_date", "hour_start", "pulocationid"],
        folder_per="pickup_date",
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        valid_df = cleaning.valid_trips(batch_df).filter(
            col(cleaning.PICKUP_TIME).isNotNull()
        )
        group_cols = [
            "pickup_date",
            hour(cleaning.PICKUP_TIME).alias("pickup_hour"),
            "pulocationid",
        ]
        hourly_df = summarise(
            cleaning.with_pickup_date(valid_df), group_cols, ["total_revenue"]
        )
        return hourly_df.withColumn(
            "hour_start", hour_start("pickup_date", "pickup_hour")
        )

    writer = _build_batch_merge_writer(
        read_parquet_stream(spark, trips, TRIPS.schema, files_per_batch),
        aggregate_batch,
        table,
    )
    return Stream(
        start(writer, output, every), lambda: table.read().drop("pickup_date")
    )


def follow_filter_loss(
    spark: SparkSession,
    trips: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> Stream:
    """Track the number of trips that fail validation per vendor and pickup date."""
    folders.require_disjoint_paths(spark, [trips], [output])
    table = UpsertTable(
        spark,
        output,
        "pickup_date date, vendorid bigint, original_rows bigint, valid_rows bigint",
        keys=["pickup_date", "vendorid"],
        folder_per="pickup_date",
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        trips_df = cleaning.with_pickup_date(batch_df)
        return count_valid(
            trips_df,
            all_positive(cleaning.POSITIVE_COLUMNS),
            ["pickup_date", "vendorid"],
        )

    writer = _build_batch_merge_writer(
        read_parquet_stream(spark, trips, TRIPS.schema, files_per_batch),
        aggregate_batch,
        table,
    )
    return Stream(
        start(writer, output, every), lambda: with_removal_stats(table.read())
    )
