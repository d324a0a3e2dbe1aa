"""Jobs that process raw trips. Each is idempotent and safe to rerun after an interruption."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnull, struct

from tallyhouse.functions.bands import Bands
from tallyhouse.operators.quality import all_positive, null_counts, reject_non_positive
from tallyhouse.sources.csv_files import read_csv, write_single_csv
from tallyhouse.sources.folders import require_disjoint_paths
from tallyhouse.sources.merged_table import UpsertTable
from tallyhouse.sources.parquet import publish_parquet, write_parquet
from tallyhouse.sources.workspace import checkpoint
from tallyhouse.trips import cleaning, reports
from tallyhouse.trips.measures import (
    CURRENCY_DECIMALS,
    build_measure_exprs,
    summarise_by_zone,
)
from tallyhouse.trips.zones import read_zones

log = logging.getLogger(__name__)

# The quick summary uses looser validation and coarser distance categories (in miles).
QUICK_POSITIVE_COLUMNS = ("fare_amount", "trip_distance")
QUICK_CATEGORIES = Bands((5, 15), ("Short", "Medium", "Long"))

_DAILY_KEYS = ("pickup_date", "pickup_borough")


@dataclass(frozen=True)
class TripQuality:
    """Data quality metrics for a batch of trips. ``without_borough`` counts valid trips only."""

    original_rows: int
    valid_rows: int
    without_borough: int
    nulls: dict[str, int]

    @property
    def removed_rows(self) -> int:
        return self.original_rows - self.valid_rows


@dataclass(frozen=True)
class BoroughSummary:
    """The published summary rows and the data quality metrics of the source trips."""

    rows: DataFrame
    quality: TripQuality


def publish_borough_summary(
    spark: SparkSession, trips: str, zones: str, parquet_output: str, csv_output: str
) -> BoroughSummary:
    """Publish revenue by borough and distance category, as Parquet partitioned by borough and as a single CSV file.

    The trips are scanned once. Invalid trips are grouped separately instead of being filtered out,
    so the same aggregation also counts nulls and rejected rows.
    """
    require_disjoint_paths(spark, [trips, zones], [parquet_output, csv_output])
    raw_df = spark.read.parquet(trips)
    flagged_df = cleaning.with_zone(
        cleaning.enrich(raw_df), read_zones(spark, zones)
    ).withColumns(
        {
            "is_valid": all_positive(cleaning.POSITIVE_COLUMNS),
            "lacks_borough": isnull("pickup_borough"),
        }
    )
    aggregated_df = checkpoint(
        cleaning.fill_missing_values(flagged_df)
        .groupBy("is_valid", *reports.SUMMARY_KEYS)
        .agg(
            *build_measure_exprs(reports.SUMMARY_MEASURES, CURRENCY_DECIMALS),
            count_if("lacks_borough").alias("without_borough"),
            struct(*null_counts(raw_df.columns)).alias("nulls"),
        )
    )
    quality = _report_quality(aggregated_df)
    summary_df = aggregated_df.filter("is_valid").drop(
        "is_valid", "without_borough", "nulls"
    )
    write_parquet(summary_df, parquet_output, "pickup_borough", rebalance=True)
    write_single_csv(summary_df, csv_output, reports.borough_summary_order())
    return BoroughSummary(summary_df.orderBy(reports.borough_summary_order()), quality)


def _report_quality(aggregated_df: DataFrame) -> TripQuality:
    columns = aggregated_df.schema["nulls"].dataType.names
    count_exprs = [
        "num_trips",
        "if(is_valid, num_trips, 0)",
        "if(is_valid, without_borough, 0)",
    ]
    count_exprs += [f"nulls.`{name}`" for name in columns]
    total, valid, without_borough, *nulls = aggregated_df.selectExpr(
        *(f"coalesce(sum({expr}), 0)" for expr in count_exprs)
    ).first()
    quality = TripQuality(total, valid, without_borough, dict(zip(columns, nulls)))
    log.info("nulls by column: %s", quality.nulls)
    log.info(
        "%d trips: %d valid, %d removed; %d without a borough",
        total,
        valid,
        quality.removed_rows,
        without_borough,
    )
    return quality


def publish_quick_summary(
    spark: SparkSession, trips: str, zones: str, output: str
) -> DataFrame:
    """Publish revenue by borough and three distance categories as a single CSV file, using looser validation."""
    require_disjoint_paths(spark, [trips, zones], [output])
    enriched_df = cleaning.enrich(
        cleaning.valid_trips(spark.read.parquet(trips), QUICK_POSITIVE_COLUMNS),
        QUICK_CATEGORIES,
    )
    summary_df = reports.borough_summary(
        enriched_df,
        read_zones(spark, zones),
        ["total_revenue", "avg_fare", "avg_tip_pct"],
    )
    sort_order = [desc("total_revenue"), *reports.SUMMARY_KEYS]
    write_single_csv(summary_df, output, sort_order)
    return read_csv(spark, output, summary_df.schema).orderBy(*sort_order)


def export_zone_revenue(
    spark: SparkSession, trips: str, zones: str, output: str
) -> DataFrame:
    """Export revenue per pickup zone as a single CSV file and return the rows read back from it."""
    require_disjoint_paths(spark, [trips, zones], [output])
    valid_df = cleaning.valid_trips(spark.read.parquet(trips))
    group_keys = cleaning.PICKUP_NAME_COLUMNS
    report_df = summarise_by_zone(
        valid_df,
        read_zones(spark, zones),
        group_keys,
        ["total_revenue", "avg_fare"],
        CURRENCY_DECIMALS,
    )
    write_single_csv(report_df, output, group_keys)
    return read_csv(spark, output, report_df.schema)


def store_clean_trips(
    spark: SparkSession, trips: str, zones: str, output: str
) -> DataFrame:
    """Write the cleaned trips with all their columns, partitioned by pickup borough.

    Borough has low cardinality, so each task writes directly to every output partition without a shuffle.
    """
    require_disjoint_paths(spark, [trips, zones], [output])
    clean_df = cleaning.clean_trips(spark.read.parquet(trips), read_zones(spark, zones))
    return publish_parquet(clean_df, output, "pickup_borough")


def quarantine_trips(spark: SparkSession, trips: str, output: str) -> DataFrame:
    """Write the invalid trips, each with the validation checks it failed."""
    require_disjoint_paths(spark, [trips], [output])
    return publish_parquet(
        reject_non_positive(spark.read.parquet(trips), cleaning.POSITIVE_COLUMNS),
        output,
    )


def archive_by_day(spark: SparkSession, trips: str, output: str) -> DataFrame:
    """Archive all raw trips partitioned by pickup date and return each day's trip count and pickup time range."""
    require_disjoint_paths(spark, [trips], [output])
    dated_df = cleaning.with_pickup_date(spark.read.parquet(trips))
    archive_df = publish_parquet(dated_df, output, "pickup_date", rebalance=True)
    return archive_df.groupBy("pickup_date").agg(
        count("*").alias("num_trips"),
        F.min(cleaning.PICKUP_TIME).alias("first_pickup"),
        F.max(cleaning.PICKUP_TIME).alias("last_pickup"),
    )


def _get_daily_summary_table(spark: SparkSession, table: str) -> UpsertTable:
    return UpsertTable(
        spark,
        table,
        "pickup_date date, pickup_borough string, num_trips bigint, total_revenue double, total_fare double",
        keys=_DAILY_KEYS,
        folder_per="pickup_date",
    )


def merge_into_daily_summary(
    spark: SparkSession, trips: str, zones: str, table: str, delivery_id: str
) -> None:
    """Merge a batch of trips into the daily borough summary table.

    The first batch creates the table; later batches rewrite only the affected date partitions. Each
    ``delivery_id`` is applied only once, so retries do not double count.
    """
    require_disjoint_paths(spark, [trips, zones], [table])
    dated_df = cleaning.with_pickup_date(
        cleaning.valid_trips(spark.read.parquet(trips))
    )
    daily_totals_df = summarise_by_zone(
        dated_df, read_zones(spark, zones), _DAILY_KEYS, ["total_revenue", "total_fare"]
    )
    if not _get_daily_summary_table(spark, table).add(delivery_id, daily_totals_df):
        log.info("delivery %s is already in the summary", delivery_id)


def read_daily_summary(spark: SparkSession, table: str) -> DataFrame:
    """Read the daily borough summary. The table stores mergeable sums, so the average is derived on read."""
    summary_df = _get_daily_summary_table(spark, table).read()
    return summary_df.withColumn("avg_fare", col("total_fare") / col("num_trips")).drop(
        "total_fare"
    )
