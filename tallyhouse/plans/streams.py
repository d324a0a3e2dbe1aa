"""Run streaming queries until all available input files have been processed."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.trip_inputs import CLEAN_COLUMNS, IS_VALID_SQL
from tallyhouse.plans.trip_jobs import CLEAN_TRIPS_TABLE_SQL
from tallyhouse.plans.trip_reports import BOROUGH_CATEGORY_SUMMARY_SQL
from tallyhouse.sources.tables import (
    CENSUS,
    CENSUS_INTAKE,
    LATE_TRIPS,
    TRIPS,
    ZONES,
    Table,
)
from tallyhouse.sources.workspace import new_scratch_dir
from tallyhouse.streaming import trips as trip_streams
from tallyhouse.streaming.income import follow_income_scores


def _build_table_glob(data_dir: str, *tables: Table) -> str:
    """Build a glob for the given tables. A streaming source accepts globs matching files or directories."""
    return f"{data_dir}/{{{','.join(table.name for table in tables)}}}.parquet"


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips as files arrive and append each trip to the clean trip table exactly once.

    After all input is processed, the table matches the output of ``clean_trips_table``.
    """
    output_dir = new_scratch_dir(spark, "clean-trip-stream")
    stream = trip_streams.follow_clean_trips(
        spark, _build_table_glob(data_dir, TRIPS), ZONES.location(data_dir), output_dir
    )
    return stream.wait().select(*CLEAN_COLUMNS)


STREAM_CLEAN_TRIPS_SQL = CLEAN_TRIPS_TABLE_SQL


def stream_borough_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the summary by borough and distance category as trip files arrive.

    After all input is processed, the summary matches the output of ``borough_summary_job``.
    """
    output_dir = new_scratch_dir(spark, "borough-summary-stream")
    stream = trip_streams.follow_borough_summary(
        spark, _build_table_glob(data_dir, TRIPS), ZONES.location(data_dir), output_dir
    )
    return stream.wait()


STREAM_BOROUGH_SUMMARY_SQL = BOROUGH_CATEGORY_SUMMARY_SQL


def stream_hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly trip counts and revenue per zone, updating past hours with late-arriving trips.

    The query processes the initial trips, then resumes with the late trips added to its input. Every
    valid trip with a pickup time is counted, even if it is very late or its timestamp is out of range.
    """
    output_dir = new_scratch_dir(spark, "hourly-demand-stream")
    trip_streams.follow_hourly_zone_demand(
        spark, _build_table_glob(data_dir, TRIPS), output_dir
    ).wait()
    return trip_streams.follow_hourly_zone_demand(
        spark, _build_table_glob(data_dir, TRIPS, LATE_TRIPS), output_dir
    ).wait()


STREAM_HOURLY_ZONE_DEMAND_SQL = f"""
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, pulocationid, count(*) AS num_trips,
       sum(total_amount) AS total_revenue
FROM (FROM trips UNION ALL FROM late_trips)
WHERE {IS_VALID_SQL} AND tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
"""


def stream_filter_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the daily validation failure rate for each meter vendor.

    A faulty meter update shows up here long before it affects the overall failure rate.
    """
    output_dir = new_scratch_dir(spark, "filter-loss-stream")
    return trip_streams.follow_filter_loss(
        spark, _build_table_glob(data_dir, TRIPS), output_dir
    ).wait()


STREAM_FILTER_LOSS_SQL = f"""
SELECT tpep_pickup_datetime::DATE AS pickup_date, vendorid, count(*) AS original_rows,
       count(*) FILTER ({IS_VALID_SQL}) AS valid_rows, original_rows - valid_rows AS removed_rows,
       removed_rows / original_rows * 100 AS removed_pct
FROM trips
GROUP BY pickup_date, vendorid
"""


def stream_income_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score census records with a saved logistic regression model as files arrive.

    The model is trained once before the stream starts, so scores do not depend on arrival time.
    """
    output_dir = new_scratch_dir(spark, "income-score-stream")
    stream = follow_income_scores(
        spark,
        CENSUS.location(data_dir),
        _build_table_glob(data_dir, CENSUS_INTAKE),
        output_dir,
    )
    return stream.wait().select("intake_id", "probability", "prediction")
