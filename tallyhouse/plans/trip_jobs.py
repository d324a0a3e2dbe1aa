"""End-to-end runs of the trip jobs that write output files."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import trips as jobs
from tallyhouse.plans.trip_inputs import CLEAN_COLUMNS, IS_VALID_SQL, WITH_CLEAN_SQL
from tallyhouse.plans.trip_reports import BOROUGH_CATEGORY_SUMMARY_SQL
from tallyhouse.sources.csv_files import write_single_csv
from tallyhouse.sources.tables import LATE_TRIPS, TRIPS, ZONES
from tallyhouse.sources.workspace import new_scratch_dir


def _export_zone_csv(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Export the zone lookup as a CSV file with a header, the input format the summary jobs expect."""
    csv_path = f"{output_dir}/zones.csv"
    write_single_csv(ZONES.read(spark, data_dir), csv_path)
    return csv_path


def borough_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, clean and aggregate trips by borough and category, then publish as Parquet and CSV.

    This is the main trip job. The Parquet table feeds downstream jobs and the CSV file is for end users.
    Counts of nulls, removed rows and trips without a borough are logged during the run.
    """
    output_dir = new_scratch_dir(spark, "borough-summary")
    return jobs.publish_borough_summary(
        spark,
        TRIPS.location(data_dir),
        _export_zone_csv(spark, data_dir, output_dir),
        parquet_output=f"{output_dir}/summary.parquet",
        csv_output=f"{output_dir}/summary.csv",
    ).rows


BOROUGH_SUMMARY_JOB_SQL = BOROUGH_CATEGORY_SUMMARY_SQL


def quick_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by borough and three distance categories and write a single CSV file.

    Validation is relaxed: only fare and distance must be positive, so the many trips without a
    passenger count are included.
    """
    output_dir = new_scratch_dir(spark, "quick-summary")
    zones_path = _export_zone_csv(spark, data_dir, output_dir)
    return jobs.publish_quick_summary(
        spark, TRIPS.location(data_dir), zones_path, f"{output_dir}/summary.csv"
    )


QUICK_SUMMARY_JOB_SQL = """
WITH counted AS (
    SELECT *, round(tip_amount / fare_amount * 100, 2) AS tip_pct FROM trips WHERE fare_amount > 0 AND trip_distance > 0
)
SELECT coalesce(borough, 'Unknown') AS pickup_borough,
       CASE WHEN trip_distance < 5 THEN 'Short' WHEN trip_distance < 15 THEN 'Medium' ELSE 'Long' END AS trip_category,
       count(*) AS num_trips, round(sum(total_amount), 2) AS total_revenue, round(avg(fare_amount), 2) AS avg_fare,
       round(avg(CASE WHEN tip_pct IS NULL OR isnan(tip_pct) THEN 0 ELSE tip_pct END), 2) AS avg_tip_pct
FROM counted LEFT JOIN zones ON pulocationid = locationid
GROUP BY ALL
ORDER BY total_revenue DESC, pickup_borough, trip_category
"""


def clean_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean trips partitioned by pickup borough and read them back.

    Downstream jobs can use partition pruning to read only the boroughs they need. The table stores all
    trip columns; only those used by reports are returned.
    """
    output_dir = new_scratch_dir(spark, "clean-trips")
    stored_df = jobs.store_clean_trips(
        spark, TRIPS.location(data_dir), ZONES.location(data_dir), output_dir
    )
    return stored_df.select(*CLEAN_COLUMNS)


CLEAN_TRIPS_TABLE_SQL = f"{WITH_CLEAN_SQL} SELECT {', '.join(CLEAN_COLUMNS)} FROM clean"


def trips_archived_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive raw trips partitioned by pickup date and count the rows in each partition.

    No rows are filtered out, so out-of-range and null dates also get partitions. Counts are read back
    from the archive so that its completeness can be verified.
    """
    return jobs.archive_by_day(
        spark, TRIPS.location(data_dir), new_scratch_dir(spark, "trip-archive")
    )


TRIPS_ARCHIVED_BY_DAY_SQL = """
SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS num_trips,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM trips
GROUP BY ALL
"""


def zone_revenue_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export revenue per pickup zone to a single CSV file and read it back, preserving zone names.

    Zone names contain commas, quotes and leading or trailing spaces, which do not round-trip with
    Spark's default CSV options. Zones with the same borough and name are aggregated into one row.
    """
    output_dir = new_scratch_dir(spark, "zone-revenue")
    return jobs.export_zone_revenue(
        spark, TRIPS.location(data_dir), ZONES.location(data_dir), output_dir
    )


ZONE_REVENUE_CSV_EXPORT_SQL = f"""{WITH_CLEAN_SQL}
SELECT pickup_borough, pickup_zone, count(*) AS num_trips, round(sum(total_amount), 2) AS total_revenue,
       round(avg(fare_amount), 2) AS avg_fare
FROM clean
GROUP BY ALL
"""


def daily_summary_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a daily borough summary, then merge late-arriving trips into the affected dates.

    The result matches a full recompute over both batches, without rereading the first batch.
    """
    zones_path = ZONES.location(data_dir)
    summary_path = new_scratch_dir(spark, "daily-summary")
    jobs.merge_into_daily_summary(
        spark,
        TRIPS.location(data_dir),
        zones_path,
        summary_path,
        delivery_id=TRIPS.name,
    )
    jobs.merge_into_daily_summary(
        spark,
        LATE_TRIPS.location(data_dir),
        zones_path,
        summary_path,
        delivery_id=LATE_TRIPS.name,
    )
    return jobs.read_daily_summary(spark, summary_path)


DAILY_SUMMARY_LATE_MERGE_SQL = f"""
SELECT tpep_pickup_datetime::DATE AS pickup_date, coalesce(borough, 'Unknown') AS pickup_borough,
       count(*) AS num_trips, sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare
FROM (FROM trips UNION ALL FROM late_trips) LEFT JOIN zones ON pulocationid = locationid
WHERE {IS_VALID_SQL}
GROUP BY ALL
"""
