"""Data quality reports and validation results for raw trips."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.trips import quarantine_trips
from tallyhouse.operators.quality import (
    all_positive,
    count_valid,
    null_profile,
    with_removal_stats,
)
from tallyhouse.plans.trip_inputs import (
    ENRICHED_COLUMNS,
    IS_VALID_SQL,
    WITH_ENRICHED_SQL,
    WITH_VALID_SQL,
    load_enriched,
    load_valid,
)
from tallyhouse.sources.tables import TRIPS, ZONES
from tallyhouse.sources.workspace import new_scratch_dir
from tallyhouse.trips import reports
from tallyhouse.trips.cleaning import POSITIVE_COLUMNS


def trip_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total row count and per-column null counts for raw trips.

    Run this on a new batch to see which fields are reliable. The schema comes from the source files.
    NaN, zero and empty strings do not count as null.
    """
    return null_profile(TRIPS.read_as_stored(spark, data_dir))


TRIP_NULL_PROFILE_SQL = (
    r"SELECT count(*) AS total_rows, count(*) - count(COLUMNS('.*')) AS '\0' FROM trips"
)


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a positive fare, distance, total and passenger count.

    This filters out reversals, meter tests and trips missing any of these values. Columns are unchanged
    and duplicate rows are preserved.
    """
    return load_valid(spark, data_dir)


VALID_TRIPS_SQL = f"{WITH_VALID_SQL} SELECT * FROM valid"


def trip_filter_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that pass and fail validation.

    A spike in ``removed_pct`` suggests a bad batch. The result is always one row; ``removed_pct`` is
    null for empty input.
    """
    return with_removal_stats(
        count_valid(TRIPS.read(spark, data_dir), all_positive(POSITIVE_COLUMNS)),
        decimals=1,
    )


TRIP_FILTER_LOSS_REPORT_SQL = f"""
SELECT count(*) AS original_rows, count(*) FILTER ({IS_VALID_SQL}) AS valid_rows,
       original_rows - valid_rows AS removed_rows,
       round(removed_rows / nullif(original_rows, 0) * 100, 1) AS removed_pct
FROM trips
"""


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid trips and record the checks each one failed.

    The quarantined and valid trips together account for every input row.
    """
    return quarantine_trips(
        spark, TRIPS.location(data_dir), new_scratch_dir(spark, "rejected-trips")
    )


REJECTED_TRIPS_SQL = """
SELECT *, concat_ws(',', if(fare_amount > 0, NULL, 'fare_amount'), if(trip_distance > 0, NULL, 'trip_distance'),
                    if(total_amount > 0, NULL, 'total_amount'), if(passenger_count > 0, NULL, 'passenger_count')
          ) AS failed_checks
FROM trips
WHERE failed_checks <> ''
"""


def trips_without_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid trips with no borough by pickup location ID.

    ``in_lookup`` shows what needs fixing by distinguishing IDs missing from the zone lookup from those
    mapped to a null borough. Trips with a null ID are grouped in a separate row.
    """
    return reports.trips_without_zone(
        load_valid(spark, data_dir), ZONES.read(spark, data_dir)
    )


TRIPS_WITHOUT_ZONE_SQL = f"""{WITH_VALID_SQL}
SELECT pulocationid, locationid IS NOT NULL AS in_lookup, count(*) AS num_trips,
       (sum(count(*)) OVER ())::BIGINT AS all_without_zone
FROM valid LEFT JOIN zones ON pulocationid = locationid
WHERE borough IS NULL
GROUP BY pulocationid, locationid
"""


def enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid trips with tip percentage, distance category, pickup hour, and weekend and airport flags.

    Nulls are not filled at this stage: a null tip or pickup time propagates to its derived columns.
    """
    return load_enriched(spark, data_dir).select(*ENRICHED_COLUMNS)


ENRICHED_TRIPS_SQL = (
    f"{WITH_ENRICHED_SQL} SELECT {', '.join(ENRICHED_COLUMNS)} FROM enriched"
)
