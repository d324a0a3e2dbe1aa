"""Valid, enriched and clean trip inputs for queries, as DataFrames and SQL CTEs."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import TRIPS, ZONES
from tallyhouse.trips import cleaning

ENRICHED_COLUMNS = (
    "tpep_pickup_datetime",
    "pulocationid",
    "dolocationid",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "tip_pct",
    "trip_category",
    "pickup_hour",
    "is_weekend",
    "is_airport_trip",
)
CLEAN_COLUMNS = (*ENRICHED_COLUMNS, "pickup_borough", "pickup_zone")


def load_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_trips(TRIPS.read(spark, data_dir))


def load_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.enrich(load_valid(spark, data_dir))


def load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(
        TRIPS.read(spark, data_dir), ZONES.read(spark, data_dir)
    )


IS_VALID_SQL = (
    "fare_amount > 0 AND trip_distance > 0 AND total_amount > 0 AND passenger_count > 0"
)

FARE_TIER_SQL = """
CASE WHEN fare_amount IS NULL OR isnan(fare_amount) THEN 'Unknown' WHEN fare_amount < 5 THEN 'Low'
     WHEN fare_amount < 15 THEN 'Standard' WHEN fare_amount < 30 THEN 'High' ELSE 'Premium' END
"""

WITH_VALID_SQL = f"WITH valid AS (SELECT * FROM trips WHERE {IS_VALID_SQL})"

WITH_ENRICHED_SQL = f"""{WITH_VALID_SQL}, enriched AS (
    SELECT *, round(tip_amount / fare_amount * 100, 2) AS tip_pct,
           CASE WHEN trip_distance < 1 THEN 'Short' WHEN trip_distance < 5 THEN 'Medium'
                WHEN trip_distance < 15 THEN 'Long' ELSE 'Very Long' END AS trip_category,
           hour(tpep_pickup_datetime)::INT AS pickup_hour,
           isodow(tpep_pickup_datetime) >= 6 AS is_weekend,
           pulocationid IN (132, 138) OR dolocationid IN (132, 138) AS is_airport_trip
    FROM valid
)"""

WITH_CLEAN_SQL = f"""{WITH_ENRICHED_SQL}, clean AS (
    SELECT enriched.* REPLACE (CASE WHEN tip_pct IS NULL OR isnan(tip_pct) THEN 0 ELSE tip_pct END AS tip_pct),
           coalesce(borough, 'Unknown') AS pickup_borough, coalesce(zone, 'Unknown') AS pickup_zone
    FROM enriched LEFT JOIN zones ON pulocationid = locationid
)"""
