"""Temporary views for analysts, and Spark SQL versions of the standard reports that query them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallyhouse.operators.joins import fits_broadcast
from tallyhouse.operators.running_totals import bucket_by_sort_order
from tallyhouse.settings import get_shuffle_partitions
from tallyhouse.trips.cleaning import (
    UNKNOWN,
    clean_trips,
    enrich,
    fill_missing_values,
    valid_trips,
)
from tallyhouse.trips.rankings import UNRANKED_BOROUGHS

_REVENUE_BY_BOROUGH_CATEGORY = """
SELECT pickup_borough, trip_category, count(*) AS num_trips, round(sum(total_amount), 2) AS total_revenue,
       round(avg(fare_amount), 2) AS avg_fare, round(avg(tip_pct), 2) AS avg_tip_pct
FROM clean_trips
WHERE pickup_borough <> :unknown
GROUP BY ALL
ORDER BY pickup_borough, total_revenue DESC, trip_category
"""

_BUSIEST_HOURS = """
SELECT pickup_hour, count(*) AS num_trips, round(avg(fare_amount), 2) AS avg_fare
FROM clean_trips_without_zones
GROUP BY ALL
ORDER BY num_trips DESC, pickup_hour NULLS LAST
LIMIT :count
"""

# Check for NaN explicitly: Parquet statistics can omit it, so predicate pushdown could skip those rows.
_TOTAL_ABOVE_FARE = """
SELECT fare_threshold, pickup_borough, sum(total_amount) AS total
FROM clean_trips LATERAL VIEW explode(:thresholds) AS fare_threshold
WHERE (fare_amount > array_min(:thresholds) OR isnan(fare_amount)) AND fare_amount > fare_threshold
GROUP BY ALL
"""

_SERVICE_ZONE_REVENUE = """
WITH per_zone AS (
    SELECT pulocationid, count(*) AS trips, sum(total_amount) AS revenue, sum(fare_amount) AS fares
    FROM clean_trips
    GROUP BY pulocationid
)
SELECT service_zone, count(*) AS num_zones, sum(trips) AS num_trips, sum(revenue) AS total_revenue,
       sum(fares) / sum(trips) AS avg_fare
FROM per_zone JOIN zones ON pulocationid = locationid
GROUP BY service_zone
"""

_TRIPS_PER_TOTAL = """
SELECT pickup_borough, total_amount, count(*) AS trips, sum(fare_amount) AS fares
FROM clean_trips
WHERE NOT array_contains(:unranked, pickup_borough)
GROUP BY pickup_borough, total_amount
"""

_RANK_PER_TOTAL = """
WITH stretches AS (
    SELECT pickup_borough, _stretch,
           sum(sum(trips)) OVER (PARTITION BY pickup_borough ORDER BY _stretch) - sum(trips) AS trips_above,
           sum(sum(fares)) OVER borough / sum(sum(trips)) OVER borough AS avg_fare
    FROM {totals}
    GROUP BY pickup_borough, _stretch
    WINDOW borough AS (PARTITION BY pickup_borough)
)
SELECT pickup_borough, total_amount,
       1 + trips_above - trips
         + sum(trips) OVER (PARTITION BY pickup_borough, _stretch ORDER BY total_amount DESC) AS rank_in_borough,
       round(avg_fare, 2) AS borough_avg_fare
FROM {totals} JOIN stretches USING (pickup_borough, _stretch)
"""

_RANKED_COLUMNS = (
    "pickup_borough",
    "pickup_zone",
    "trip_distance",
    "fare_amount",
    "total_amount",
)

_RANK_IN_BOROUGH = f"""
SELECT /*+ BROADCAST(ranks) */ {", ".join(_RANKED_COLUMNS)}, rank_in_borough, borough_avg_fare
FROM clean_trips JOIN {{ranks}} AS ranks USING (pickup_borough, total_amount)
"""

# Fewer than :pieces keys can each have more than 1/:pieces of the trips, so ``frequent`` is safe to broadcast.
_RANK_IN_BOROUGH_SALTED = f"""
WITH frequent AS (
    SELECT * FROM (
        SELECT pickup_borough, total_amount, ceil(:pieces * trips / (SELECT sum(trips) FROM {{totals}})) AS salts
        FROM {{totals}}
    )
    WHERE salts > 1
), salted_trips AS (
    SELECT /*+ BROADCAST(frequent) */ {", ".join(_RANKED_COLUMNS)}, spark_partition_id() % coalesce(salts, 1) AS salt
    FROM clean_trips LEFT JOIN frequent USING (pickup_borough, total_amount)
    WHERE NOT array_contains(:unranked, pickup_borough)
), salted_ranks AS (
    SELECT /*+ BROADCAST(frequent) */ *, explode(sequence(0L, coalesce(salts, 1) - 1)) AS salt
    FROM {{ranks}} LEFT JOIN frequent USING (pickup_borough, total_amount)
)
SELECT /*+ MERGE(salted_ranks) */ {", ".join(_RANKED_COLUMNS)}, rank_in_borough, borough_avg_fare
FROM salted_trips JOIN salted_ranks USING (pickup_borough, total_amount, salt)
"""


def register_views(trips: DataFrame, zones: DataFrame | None = None) -> None:
    """Clean raw trips and register them as the temporary view ``clean_trips_without_zones``.

    If a lookup is given, also register ``zones`` and ``clean_trips``, which adds pickup_borough and pickup_zone.
    """
    fill_missing_values(enrich(valid_trips(trips))).createOrReplaceTempView(
        "clean_trips_without_zones"
    )
    if zones is not None:
        zones.createOrReplaceTempView("zones")
        clean_trips(trips, zones).createOrReplaceTempView("clean_trips")


def revenue_by_borough_category(spark: SparkSession) -> DataFrame:
    """Return revenue by distance category for each known borough."""
    return spark.sql(_REVENUE_BY_BOROUGH_CATEGORY, args={"unknown": UNKNOWN})


def busiest_hours(spark: SparkSession, count: int = 10) -> DataFrame:
    """Return the top ``count`` hours of the day by trip count; ties go to the earlier hour."""
    return spark.sql(_BUSIEST_HOURS, args={"count": count})


def total_above_fare(spark: SparkSession, thresholds: Sequence[float]) -> DataFrame:
    """Compute revenue per borough from trips with a fare strictly above each threshold."""
    return spark.sql(_TOTAL_ABOVE_FARE, args={"thresholds": sorted(set(thresholds))})


def service_zone_revenue(spark: SparkSession) -> DataFrame:
    """Return zone count, trip count and revenue per service zone, pre-aggregating by zone before the join."""
    return spark.sql(_SERVICE_ZONE_REVENUE)


def rank_in_borough(spark: SparkSession) -> DataFrame:
    """Rank every trip by total amount within its borough and add the borough's average fare.

    ``rank() OVER (PARTITION BY pickup_borough ...)`` would sort most of the table in one task.
    Instead, the distinct totals are ranked in range buckets and joined back to the trips, using
    a broadcast join if they fit, or otherwise a sort-merge join that salts the hot keys.
    """
    subtotals = spark.sql(_TRIPS_PER_TOTAL, args={"unranked": list(UNRANKED_BOROUGHS)})
    totals = bucket_by_sort_order(subtotals, ["pickup_borough"], [desc("total_amount")])
    ranks = spark.sql(_RANK_PER_TOTAL, totals=totals)
    # Use totals to estimate the size of ranks, which has the same row count and one column fewer.
    if fits_broadcast(totals):
        return spark.sql(_RANK_IN_BOROUGH, ranks=ranks)
    sql_args = {
        "unranked": list(UNRANKED_BOROUGHS),
        "pieces": 4 * get_shuffle_partitions(spark),
    }
    return spark.sql(_RANK_IN_BOROUGH_SALTED, args=sql_args, totals=totals, ranks=ranks)
