"""Trip reports implemented in Spark SQL against the ``clean_trips`` and ``zones`` views."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.trip_inputs import (
    WITH_CLEAN_SQL,
    WITH_ENRICHED_SQL,
    WITH_VALID_SQL,
)
from tallyhouse.plans.trip_reports import BOROUGH_TOTAL_ABOVE_FARE_SQL, FARE_THRESHOLDS
from tallyhouse.sources.tables import TRIPS, ZONES
from tallyhouse.trips import views


def _register_both_views(spark: SparkSession, data_dir: str) -> None:
    views.register_views(TRIPS.read(spark, data_dir), ZONES.read(spark, data_dir))


def sql_revenue_by_borough_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by pickup borough and distance category.

    The 'Unknown' borough is excluded, so the totals do not cover all valid trips.
    """
    _register_both_views(spark, data_dir)
    return views.revenue_by_borough_category(spark)


SQL_REVENUE_BY_BOROUGH_CATEGORY_SQL = f"""{WITH_CLEAN_SQL}
SELECT pickup_borough, trip_category, count(*) AS num_trips, round(sum(total_amount), 2) AS total_revenue,
       round(avg(fare_amount), 2) AS avg_fare, round(avg(tip_pct), 2) AS avg_tip_pct
FROM clean
WHERE pickup_borough <> 'Unknown'
GROUP BY ALL
ORDER BY pickup_borough, total_revenue DESC, trip_category
"""


def sql_busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest hours of the day in a deterministic order.

    Ties are broken by earliest hour. Trips with no pickup time are grouped and ranked as a null hour.
    """
    views.register_views(TRIPS.read(spark, data_dir))
    return views.busiest_hours(spark)


SQL_BUSIEST_HOURS_SQL = f"""{WITH_ENRICHED_SQL}
SELECT pickup_hour, count(*) AS num_trips, round(avg(fare_amount), 2) AS avg_fare
FROM enriched
GROUP BY ALL
ORDER BY num_trips DESC, pickup_hour NULLS LAST
LIMIT 10
"""


def sql_rank_in_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trips by total amount within each borough and add the borough's average fare.

    The full ranking is returned so analysts can filter to any top N. Ties share a rank and leave a gap
    after it. 'Unknown' and 'EWR' are excluded.
    """
    _register_both_views(spark, data_dir)
    return views.rank_in_borough(spark)


SQL_RANK_IN_BOROUGH_SQL = f"""{WITH_CLEAN_SQL}
SELECT pickup_borough, pickup_zone, trip_distance, fare_amount, total_amount,
       rank() OVER (PARTITION BY pickup_borough ORDER BY total_amount DESC) AS rank_in_borough,
       round(avg(fare_amount) OVER (PARTITION BY pickup_borough), 2) AS borough_avg_fare
FROM clean
WHERE pickup_borough NOT IN ('Unknown', 'EWR')
"""


def sql_borough_total_above_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``borough_total_above_fare`` using a SQL query parameterised by the fare thresholds."""
    _register_both_views(spark, data_dir)
    return views.total_above_fare(spark, FARE_THRESHOLDS)


SQL_BOROUGH_TOTAL_ABOVE_FARE_SQL = BOROUGH_TOTAL_ABOVE_FARE_SQL


def sql_service_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by service zone by joining the ``clean_trips`` and ``zones`` views.

    Trips with no matching zone are excluded. ``num_zones`` counts zones with at least one pickup.
    """
    _register_both_views(spark, data_dir)
    return views.service_zone_revenue(spark)


SQL_SERVICE_ZONE_REVENUE_SQL = f"""{WITH_VALID_SQL}
SELECT service_zone, count(DISTINCT pulocationid) AS num_zones, count(*) AS num_trips,
       sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare
FROM valid JOIN zones ON pulocationid = locationid
GROUP BY ALL
"""
