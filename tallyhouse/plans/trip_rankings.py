"""Top-N rankings of trips, zones, routes and hours."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.trip_inputs import (
    WITH_CLEAN_SQL,
    WITH_ENRICHED_SQL,
    WITH_VALID_SQL,
    load_clean,
    load_enriched,
    load_valid,
)
from tallyhouse.plans.trip_views import SQL_RANK_IN_BOROUGH_SQL
from tallyhouse.sources.tables import ZONES
from tallyhouse.trips import rankings, routes


def top_expensive_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most expensive valid trips, with deterministic tie-breaking.

    Check these first for data entry errors. Duplicate rows each count towards the limit.
    """
    return rankings.most_expensive_trips(load_clean(spark, data_dir))


TOP_EXPENSIVE_TRIPS_SQL = f"""{WITH_CLEAN_SQL}
SELECT tpep_pickup_datetime, pickup_borough, trip_distance, fare_amount, tip_amount, total_amount
FROM clean
ORDER BY total_amount DESC, tpep_pickup_datetime, pickup_borough, trip_distance, fare_amount, tip_amount
LIMIT 10
"""


def top_trips_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most expensive trips per borough, including ties, with the borough's average fare.

    The average covers all valid trips in the borough and provides a baseline for comparison. 'Unknown'
    and 'EWR' are excluded.
    """
    return rankings.top_trips_per_borough(load_clean(spark, data_dir))


TOP_TRIPS_PER_BOROUGH_SQL = f"""{SQL_RANK_IN_BOROUGH_SQL}
QUALIFY rank_in_borough <= 5
ORDER BY pickup_borough, rank_in_borough, pickup_zone, trip_distance, fare_amount
"""


def top_zones_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest pickup zones per borough, including ties.

    ``share_of_borough`` shows how concentrated demand is. Zones are grouped by ID because names are not
    unique. 'Unknown' and 'EWR' are excluded.
    """
    return rankings.top_zones_per_borough(
        load_valid(spark, data_dir), ZONES.read(spark, data_dir)
    )


TOP_ZONES_PER_BOROUGH_SQL = f"""{WITH_CLEAN_SQL}
SELECT pulocationid, pickup_borough, pickup_zone, count(*) AS num_trips, sum(total_amount) AS total_revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS share_of_borough,
       (rank() OVER (PARTITION BY pickup_borough ORDER BY count(*) DESC))::INT AS rank_in_borough
FROM clean
WHERE pickup_borough NOT IN ('Unknown', 'EWR')
GROUP BY pulocationid, pickup_borough, pickup_zone
QUALIFY rank_in_borough <= 5
"""


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes, including ties, with pickup and drop-off zone names.

    Routes are directional and may start and end in the same zone.
    """
    return routes.top_routes(load_valid(spark, data_dir), ZONES.read(spark, data_dir))


TOP_ROUTES_SQL = f"""{WITH_VALID_SQL}
SELECT pulocationid, dolocationid, coalesce(pickup.zone, 'Unknown') AS pickup_zone,
       coalesce(dropoff.zone, 'Unknown') AS dropoff_zone, count(*) AS num_trips, sum(total_amount) AS total_revenue,
       avg(fare_amount) AS avg_fare, (rank() OVER (ORDER BY count(*) DESC))::INT AS route_rank
FROM valid
LEFT JOIN zones AS pickup ON pulocationid = pickup.locationid
LEFT JOIN zones AS dropoff ON dolocationid = dropoff.locationid
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid, pickup_zone, dropoff_zone
QUALIFY route_rank <= 10
"""


def peak_hour_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak weekday and weekend hour for each pickup zone.

    Use this to plan fleet allocation. Tied hours each produce a row. Trips with a null pickup time or
    zone ID are excluded.
    """
    return rankings.peak_hours(load_enriched(spark, data_dir))


PEAK_HOUR_PER_ZONE_SQL = f"""{WITH_ENRICHED_SQL}
SELECT pulocationid, is_weekend, pickup_hour, count(*) AS num_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY pulocationid, is_weekend) AS share_of_zone
FROM enriched
WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
GROUP BY pulocationid, is_weekend, pickup_hour
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY pulocationid, is_weekend)
"""
