"""Aggregate reports on valid trips."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.trip_inputs import (
    WITH_CLEAN_SQL,
    WITH_ENRICHED_SQL,
    WITH_VALID_SQL,
    load_clean,
    load_enriched,
    load_valid,
)
from tallyhouse.sources.tables import ZONES
from tallyhouse.trips import reports, routes
from tallyhouse.trips.suite import build_combined_reports

# A typical fare, and an outlier threshold reached only by data entry errors.
FARE_THRESHOLDS = (5, 3000)


def borough_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts, revenue and averages by pickup borough and distance category.

    Use this to preview the output of ``borough_summary_job`` without writing any files.
    """
    summary_df = reports.borough_summary(
        load_enriched(spark, data_dir), ZONES.read(spark, data_dir)
    )
    return summary_df.orderBy(reports.borough_summary_order())


BOROUGH_CATEGORY_SUMMARY_SQL = f"""{WITH_CLEAN_SQL}
SELECT pickup_borough, trip_category, count(*) AS num_trips, round(sum(total_amount), 2) AS total_revenue,
       round(avg(fare_amount), 2) AS avg_fare, round(avg(tip_pct), 2) AS avg_tip_pct,
       round(avg(trip_distance), 2) AS avg_distance
FROM clean
GROUP BY ALL
ORDER BY pickup_borough, total_revenue DESC, trip_category
"""


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts, revenue and averages by distance category.

    This shows whether revenue comes from many short trips or a few long ones. Null tips are excluded
    from the average tip percentage rather than treated as 0.
    """
    return reports.revenue_by_category(load_enriched(spark, data_dir))


REVENUE_BY_CATEGORY_SQL = f"""{WITH_ENRICHED_SQL}
SELECT trip_category, count(*) AS num_trips, round(sum(total_amount), 2) AS total_revenue,
       round(avg(fare_amount), 2) AS avg_fare, round(avg(tip_pct), 2) AS avg_tip_pct,
       round(avg(trip_distance), 2) AS avg_distance
FROM enriched
GROUP BY ALL
ORDER BY total_revenue DESC, trip_category
"""


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts and average fare by hour of day.

    Results are aggregated across all dates to show the daily demand pattern for shift planning.
    """
    return reports.hourly_demand(load_enriched(spark, data_dir))


HOURLY_DEMAND_SQL = f"""{WITH_ENRICHED_SQL}
SELECT pickup_hour, count(*) AS num_trips, round(avg(fare_amount), 2) AS avg_fare
FROM enriched
GROUP BY ALL
ORDER BY pickup_hour NULLS FIRST
"""


def revenue_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts, revenue and average tip percentage by pickup borough.

    Unmatched trips are grouped under a null borough to distinguish missing lookup entries from the
    lookup's own 'Unknown' borough.
    """
    return reports.revenue_by_borough(
        load_enriched(spark, data_dir), ZONES.read(spark, data_dir)
    )


REVENUE_BY_BOROUGH_SQL = f"""{WITH_ENRICHED_SQL}
SELECT borough AS pickup_borough, count(*) AS num_trips, round(sum(total_amount), 2) AS total_revenue,
       round(avg(tip_pct), 2) AS avg_tip_pct
FROM enriched LEFT JOIN zones ON pulocationid = locationid
GROUP BY ALL
ORDER BY total_revenue DESC, pickup_borough NULLS FIRST
"""


def avg_fare_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average fare by pickup borough, pivoted on distance category.

    All four fare columns are always present, giving downstream spreadsheets a stable schema.
    Combinations with no trips are null.
    """
    return reports.avg_fare_pivot(
        load_enriched(spark, data_dir), ZONES.read(spark, data_dir)
    )


AVG_FARE_PIVOT_SQL = f"""{WITH_CLEAN_SQL}
SELECT pickup_borough,
       round(avg(fare_amount) FILTER (trip_category = 'Short'), 2) AS avg_fare_short,
       round(avg(fare_amount) FILTER (trip_category = 'Medium'), 2) AS avg_fare_medium,
       round(avg(fare_amount) FILTER (trip_category = 'Long'), 2) AS avg_fare_long,
       round(avg(fare_amount) FILTER (trip_category = 'Very Long'), 2) AS avg_fare_very_long
FROM clean
GROUP BY ALL
ORDER BY pickup_borough
"""


def borough_total_above_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per borough for trips with fares above each of ``FARE_THRESHOLDS``.

    The outlier threshold shows how much revenue comes from data entry errors. A trip is included in the
    total for every threshold its fare exceeds.
    """
    return reports.total_above_fare(
        load_valid(spark, data_dir), ZONES.read(spark, data_dir), FARE_THRESHOLDS
    )


BOROUGH_TOTAL_ABOVE_FARE_SQL = f"""{WITH_CLEAN_SQL}
SELECT fare_threshold, pickup_borough, sum(total_amount) AS total
FROM (SELECT *, unnest([5, 3000]) AS fare_threshold FROM clean)
WHERE fare_amount > fare_threshold
GROUP BY ALL
"""


def trip_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category, hour, borough and borough-by-category reports in a single scan of the trips.

    Use this when all four are needed. They are returned in one DataFrame, identified by the ``report`` column.
    """
    return build_combined_reports(
        load_enriched(spark, data_dir), ZONES.read(spark, data_dir)
    )


TRIP_REPORT_SUITE_SQL = f"""{WITH_CLEAN_SQL}
SELECT CASE WHEN grouping(pickup_hour) = 0 THEN 'hour' WHEN grouping(pickup_borough) = 1 THEN 'category'
            WHEN grouping(trip_category) = 1 THEN 'borough' ELSE 'borough_category' END AS report,
       pickup_borough, trip_category, pickup_hour, count(*) AS num_trips,
       round(sum(total_amount), 2) AS total_revenue, round(avg(fare_amount), 2) AS avg_fare
FROM clean
GROUP BY GROUPING SETS ((trip_category), (pickup_hour), (pickup_borough), (pickup_borough, trip_category))
"""


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts and revenue for each pickup and drop-off borough pair.

    ``share_of_pickups`` is the fraction of a borough's pickups going to each destination, including
    trips within the same borough.
    """
    return reports.borough_flows(
        load_valid(spark, data_dir), ZONES.read(spark, data_dir)
    )


BOROUGH_FLOWS_SQL = f"""{WITH_CLEAN_SQL}
SELECT pickup_borough, coalesce(borough, 'Unknown') AS dropoff_borough, count(*) AS num_trips,
       sum(total_amount) AS total_revenue, avg(trip_distance) AS avg_distance,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS share_of_pickups
FROM clean LEFT JOIN zones ON dolocationid = locationid
GROUP BY pickup_borough, dropoff_borough
"""


def airport_weekend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by airport flag, weekend flag and pickup hour.

    Airport trips are reported separately because their flat fares distort overall averages. Null flags,
    caused by a missing time or zone, form their own groups.
    """
    return reports.airport_weekend_summary(load_enriched(spark, data_dir))


AIRPORT_WEEKEND_SUMMARY_SQL = f"""{WITH_ENRICHED_SQL}
SELECT is_airport_trip, is_weekend, pickup_hour, count(*) AS num_trips, sum(total_amount) AS total_revenue,
       avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM enriched
GROUP BY ALL
"""


def fare_against_route_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each fare to its route average to detect overcharges and data entry errors.

    The average includes the trip itself, and ``route_trips`` gives its sample size. All valid trips are
    returned; route metrics are null if either zone ID is missing.
    """
    return routes.fare_against_route_average(load_valid(spark, data_dir))


FARE_AGAINST_ROUTE_AVERAGE_SQL = f"""{WITH_VALID_SQL}, routes AS (
    SELECT pulocationid, dolocationid, count(*) AS route_trips, avg(fare_amount) AS route_avg_fare
    FROM valid
    GROUP BY ALL
)
SELECT tpep_pickup_datetime, pulocationid, dolocationid, fare_amount, route_trips, route_avg_fare,
       fare_amount / route_avg_fare AS fare_ratio
FROM valid LEFT JOIN routes USING (pulocationid, dolocationid)
"""


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fare quartiles and upper-tail quantiles per borough.

    Unlike the mean, quantiles are robust to a few extreme data entry errors. Each value is an observed
    fare with a small rank error. NaN fares are excluded.
    """
    return reports.fare_quantiles(load_clean(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct routes per day.

    This shows how widely demand is spread without shuffling individual routes. ``num_trips`` is exact
    and includes trips with a missing zone ID.
    """
    return routes.routes_per_day(load_valid(spark, data_dir))
