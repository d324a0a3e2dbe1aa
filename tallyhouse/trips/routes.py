"""Reports on routes. A route is an ordered pair of non-null pickup and drop-off zone ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide, when, xxhash64

from tallyhouse.operators.joins import join_per_key
from tallyhouse.operators.ranking import top_n_with_ties
from tallyhouse.operators.sketches import approx_distinct
from tallyhouse.sources.workspace import checkpoint
from tallyhouse.trips.cleaning import (
    PICKUP_TIME,
    fill_missing_values,
    with_pickup_date,
    with_zone,
)
from tallyhouse.trips.measures import summarise

ROUTE_KEYS = ("pulocationid", "dolocationid")


def _has_route() -> Column:
    return col("pulocationid").isNotNull() & col("dolocationid").isNotNull()


def top_routes(valid: DataFrame, zones: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` routes by trip count, including ties, with pickup and drop-off zone names."""
    route_stats = checkpoint(
        summarise(valid.filter(_has_route()), ROUTE_KEYS, ["total_revenue", "avg_fare"])
    )
    busiest_routes = top_n_with_ties(route_stats, "num_trips", count, "route_rank")
    routes_with_zones = fill_missing_values(
        with_zone(
            with_zone(busiest_routes, zones, "pickup", summed=True),
            zones,
            "dropoff",
            summed=True,
        )
    )
    return routes_with_zones.select(
        *ROUTE_KEYS,
        "pickup_zone",
        "dropoff_zone",
        "num_trips",
        "total_revenue",
        "avg_fare",
        "route_rank"
    )


def fare_against_route_average(valid: DataFrame) -> DataFrame:
    """Compute the ratio of each trip's fare to its route's average; null for trips without a route.

    The averages are joined back because a window would sort a high-volume route in a single task.
    """
    trips = valid.select(PICKUP_TIME, *ROUTE_KEYS, "fare_amount")
    route_stats = summarise(
        trips.filter(_has_route()), ROUTE_KEYS, ["avg_fare"]
    ).withColumnsRenamed({"num_trips": "route_trips", "avg_fare": "route_avg_fare"})
    joined = join_per_key(trips, checkpoint(route_stats), ROUTE_KEYS, "left")
    return joined.withColumn("fare_ratio", try_divide("fare_amount", "route_avg_fare"))


def routes_per_day(valid: DataFrame) -> DataFrame:
    """Return the exact trip count and approximate distinct route count for each day."""
    route_hash = when(_has_route(), xxhash64(*ROUTE_KEYS))
    daily_counts = approx_distinct(with_pickup_date(valid), ["pickup_date"], route_hash)
    return daily_counts.withColumnsRenamed(
        {"num_rows": "num_trips", "num_distinct": "approx_routes"}
    )
