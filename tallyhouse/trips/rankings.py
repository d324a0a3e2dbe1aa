"""Rankings of the most expensive trips and the busiest zones and hours."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, spark_partition_id

from tallyhouse.operators.joins import join_per_key
from tallyhouse.operators.ranking import (
    top_n_values_per_group,
    rank_within_group,
    share_within_group,
)
from tallyhouse.sources.workspace import checkpoint
from tallyhouse.trips.cleaning import PICKUP_NAME_COLUMNS, PICKUP_TIME, UNKNOWN
from tallyhouse.trips.measures import (
    CURRENCY_DECIMALS,
    build_rollup_expr,
    compute_subtotals,
    summarise,
    summarise_by_zone,
)

# Values that are not actual city boroughs and are excluded from borough rankings.
UNRANKED_BOROUGHS = (UNKNOWN, "EWR")


def _filter_ranked_boroughs(df: DataFrame) -> DataFrame:
    return df.filter(~col("pickup_borough").isin(*UNRANKED_BOROUGHS))


def most_expensive_trips(clean: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` trips by total amount. The other columns break ties deterministically."""
    detail_cols = [
        PICKUP_TIME,
        "pickup_borough",
        "trip_distance",
        "fare_amount",
        "tip_amount",
    ]
    sort_cols = [desc("total_amount"), *map(asc_nulls_last, detail_cols)]
    return clean.select(*detail_cols, "total_amount").orderBy(*sort_cols).limit(count)


def top_trips_per_borough(clean: DataFrame, count: int = 5) -> DataFrame:
    """Return each borough's top ``count`` trips by total amount, including ties, with its average fare.

    Trips are heavily skewed towards one borough, so distinct totals are ranked instead of individual
    trips. A second scan then selects the trips that match the top totals.
    """
    trips = _filter_ranked_boroughs(clean).select(
        "pickup_borough", "pickup_zone", "trip_distance", "fare_amount", "total_amount"
    )
    keys = ["pickup_borough", "total_amount"]
    subtotals = checkpoint(compute_subtotals(trips, keys, ["avg_fare"]))
    avg_fares = subtotals.groupBy("pickup_borough").agg(
        build_rollup_expr("avg_fare", CURRENCY_DECIMALS).alias("borough_avg_fare")
    )
    top_totals = top_n_values_per_group(
        subtotals,
        ["pickup_borough"],
        "total_amount",
        "num_trips",
        count,
        "rank_in_borough",
    )
    top_trips = join_per_key(
        trips, checkpoint(top_totals.join(avg_fares, "pickup_borough")), keys
    )
    # A global sort samples its input first; the rebalance keeps that from rescanning the trips. Adding
    # the partition id lets the sort spread many rows with identical sort keys across tasks.
    sort_cols = [
        "pickup_borough",
        "rank_in_borough",
        "pickup_zone",
        "trip_distance",
        "fare_amount",
    ]
    return top_trips.hint("rebalance").orderBy(*sort_cols, spark_partition_id())


def top_zones_per_borough(
    valid: DataFrame, zones: DataFrame, count: int = 5
) -> DataFrame:
    """Return each borough's top ``count`` pickup zones by trip count, including ties, with revenue and trip share."""
    zone_stats = _filter_ranked_boroughs(
        summarise_by_zone(
            valid, zones, ["pulocationid", *PICKUP_NAME_COLUMNS], ["total_revenue"]
        )
    )
    return zone_stats.withColumns(
        {
            "share_of_borough": share_within_group("num_trips", ["pickup_borough"]),
            "rank_in_borough": rank_within_group("num_trips", ["pickup_borough"]),
        }
    ).filter(col("rank_in_borough") <= count)


def peak_hours(enriched: DataFrame) -> DataFrame:
    """Return each pickup zone's busiest hour for weekdays and for weekends, with one row per tied hour."""
    group_cols = ["pulocationid", "is_weekend"]
    hourly_counts = summarise(
        enriched.dropna(subset=["pulocationid", PICKUP_TIME]),
        [*group_cols, "pickup_hour"],
    )
    return (
        hourly_counts.withColumns(
            {
                "share_of_zone": share_within_group("num_trips", group_cols),
                "rank": rank_within_group("num_trips", group_cols),
            }
        )
        .filter(col("rank") == 1)
        .drop("rank")
    )
