"""Aggregate trip reports. Parameter names indicate whether a report expects valid, enriched or clean trips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, explode, lit, posexplode

from tallyhouse.functions.bands import Bands
from tallyhouse.functions.numeric import exceeds
from tallyhouse.operators.ranking import share_within_group
from tallyhouse.operators.sketches import approx_quantiles
from tallyhouse.trips.cleaning import (
    DISTANCE_CATEGORIES,
    fill_missing_values,
    with_zone,
)
from tallyhouse.trips.measures import (
    CURRENCY_DECIMALS,
    roll_up,
    build_rollup_expr,
    compute_subtotals,
    summarise,
    summarise_by_zone,
    compute_zone_subtotals,
)
from tallyhouse.trips.tiers import FARE_TIERS, tier_by_thresholds

SUMMARY_KEYS = ("pickup_borough", "trip_category")
SUMMARY_MEASURES = ("total_revenue", "avg_fare", "avg_tip_pct", "avg_distance")
FARE_PERCENTILES = (25, 50, 75, 95, 99)


def borough_summary(
    enriched: DataFrame, zones: DataFrame, names: Sequence[str] = SUMMARY_MEASURES
) -> DataFrame:
    """Return trip count, revenue and averages by pickup borough and distance category, unsorted."""
    return summarise_by_zone(enriched, zones, SUMMARY_KEYS, names, CURRENCY_DECIMALS)


def borough_summary_order() -> list[Column]:
    """Return the sort order for the published borough summary."""
    return [asc("pickup_borough"), desc("total_revenue"), asc("trip_category")]


def revenue_by_category(enriched: DataFrame) -> DataFrame:
    """Return trip count, revenue and averages per distance category, sorted by revenue descending."""
    report = summarise(enriched, ["trip_category"], SUMMARY_MEASURES, CURRENCY_DECIMALS)
    return report.orderBy(desc("total_revenue"), "trip_category")


def hourly_demand(enriched: DataFrame) -> DataFrame:
    """Return trip count and average fare per pickup hour, sorted by hour with nulls first."""
    return summarise(
        enriched, ["pickup_hour"], ["avg_fare"], CURRENCY_DECIMALS
    ).orderBy("pickup_hour")


def revenue_by_borough(enriched: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip count, revenue and average tip percentage per pickup borough; missing boroughs stay null."""
    measures = ["total_revenue", "avg_tip_pct"]
    subtotals = with_zone(
        compute_subtotals(enriched, ["pulocationid"], measures), zones, summed=True
    )
    return roll_up(subtotals, ["pickup_borough"], measures, CURRENCY_DECIMALS).orderBy(
        desc("total_revenue"), "pickup_borough"
    )


def trips_without_zone(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickup zone ids with no borough in the lookup, with per-id and overall trip counts."""
    missing_borough = (
        summarise(valid, ["pulocationid"])
        .join(zones, col("pulocationid") == col("locationid"), "left")
        .filter(col("borough").isNull())
        .select(
            "pulocationid",
            col("locationid").isNotNull().alias("in_lookup"),
            "num_trips",
        )
    )
    return missing_borough.withColumn(
        "all_without_zone", missing_borough.agg(F.sum("num_trips")).scalar()
    )


def avg_fare_pivot(
    enriched: DataFrame,
    zones: DataFrame,
    categories: Sequence[str] = DISTANCE_CATEGORIES.names,
) -> DataFrame:
    """Pivot average fare into one row per pickup borough and one column per distance category."""
    subtotals = compute_zone_subtotals(enriched, zones, SUMMARY_KEYS, ["avg_fare"])
    pivoted = (
        subtotals.groupBy("pickup_borough")
        .pivot("trip_category", list(categories))
        .agg(build_rollup_expr("avg_fare", CURRENCY_DECIMALS))
    )
    rename_map = {
        name: f"avg_fare_{name.lower().replace(' ', '_')}" for name in categories
    }
    return pivoted.withColumnsRenamed(rename_map).orderBy("pickup_borough")


def total_above_fare(
    valid: DataFrame, zones: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute revenue per borough from trips with a fare strictly above each threshold, in one pass."""
    above_threshold = (
        valid.filter(exceeds("fare_amount", min(thresholds)))
        .withColumn("fare_threshold", explode(lit(sorted(set(thresholds)))))
        .filter(col("fare_amount") > col("fare_threshold"))
    )
    group_cols = ["fare_threshold", "pickup_borough"]
    return summarise_by_zone(
        above_threshold, zones, group_cols, ["total_revenue"]
    ).select(*group_cols, col("total_revenue").alias("total"))


def borough_flows(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarise trips by pickup and drop-off borough, with each pair's share of the borough's pickups."""
    # Zone pairs have too high a cardinality for pre-aggregation to help, so join the lookup first.
    trips_with_zones = fill_missing_values(
        with_zone(with_zone(valid, zones, "pickup"), zones, "dropoff")
    )
    flows = summarise(
        trips_with_zones,
        ["pickup_borough", "dropoff_borough"],
        ["total_revenue", "avg_distance"],
    )
    return flows.withColumn(
        "share_of_pickups", share_within_group("num_trips", ["pickup_borough"])
    )


def airport_weekend_summary(enriched: DataFrame) -> DataFrame:
    """Compare airport and non-airport trips by hour, for weekdays and for weekends."""
    group_cols = ["is_airport_trip", "is_weekend", "pickup_hour"]
    return summarise(
        enriched, group_cols, ["total_revenue", "avg_fare", "avg_distance"]
    )


def fare_tier_shares(
    valid: DataFrame, zones: DataFrame, tiers: Bands = FARE_TIERS
) -> DataFrame:
    """Break down each borough's trip count and revenue by fare tier, with each tier's share of trips."""
    report = summarise_by_zone(
        tier_by_thresholds(valid, tiers),
        zones,
        ["pickup_borough", "fare_tier"],
        ["total_revenue"],
    )
    return report.withColumn(
        "share_of_borough", share_within_group("num_trips", ["pickup_borough"])
    )


def fare_quantiles(
    clean: DataFrame, percentiles: Sequence[int] = FARE_PERCENTILES
) -> DataFrame:
    """Return approximate fare percentiles per borough, which are robust to outliers from manual fare entry."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = approx_quantiles(
        clean, ["pickup_borough"], "fare_amount", probabilities
    )
    percentile = lit(list(percentiles))[col("place")].alias("percentile")
    fares = quantiles.select("*", posexplode("quantiles").alias("place", "fare"))
    return fares.select(
        "pickup_borough", percentile, col("num_rows").alias("num_trips"), "fare"
    )
