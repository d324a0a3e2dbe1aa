"""Validate, enrich and clean raw trips for reporting.

*Valid* trips pass the positivity checks. *Enriched* trips are valid trips with derived columns.
*Clean* trips are enriched trips with pickup borough and zone names, and defaults for missing names and tip_pct.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour

from tallyhouse.functions.bands import Bands
from tallyhouse.functions.clock import is_weekend
from tallyhouse.functions.numeric import percent, round_half_up
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.quality import filter_positive

PICKUP_TIME = "tpep_pickup_datetime"
UNKNOWN = "Unknown"
ZONE_ID_COLUMNS = {"pickup": "pulocationid", "dropoff": "dolocationid"}
PICKUP_NAME_COLUMNS = ("pickup_borough", "pickup_zone")

# Columns that must be greater than 0 for a trip to be valid.
POSITIVE_COLUMNS = ("fare_amount", "trip_distance", "total_amount", "passenger_count")
# Distance categories, with thresholds in miles.
DISTANCE_CATEGORIES = Bands((1, 5, 15), ("Short", "Medium", "Long", "Very Long"))
# The zone ids of the two airports.
AIRPORT_ZONES = (132, 138)


def with_pickup_date(trips: DataFrame) -> DataFrame:
    """Add ``pickup_date``: the wall-clock date on which the trip started."""
    return trips.withColumn("pickup_date", col(PICKUP_TIME).cast("date"))


def valid_trips(
    trips: DataFrame, positive_cols: Sequence[str] = POSITIVE_COLUMNS
) -> DataFrame:
    """Keep trips where all ``positive_cols`` are greater than 0. Drops nulls; keeps NaNs and duplicates."""
    return filter_positive(trips, positive_cols)


def enrich(trips: DataFrame, categories: Bands = DISTANCE_CATEGORIES) -> DataFrame:
    """Add tip_pct, trip_category, pickup_hour, is_weekend and is_airport_trip."""
    return trips.withColumns(
        {
            "tip_pct": round_half_up(percent("tip_amount", "fare_amount"), 2),
            "trip_category": categories.of("trip_distance"),
            "pickup_hour": hour(PICKUP_TIME),
            "is_weekend": is_weekend(PICKUP_TIME),
            "is_airport_trip": col("pulocationid").isin(*AIRPORT_ZONES)
            | col("dolocationid").isin(*AIRPORT_ZONES),
        }
    )


def with_zone(
    df: DataFrame, zones: DataFrame, prefix: str = "pickup", *, summed: bool = False
) -> DataFrame:
    """Set ``<prefix>_borough`` and ``<prefix>_zone`` for 'pickup' or 'dropoff'; null for unmatched zone ids.

    Trips are not shuffled as long as the lookup is within the broadcast limit. Set ``summed`` for input
    already aggregated by zone: it is small and not skewed, so Spark chooses the join strategy.
    """
    join_key = ZONE_ID_COLUMNS[prefix]
    zone_names = zones.selectExpr(
        f"locationid AS {join_key}",
        f"borough AS {prefix}_borough",
        f"zone AS {prefix}_zone",
    )
    return join_lookup(
        df.drop(f"{prefix}_borough", f"{prefix}_zone"),
        zone_names,
        join_key,
        "left",
        small=not summed,
    )


def fill_missing_values(trips: DataFrame) -> DataFrame:
    """Fill null boroughs and zones with 'Unknown', and null or NaN tip_pct with 0."""
    defaults = {
        f"{prefix}_{name}": UNKNOWN
        for prefix in ZONE_ID_COLUMNS
        for name in ("borough", "zone")
    } | {"tip_pct": 0.0}
    fill_values = {name: defaults[name] for name in trips.columns if name in defaults}
    return trips.fillna(fill_values) if fill_values else trips


def clean_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Validate and enrich batch or streaming trips, add pickup zone names and fill missing values."""
    return fill_missing_values(with_zone(enrich(valid_trips(trips)), zones))
