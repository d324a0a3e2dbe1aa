"""Shared measure definitions for trip reports.

A measure can be computed directly from trips or rolled up from *subtotals* (pre-aggregated sums and
counts). Nulls are ignored and NaN propagates. Partial aggregation runs before the shuffle, so large
groups do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, try_divide

from tallyhouse.trips.cleaning import (
    PICKUP_NAME_COLUMNS,
    fill_missing_values,
    with_zone,
)

CURRENCY_DECIMALS = 2

# Source column for each sum or average measure.
_SUMS = {"total_revenue": "total_amount", "total_fare": "fare_amount"}
_MEANS = {
    "avg_fare": "fare_amount",
    "avg_tip_pct": "tip_pct",
    "avg_distance": "trip_distance",
}


def _round_and_alias(expr: Column, name: str, decimals: int | None) -> Column:
    return (expr if decimals is None else F.round(expr, decimals)).alias(name)


def build_measure_exprs(
    measures: Sequence[str], decimals: int | None = None
) -> list[Column]:
    """Build aggregate expressions for ``num_trips``, followed by the given measures."""
    exprs = [
        _round_and_alias(
            avg(_MEANS[name]) if name in _MEANS else F.sum(_SUMS[name]), name, decimals
        )
        for name in measures
    ]
    return [count("*").alias("num_trips"), *exprs]


def summarise(
    trips: DataFrame,
    group_cols: Sequence[Column | str],
    measures: Sequence[str] = (),
    decimals: int | None = None,
) -> DataFrame:
    """Compute ``num_trips`` and the given measures for each group of trips."""
    return trips.groupBy(*group_cols).agg(*build_measure_exprs(measures, decimals))


def compute_subtotals(
    trips: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Pre-aggregate the sums and counts that ``roll_up`` needs to compute the measures at a coarser grain."""
    sums = [F.sum((_SUMS | _MEANS)[name]).alias(f"{name}_sum") for name in measures]
    counts = [
        count(_MEANS[name]).alias(f"{name}_count")
        for name in measures
        if name in _MEANS
    ]
    return trips.groupBy(*group_cols).agg(count("*").alias("num_trips"), *sums, *counts)


def build_rollup_expr(name: str, decimals: int | None = None) -> Column:
    """Build the aggregate expression that computes a measure from subtotals."""
    total = F.sum(f"{name}_sum")
    return _round_and_alias(
        try_divide(total, F.sum(f"{name}_count")) if name in _MEANS else total,
        name,
        decimals,
    )


def roll_up(
    subtotals: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    decimals: int | None = None,
) -> DataFrame:
    """Aggregate ``subtotals`` into the result that ``summarise`` returns for the underlying trips."""
    return subtotals.groupBy(*group_cols).agg(
        F.sum("num_trips").alias("num_trips"),
        *(build_rollup_expr(name, decimals) for name in measures),
    )


def compute_zone_subtotals(
    trips: DataFrame,
    zones: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Compute subtotals by ``group_cols`` and pickup zone, with zone names added and missing values filled.

    Trips are aggregated by zone id before the lookup join. This is cheaper than joining every
    trip and prevents high-volume zones from skewing the join.
    """
    keys = [
        "pulocationid",
        *(
            name
            for name in group_cols
            if name not in ("pulocationid", *PICKUP_NAME_COLUMNS)
        ),
    ]
    return fill_missing_values(
        with_zone(
            compute_subtotals(fill_missing_values(trips), keys, measures),
            zones,
            summed=True,
        )
    )


def summarise_by_zone(
    trips: DataFrame,
    zones: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    decimals: int | None = None,
) -> DataFrame:
    """Aggregate like ``summarise``, looking up ``pickup_borough`` and ``pickup_zone`` for use in ``group_cols``."""
    return roll_up(
        compute_zone_subtotals(trips, zones, group_cols, measures),
        group_cols,
        measures,
        decimals,
    )
