"""Compute multiple reports in a single pass over the trips."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.operators.caching import held
from tallyhouse.sources.workspace import checkpoint
from tallyhouse.trips.measures import CURRENCY_DECIMALS, roll_up, compute_zone_subtotals

DIMENSIONS = ("pickup_borough", "trip_category", "pickup_hour")
MEASURES = ("total_revenue", "avg_fare")
REPORTS = {
    "category": ("trip_category",),
    "hour": ("pickup_hour",),
    "borough": ("pickup_borough",),
    "borough_category": ("pickup_borough", "trip_category"),
}


@contextmanager
def report_suite(
    enriched: DataFrame, zones: DataFrame
) -> Iterator[dict[str, DataFrame]]:
    """Yield the ``REPORTS`` keyed by name. Use them inside the ``with`` block; the cache is released on exit.

    Only the subtotals by zone and all dimensions are cached. Every report can be rolled up from
    them and, unlike the trips themselves, they stay small.
    """
    with held(
        compute_zone_subtotals(enriched, zones, DIMENSIONS, MEASURES), compact=True
    ) as subtotals:
        yield {
            name: roll_up(subtotals, group_cols, MEASURES, CURRENCY_DECIMALS)
            for name, group_cols in REPORTS.items()
        }


def build_combined_reports(enriched: DataFrame, zones: DataFrame) -> DataFrame:
    """Union all reports, labelled by the ``report`` column. Dimensions that a report does not use are null."""
    with report_suite(enriched, zones) as reports:
        labelled_reports = [
            report.withColumn("report", lit(name)) for name, report in reports.items()
        ]
        combined = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            labelled_reports,
        )
        return checkpoint(
            combined.select("report", *DIMENSIONS, "num_trips", *MEASURES)
        )
