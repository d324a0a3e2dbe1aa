"""Tests for trip reports with parameters and inputs not covered by the named queries."""

from math import nan

import pytest

from tallyhouse.jobs.trips import store_clean_trips
from tallyhouse.plans.trip_inputs import load_enriched
from tallyhouse.sources.tables import TRIPS, ZONES
from tallyhouse.trips import cleaning, rankings, reports, views
from tests.awkward_tables import DEFAULT_TRIP
from tests.helpers import assert_rows, collect_rows, write_table


def _create_parquet_trips(spark, data_dir, *fares):
    """Write one trip per fare to Parquet and read them back. The file's max fare statistic ignores NaN."""
    write_table(
        TRIPS, data_dir, [DEFAULT_TRIP | {"fare_amount": fare} for fare in fares]
    )
    return TRIPS.read(spark, str(data_dir))


def test_nan_fare_is_valid_in_file_without_positive_fares(spark, tmp_path):
    assert_rows(
        cleaning.valid_trips(
            _create_parquet_trips(spark, tmp_path, nan, -5.0, None)
        ).select("fare_amount"),
        [(nan,)],
    )


def test_nan_fare_exceeds_threshold_above_all_other_fares(spark, awkward_dir, tmp_path):
    trips_df = _create_parquet_trips(spark, tmp_path, nan, 10.0)
    zones_df = ZONES.read(spark, awkward_dir)
    views.register_views(trips_df, zones_df)
    expected = [(3000, "Northam", DEFAULT_TRIP["total_amount"])]
    assert_rows(
        reports.total_above_fare(cleaning.valid_trips(trips_df), zones_df, [3000]),
        expected,
    )
    assert_rows(views.total_above_fare(spark, [3000]), expected)


@pytest.fixture(scope="module")
def stored_clean_trips(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("clean"))
    return store_clean_trips(
        spark, TRIPS.location(awkward_dir), ZONES.location(awkward_dir), output_dir
    )


@pytest.mark.parametrize(
    "report",
    [reports.borough_summary, reports.borough_flows, rankings.top_zones_per_borough],
)
def test_reports_accept_stored_clean_trips_as_input(
    spark, awkward_dir, stored_clean_trips, report
):
    zones_df = ZONES.read(spark, awkward_dir)
    expected = collect_rows(report(load_enriched(spark, awkward_dir), zones_df))
    rounded_columns = (
        reports.SUMMARY_MEASURES if report is reports.borough_summary else ()
    )
    assert_rows(
        report(stored_clean_trips, zones_df), expected, cent_columns=rounded_columns
    )
