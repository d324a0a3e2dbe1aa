"""Tests for reports on small synthetic trip datasets with hand-computed expected results."""

from datetime import datetime
from math import nan

import pytest

from tallyhouse.plans import catalog
from tallyhouse.settings import BROADCAST_LIMIT, overridden
from tallyhouse.sources.tables import TRIPS, ZONES
from tests.awkward_tables import DEFAULT_TRIP
from tests.helpers import assert_rows, write_table

NORTHAM = 1
CALLED_UNKNOWN = 2
WITHOUT_BOROUGH = 3
UNLISTED = 99


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on default trips with per-row field overrides."""
    boroughs = {NORTHAM: "Northam", CALLED_UNKNOWN: "Unknown", WITHOUT_BOROUGH: None}
    write_table(
        ZONES,
        tmp_path,
        [
            {"locationid": zone_id, "borough": name}
            for zone_id, name in boroughs.items()
        ],
    )

    def run_report(name, trip_overrides):
        write_table(
            TRIPS, tmp_path, [DEFAULT_TRIP | overrides for overrides in trip_overrides]
        )
        return catalog()[name](spark, str(tmp_path))

    return run_report


def test_null_borough_handling_differs_by_report(report):
    zone_ids = [NORTHAM, CALLED_UNKNOWN, WITHOUT_BOROUGH, UNLISTED, None]
    trips = [
        {"pulocationid": zone_id, "total_amount": 2.0**i}
        for i, zone_id in enumerate(zone_ids)
    ]
    columns = ("pickup_borough", "num_trips", "total_revenue")
    expected = [("Northam", 1, 1.0), ("Unknown", 1, 2.0), (None, 3, 28.0)]
    assert_rows(report("revenue_by_borough", trips).select(*columns), expected)
    assert_rows(
        report("borough_category_summary", trips).select(*columns),
        [expected[0], ("Unknown", 4, 30.0)],
    )
    assert_rows(
        report("sql_revenue_by_borough_category", trips).select(*columns), expected[:1]
    )


def test_average_tip_ignores_or_zero_fills_nulls_depending_on_report(report):
    trips = [{"fare_amount": 10.0, "tip_amount": tip} for tip in (3.0, 0.0, None)]
    assert_rows(
        report("revenue_by_category", trips).select("num_trips", "avg_tip_pct"),
        [(3, 15.0)],
    )
    assert_rows(
        report("borough_category_summary", trips).select("num_trips", "avg_tip_pct"),
        [(3, 10.0)],
    )


def test_ties_at_rank_five_are_kept_and_nan_ranks_first(report):
    trips = [
        {"total_amount": total} for total in (nan, 9.0, 9.0, 8.0, 7.0, 7.0, 7.0, 6.0)
    ]
    expected_ranks = [
        (nan, 1),
        (9.0, 2),
        (9.0, 2),
        (8.0, 4),
        (7.0, 5),
        (7.0, 5),
        (7.0, 5),
        (6.0, 8),
    ]
    assert_rows(
        report("sql_rank_in_borough", trips).select("total_amount", "rank_in_borough"),
        expected_ranks,
    )
    top_trips_df = report("top_trips_per_borough", trips).select(
        "total_amount", "rank_in_borough"
    )
    assert_rows(top_trips_df, expected_ranks[:-1], ordered=True)
    assert_rows(
        report("borough_category_summary", trips).select("total_revenue", "avg_fare"),
        [(nan, 10.0)],
    )


def test_top_ten_ties_are_broken_by_earliest_pickup_time(report):
    trips = [
        {"tpep_pickup_datetime": datetime(2024, 1, 8, hour), "total_amount": 5.0}
        for hour in range(12, 0, -1)
    ]
    trips += [{"tpep_pickup_datetime": None, "total_amount": 5.0}]
    trips += [
        {"tpep_pickup_datetime": datetime(2024, 1, 8, 23), "total_amount": 6.0}
    ] * 2
    busiest_hours_df = report("sql_busiest_hours", trips).select(
        "pickup_hour", "num_trips"
    )
    assert_rows(
        busiest_hours_df, [(23, 2), *((hour, 1) for hour in range(1, 10))], ordered=True
    )
    most_expensive_df = report("top_expensive_trips", trips).selectExpr(
        "hour(tpep_pickup_datetime)"
    )
    assert_rows(most_expensive_df, zip([23, 23, *range(1, 9)]), ordered=True)


def test_busiest_hours_report_preserves_clean_trips_view(spark, report):
    report("sql_revenue_by_borough_category", [{}])
    report("sql_busiest_hours", [{}])
    assert {"pickup_borough", "pickup_zone"} <= set(spark.table("clean_trips").columns)


def test_ranking_returns_spark_sql_result_with_broadcast_disabled(
    spark, report, monkeypatch
):
    original_sql, sql_results = spark.sql, []

    def sql_spy(*args, **kwargs):
        sql_results.append(original_sql(*args, **kwargs))
        return sql_results[-1]

    monkeypatch.setattr(spark, "sql", sql_spy)
    with overridden(spark, {BROADCAST_LIMIT: "0"}):
        ranked_df = report("sql_rank_in_borough", [{}, {}, {"total_amount": 1.0}])
    assert ranked_df is sql_results[-1]
    assert_rows(ranked_df.select("rank_in_borough"), [(1,), (1,), (3,)])
