"""Tests that compare approximate trip reports with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col

from tallyhouse.operators import sketches
from tallyhouse.plans import trip_reports
from tallyhouse.plans.trip_inputs import WITH_CLEAN_SQL, load_valid
from tallyhouse.trips.routes import routes_per_day
from tests.helpers import assert_rows, collect_rows, run_sql


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_fare_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = "SELECT pickup_borough, list_sort(list(fare_amount)) FROM clean WHERE NOT isnan(fare_amount) GROUP BY 1"
    fares = dict(collect_rows(run_sql(f"{WITH_CLEAN_SQL} {sql}", data_dir)))
    rows = trip_reports.approx_fare_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (name, pct) for name in sorted(fares) for pct in (25, 50, 75, 95, 99)
    ]
    for borough, percentile, num_trips, fare in rows:
        min_rank = bisect_left(fares[borough], fare) + 1
        max_rank = bisect_right(fares[borough], fare)
        tolerance = 0.001 * num_trips + 1
        assert num_trips == len(fares[borough])
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance <= num_trips * percentile / 100 <= max_rank + tolerance
        )


def test_approx_distinct_routes_are_within_tolerance(spark, data_dir):
    sql = """
        SELECT tpep_pickup_datetime::DATE, count(*), count(DISTINCT pulocationid || '>' || dolocationid)
        FROM valid GROUP BY 1
    """
    exact = {
        day: counts
        for day, *counts in collect_rows(run_sql(f"{WITH_CLEAN_SQL} {sql}", data_dir))
    }
    actual = {
        day: counts
        for day, *counts in trip_reports.approx_distinct_routes(
            spark, data_dir
        ).collect()
    }
    assert actual == {
        day: [trips, pytest.approx(routes, rel=0.03, abs=1)]
        for day, (trips, routes) in exact.items()
    }


def test_route_estimates_are_unaffected_by_duplicates_and_partitioning(
    spark, large_dir
):
    valid_df = load_valid(spark, large_dir)
    expected = collect_rows(routes_per_day(valid_df.coalesce(1)).drop("num_trips"))
    assert_rows(
        routes_per_day(valid_df.union(valid_df).repartition(5)).drop("num_trips"),
        expected,
    )


def test_two_stage_merge_preserves_sketch_accuracy(spark, monkeypatch):
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", 5)
    count = 2_000_000
    probabilities = [0.01, 0.25, 0.5, 0.99]
    df = spark.range(0, count, 1, 24).select((col("id") * 7919 % count).alias("value"))
    assert sketches.approx_quantiles(df, [], "value", probabilities).collect() == [
        (
            count,
            pytest.approx(
                [count * probability for probability in probabilities],
                abs=0.0004 * count,
            ),
        )
    ]
    assert sketches.approx_distinct(df, [], col("value")).collect() == [
        (count, pytest.approx(count, rel=0.03))
    ]
