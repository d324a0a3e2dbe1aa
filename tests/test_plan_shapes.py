"""Tests for physical plan properties that determine query scalability."""

import re

import pytest

from tallyhouse.plans import catalog
from tallyhouse.settings import overridden
from tallyhouse.trips.cleaning import POSITIVE_COLUMNS
from tests.helpers import get_physical_plan


@pytest.fixture
def plan(spark, tiny_dir):
    """Return a function that gets a named query's physical plan with automatic broadcast joins disabled."""

    def explain(name):
        with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return get_physical_plan(catalog()[name](spark, tiny_dir))

    return explain


def _count_shuffles(plan_text):
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def test_validity_filters_are_pushed_down_and_unused_columns_are_pruned(plan):
    plan_text = plan("hourly_demand")
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*)\]", plan_text)
    # Pushing down a comparison on a double column could skip NaN values, which are valid.
    null_checks = {f"IsNotNull({column})" for column in POSITIVE_COLUMNS}
    assert set(pushed_filters.split(", ")) == {
        *null_checks,
        "GreaterThan(passenger_count,0)",
    }
    assert "tip_amount" not in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "valid_trips",
        "enriched_trips",
        "fare_tiers",
        "fare_against_route_average",
        "census_prepare_job",
        "age_category_join",
        "train_test_split",
        "one_hot_encoding",
        "scaled_features",
        "generate_labelled_features",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan, name):
    plan_text = plan(name)
    assert _count_shuffles(plan_text) == 0
    assert "Python" not in plan_text


@pytest.mark.parametrize("name", ["borough_flows", "sql_borough_total_above_fare"])
def test_reports_with_trip_level_joins_broadcast_zones_and_shuffle_only_partial_sums(
    plan, name
):
    plan_text = plan(name)
    assert "BroadcastHashJoin LeftOuter BuildRight" in plan_text
    assert "partial_sum(total_amount" in plan_text
    assert _count_shuffles(plan_text) <= 2


@pytest.mark.parametrize(
    "name",
    [
        "borough_category_summary",
        "revenue_by_borough",
        "avg_fare_pivot",
        "borough_total_above_fare",
        "fare_tier_share_by_borough",
        "top_zones_per_borough",
    ],
)
def test_borough_reports_aggregate_trips_before_any_join_or_shuffle(plan, name):
    before_first_sum, _ = plan(name).split("partial_sum(", maxsplit=1)
    operators = re.findall(r"^\(\d+\) (\w+)", before_first_sum, re.MULTILINE)
    assert operators[-1] == "HashAggregate"
    assert set(operators[:-1]) <= {"Scan", "Filter", "Project", "Generate"}


@pytest.mark.parametrize("name", ["sql_rank_in_borough", "top_trips_per_borough"])
def test_ranking_avoids_window_over_trip_rows(plan, name):
    windows = [
        node
        for node in plan(name).split("\n\n")
        if re.match(r"\(\d+\) Window", node.strip())
    ]
    assert not any("trip_distance" in node for node in windows)


@pytest.mark.parametrize(
    "name",
    [
        "roc_pr_curve",
        "auc_roc_exact",
        "trips_without_zone",
        "income_class_distribution",
    ],
)
def test_shared_aggregate_reuses_exchange(spark, tiny_dir, name):
    df = catalog()[name](spark, tiny_dir)
    df.collect()
    assert "ReusedExchange" in get_physical_plan(df)


def test_fare_tier_agreement_evaluates_both_python_udfs(plan):
    assert (
        len(
            re.findall(
                r"^\(\d+\) ArrowEvalPython", plan("fare_tier_agreement"), re.MULTILINE
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "census_prepare_job",
        "enriched_trips",
        "scaled_features",
        "generate_labelled_features",
        "auc_binned",
    ],
)
def test_codegen_methods_stay_within_jit_size_limit(spark, tiny_dir, name):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        sizes = re.findall(
            r"maxMethodCodeSize:(\d+)",
            get_physical_plan(catalog()[name](spark, tiny_dir), "codegen"),
        )
    # HotSpot does not JIT-compile methods over 8,000 bytes, so they run several times slower.
    assert 0 < max(map(int, sizes)) <= 8000
