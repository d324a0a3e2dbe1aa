"""Tests for running totals, top-N ranking, dataset splits, validation and caching."""

import math
from itertools import accumulate

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from tallyhouse.operators.caching import held
from tallyhouse.operators.categories import category_index
from tallyhouse.operators.quality import filter_positive, reject_non_positive
from tallyhouse.operators.ranking import top_n_with_ties
from tallyhouse.operators.running_totals import (
    bucket_by_descending_value,
    quantile_cuts,
    with_running_totals,
    bucket_by_sort_order,
)
from tallyhouse.operators.splits import split_sizes, with_split
from tallyhouse.plans.census_profiles import train_test_split
from tallyhouse.plans.trip_inputs import load_enriched
from tallyhouse.settings import overridden
from tallyhouse.sources.tables import CENSUS, TRIPS, ZONES, create_literal_df
from tallyhouse.trips.suite import report_suite
from tests.helpers import assert_rows, is_cache_empty, get_physical_plan, collect_rows


@pytest.mark.parametrize(
    "mark",
    [
        lambda df: bucket_by_descending_value(df, "id", quantile_cuts(df, "id")),
        lambda df: bucket_by_sort_order(df, ["group"], [desc("id")]),
    ],
)
def test_running_totals_accumulate_across_buckets(spark, mark, many_partitions):
    df = spark.range(600).selectExpr(
        "id", "nullif(least(id % 5, 1), 1) AS group", "id % 7 AS amount"
    )
    bucketed_df = mark(df)
    assert bucketed_df.groupBy("_stretch").count().agg(F.max("count")).first()[0] < 150

    expected = []
    for group in (0, None):
        group_rows = [row for row in reversed(df.collect()) if row.group == group]
        running_sums = list(accumulate(row.amount for row in group_rows))
        expected += [
            (*row, running_sum, running_sums[-1])
            for row, running_sum in zip(group_rows, running_sums)
        ]
    totals_df = with_running_totals(bucketed_df, ["group"], [desc("id")], ["amount"])
    assert_rows(
        totals_df.select(*df.columns, "amount_so_far", "amount_total"), expected
    )


def test_category_index_is_contiguous_for_all_distinct_values(spark, many_partitions):
    index_df = category_index(
        spark.range(3000).selectExpr("format_string('%04d', id) AS code"), ["code"]
    )
    assert_rows(index_df, [("code", f"{i:04d}", 1, i) for i in range(3000)])


@pytest.mark.parametrize(
    "count, expected",
    [(1, [1]), (2, [1, 2, 2, 2]), (5, [1, 2, 2, 2, 5]), (9, [1, 2, 2, 2, 5, 6])],
)
def test_top_n_includes_all_ties_at_cutoff(spark, count, expected):
    df = create_literal_df(
        spark, [(value,) for value in (5, 9, 5, 1, 5, 3)], "value int"
    )
    assert (
        sorted(
            row.rank for row in top_n_with_ties(df, "value", count, "rank").collect()
        )
        == expected
    )


def test_split_ratio_holds_overall_by_income_and_by_id_range(spark, large_dir):
    records = (
        train_test_split(spark, large_dir)
        .join(CENSUS.read(spark, large_dir), "record_id")
        .toPandas()
    )
    id_range_groups = records.groupby(records.record_id < records.record_id.median())
    for _, group in [
        (None, records),
        *records.groupby(records.income.map(repr)),
        *id_range_groups,
    ]:
        assert abs((group.split == "train").sum() - 0.8 * len(group)) <= 2 * math.sqrt(
            len(group)
        )


def test_split_depends_on_key_and_seed_but_not_on_partitioning(spark):
    df = spark.range(-1000, 1000)
    baseline_rows = collect_rows(with_split(df, "id"))
    assert_rows(
        with_split(df.repartition(5).sortWithinPartitions(desc("id")), "id"),
        baseline_rows,
    )
    assert collect_rows(with_split(df, "id", seed=7)) != baseline_rows


def test_split_accepts_custom_fractions_that_sum_to_one(spark):
    sizes = split_sizes(
        with_split(spark.range(10_000), "id", {"fit": 0.6, "tune": 0.3, "check": 0.1})
    )
    assert sizes == pytest.approx({"fit": 6000, "tune": 3000, "check": 1000}, abs=200)
    with pytest.raises(ValueError, match="add up to 1"):
        with_split(spark.range(1), "id", {"train": 0.8, "test": 0.3})


@pytest.mark.parametrize("columns", [["tip_amount", "vendorid"], []])
def test_union_of_valid_and_rejected_rows_equals_input(spark, awkward_dir, columns):
    trips_df = TRIPS.read(spark, awkward_dir)
    rejected_df = reject_non_positive(trips_df, columns).drop("failed_checks")
    assert_rows(
        filter_positive(trips_df, columns).union(rejected_df), collect_rows(trips_df)
    )


def test_report_suite_reads_from_cache_and_unpersists_on_failure(spark, tiny_dir):
    suite = report_suite(load_enriched(spark, tiny_dir), ZONES.read(spark, tiny_dir))
    with pytest.raises(ZeroDivisionError), suite as reports:
        assert all(
            "InMemoryTableScan" in get_physical_plan(report)
            for report in reports.values()
        )
        reports["hour"].count() / 0
    assert is_cache_empty(spark)


def test_nested_cache_context_preserves_outer_cache(spark):
    with held(spark.range(5), StorageLevel.DISK_ONLY) as outer_df:
        with held(spark.range(5)):
            pass
        assert outer_df.storageLevel == StorageLevel.DISK_ONLY
    assert is_cache_empty(spark)


def test_compact_caching_coalesces_small_aggregate(spark):
    counts_df = spark.range(1000).groupBy(col("id") % 50).count()
    with overridden(spark, {"spark.sql.shuffle.partitions": "300"}), held(
        counts_df, compact=True
    ):
        assert counts_df.count() == 50
        assert counts_df.select(spark_partition_id()).distinct().count() == 1
