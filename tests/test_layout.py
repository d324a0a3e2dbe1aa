"""Tests that repartitioning preserves rows and that partition statistics are accurate."""

import pytest
from pyspark.sql.functions import col, lit, when

from tallyhouse.operators import layout
from tallyhouse.operators.caching import held
from tallyhouse.plans import layouts
from tallyhouse.plans.trip_inputs import WITH_CLEAN_SQL, load_clean
from tests.helpers import assert_rows, get_physical_plan, collect_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _count_trips_per_borough(data_dir):
    return run_sql(
        f"{WITH_CLEAN_SQL} SELECT pickup_borough, count(*) FROM clean GROUP BY 1",
        data_dir,
    )


def test_grouping_puts_each_borough_in_one_partition(spark, data_dir):
    report = layouts.trips_grouped_by_borough(spark, data_dir)
    assert_rows(
        report.filter(col("partition_id").between(0, 49)).drop("partition_id"),
        _count_trips_per_borough(data_dir),
    )


def test_clustering_preserves_trip_counts(spark, data_dir):
    report = layouts.trips_clustered_by_borough(spark, data_dir)
    assert_rows(
        report.groupBy("pickup_borough").sum("num_trips"),
        _count_trips_per_borough(data_dir),
    )


@pytest.mark.parametrize("source_partitions, spread_by", [(1, ["id"]), (20, [])])
def test_clustering_splits_only_hot_keys(spark, source_partitions, spread_by):
    df = spark.range(0, 200_000, 1, source_partitions).withColumn(
        "key", when(col("id") % 1000 == 0, 1)
    )
    row_counts = layout.count_rows_per_partition(
        layout.cluster_by_key(df, "key", 10, spread_by), "key"
    ).collect()
    assert [row.num_rows for row in row_counts if row.key == 1] == [200]
    assert [row.num_rows for row in row_counts if row.key is None] == pytest.approx(
        [19_980] * 10, rel=0.05
    )


def test_rebalanced_census_has_even_partition_sizes(spark, data_dir):
    ((total,),) = collect_rows(run_sql("SELECT count(*) FROM census", data_dir))
    rows = layouts.census_rebalanced(spark, data_dir).collect()
    assert [row[:2] for row in rows] == [(count, total) for count in (1, 2, 4, 8, 16)]
    for row in rows:
        assert (
            row.max_rows - 3
            <= row.min_rows
            <= total / row.num_partitions
            <= row.max_rows
        )


@pytest.mark.parametrize("partitions", [1, 16])
def test_caching_preserves_partition_count(spark, partitions):
    with held(
        layout.repartition_round_robin(spark.range(100), partitions)
    ) as cached_df:
        cached_df.count()
        assert layout.partition_count(cached_df.select("id")) == partitions


def test_partition_size_summary_includes_empty_partitions(spark):
    assert collect_rows(
        layout.summarise_partition_sizes(
            layout.repartition_round_robin(spark.range(0, 3, 1, 1), 8), 8
        )
    ) == [(8, 3, 0, 1)]


def test_compaction_preserves_trip_count_and_revenue(spark, data_dir):
    report = layouts.trips_compacted(spark, data_dir)
    partitions_before, partitions_after = report.first()[:2]
    assert partitions_after == min(4, partitions_before)
    expected = run_sql(
        f"{WITH_CLEAN_SQL} SELECT count(*), sum(total_amount) FROM valid", data_dir
    )
    assert_rows(report.select("num_trips", "total_revenue"), expected)


@pytest.mark.parametrize("before, after", [(9, 4), (2, 2)])
def test_compaction_never_adds_partitions_or_shuffles(spark, before, after):
    compacted_df = layout.compact(spark.range(0, 90, 1, before), 4)
    assert layout.partition_count(compacted_df) == after
    assert "Exchange" not in get_physical_plan(compacted_df)


def test_partition_row_counts_match_rdd_partition_sizes(spark, data_dir):
    sizes = load_clean(spark, data_dir).select(lit(1)).rdd.glom().map(len).collect()
    assert_rows(
        layouts.partition_row_counts(spark, data_dir).select(
            "partition_id", "num_trips"
        ),
        enumerate(sizes),
    )


def test_skew_is_relative_to_mean_partition_size(spark):
    df = spark.range(0, 30, 1, 3).filter("id < 15")
    assert_rows(
        layout.compute_partition_skew(df),
        [(0, 10, 2 / 3, 2.0), (1, 5, 1 / 3, 1.0), (2, 0, 0.0, 0.0)],
    )


@pytest.mark.parametrize(
    "size, source_partitions", [(1001, 1), (20_000, 1), (20_000, 37)]
)
def test_repartition_by_size_scales_partition_count_with_row_count(
    spark, size, source_partitions
):
    df, partitions = layout.repartition_by_size(
        spark.range(0, size, 1, source_partitions).select(lit("same")), 1000
    )
    sizes = [row.num_rows for row in layout.count_rows_per_partition(df).collect()]
    assert partitions == -(-size // 1000) and sum(sizes) == size
    assert sizes == pytest.approx([size / partitions] * partitions, rel=0.05)


def test_repartition_by_size_preserves_census_records(spark, data_dir):
    partitioned_df = layouts.census_sized_partitions(spark, data_dir)
    in_range_df = partitioned_df.filter("partition_id < num_partitions").drop(
        "num_partitions", "partition_id"
    )
    assert_rows(in_range_df, run_sql("SELECT * FROM census", data_dir))
