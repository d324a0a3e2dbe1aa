"""Test tree reduction and distribution of results to workers in cases the sample tables do not cover."""

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tallyhouse.jobs.gradients import sum_gradients
from tallyhouse.operators import collectives
from tallyhouse.sources.tables import GRADIENTS, create_literal_df
from tests.helpers import assert_rows, collect_rows


def _create_single_round_gradients(spark, vectors):
    return create_literal_df(
        spark,
        [(1, worker, list(vector)) for worker, vector in enumerate(vectors)],
        GRADIENTS.schema,
    )


@pytest.mark.parametrize("fan_in, segment_length", [(2, 1), (3, 4), (9, 7), (64, 2048)])
def test_reduction_matches_numpy_for_any_tree_shape(spark, fan_in, segment_length):
    vectors = np.random.default_rng(3).normal(size=(9, 7))
    reduce_ops = {
        "sum": collectives.SUM,
        "min": collectives.MIN,
        "max": collectives.MAX,
        "mean": collectives.MEAN,
        "prod": collectives.ReduceOp(lambda left, right: left * right),
    }
    gradients_df = _create_single_round_gradients(spark, vectors)
    reduced_df = collectives.reduce_rounds(
        gradients_df.union(gradients_df),
        reduce_ops,
        fan_in=fan_in,
        segment_length=segment_length,
    )
    assert_rows(
        reduced_df,
        [
            (
                1,
                True,
                9,
                *(getattr(vectors, name)(axis=0).tolist() for name in reduce_ops),
            )
        ],
    )


def test_reduction_is_bitwise_identical_regardless_of_input_order(spark):
    rng = np.random.default_rng(4)
    gradients_df = _create_single_round_gradients(
        spark, rng.normal(size=(150, 3)) * 10.0 ** rng.integers(-9, 9, (150, 3))
    )
    shuffled_df = gradients_df.repartition(7).sortWithinPartitions(desc("worker"))
    expected, actual = (
        collect_rows(collectives.reduce_rounds(df, {"sum": collectives.SUM}))
        for df in (gradients_df, shuffled_df)
    )
    assert expected == actual


def test_round_with_many_workers_is_distributed_across_tasks(spark, many_partitions):
    num_workers = 5 * collectives.WORKER_GROUP_SIZE + 1
    gradients_df = spark.range(num_workers).selectExpr(
        "1L AS round_id", "int(id) AS worker", "array(1D, id) AS gradient"
    )
    expected_total = [num_workers, num_workers * (num_workers - 1) / 2]
    reduced_df = collectives.reduce_rounds(gradients_df, {"total": collectives.SUM})

    replicated_rows = (
        collectives.replicate_to_workers(reduced_df, gradients_df)
        .select("worker", "total", spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in replicated_rows) == [
        (worker, expected_total) for worker in range(num_workers)
    ]
    assert len({row[2] for row in replicated_rows}) > 2

    chunks = sorted(
        collectives.split_into_chunks(reduced_df, "total", "piece")
        .select("chunk", "piece")
        .collect()
    )
    assert chunks == [(chunk, []) for chunk in range(num_workers - 1)] + [
        (num_workers - 1, expected_total)
    ]


def test_sum_gradients_reports_exactly_the_invalid_rounds(spark, awkward_dir, tmp_path):
    rejected_df = sum_gradients(
        spark, GRADIENTS.location(awkward_dir), str(tmp_path / "sums")
    ).refused
    invalid_df = collectives.audit_rounds(GRADIENTS.read(spark, awkward_dir)).filter(
        "NOT is_sound"
    )
    assert rejected_df.count() == 7
    assert_rows(rejected_df, collect_rows(invalid_df.select("round_id", "num_workers")))
