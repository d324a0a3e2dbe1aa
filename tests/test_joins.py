"""Tests that joins broadcast only tables measured to fit the size limit and otherwise salt hot keys."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tallyhouse.census.records import with_age_category
from tallyhouse.operators.joins import (
    fits_broadcast,
    join_lookup,
    join_per_key,
    require_unique_key,
)
from tallyhouse.settings import BROADCAST_LIMIT, overridden
from tallyhouse.sources.tables import CENSUS, create_literal_df
from tests.helpers import assert_rows, get_physical_plan, collect_rows

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def _get_broadcast_columns(df):
    """Return the column names of each broadcast table in the physical plan."""
    inputs = re.findall(
        r"^\(\d+\) BroadcastExchange\nInput (.*)", get_physical_plan(df), re.MULTILINE
    )
    return [re.findall(r"(\w+)#", columns) for columns in inputs]


@pytest.mark.parametrize(
    "value",
    [
        "repeat('x', 4000)",
        "sequence(1, 500)",
        "named_struct('a', array(repeat('x', 4000)))",
        "map(1, repeat('x', 4000))",
    ],
)
def test_fits_broadcast_measures_variable_length_values(spark, value):
    df = spark.range(1).selectExpr(f"{value} AS value")
    with overridden(spark, {BROADCAST_LIMIT: "3000"}):
        assert not fits_broadcast(df)
    with overridden(spark, {BROADCAST_LIMIT: "5000"}):
        assert fits_broadcast(df)


def test_fits_broadcast_measures_all_rows(spark):
    df = spark.range(5000).selectExpr("repeat('x', if(id = 4999, 500000, 0)) AS value")
    with overridden(spark, {BROADCAST_LIMIT: "400000"}):
        assert not fits_broadcast(df)
        assert fits_broadcast(df.where("value = ''"))


@pytest.mark.parametrize(
    "small, limit, broadcast",
    [
        (True, "100000", [["id", "category"]]),
        (True, "10", [["_right_id", "_salts"]] * 2),
        (False, "100000", []),
    ],
)
def test_lookup_is_broadcast_only_if_marked_small_and_within_limit(
    spark, awkward_dir, small, limit, broadcast
):
    census_df = CENSUS.read(spark, awkward_dir)
    expected = collect_rows(with_age_category(census_df))
    with overridden(spark, {BROADCAST_LIMIT: limit, **NO_AUTOMATIC_BROADCAST}):
        joined_df = with_age_category(census_df, small=small)
        assert _get_broadcast_columns(joined_df) == broadcast
        assert_rows(joined_df, expected)


@pytest.mark.parametrize("limit", ["0", "100000"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_broadcast_and_salted_joins_return_same_rows(spark, how, limit):
    keys = [1] * 50 + [None] * 30 + [2, 3] + [4] * 30
    names = {1: "hot", None: "null", 2: "rare", 9: "unused"}
    df = create_literal_df(spark, [(key,) for key in keys], "key int")
    with overridden(spark, {BROADCAST_LIMIT: limit}):
        joined_df = join_per_key(
            df,
            create_literal_df(spark, names.items(), "key int, name string"),
            ["key"],
            how,
        )
    assert_rows(
        joined_df,
        [(key, names.get(key)) for key in keys if how == "left" or key in names],
    )


def test_salting_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(0, 60_000, 1, 16).select(
        when(col("id") % 2 == 0, -1).otherwise(col("id")).alias("key")
    )
    lookup_df = spark.range(-1, 60_000).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    with overridden(
        spark,
        {
            BROADCAST_LIMIT: "0",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        joined_pdf = (
            join_per_key(df, lookup_df, ["key"])
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert len(joined_pdf) == 60_000
    assert (joined_pdf.double == joined_pdf.key * 2).all()
    assert joined_pdf.groupby("task").size().max() < 20_000


def test_require_unique_key_rejects_duplicates_but_ignores_nulls(spark):
    require_unique_key(
        create_literal_df(spark, [(1,), (None,), (None,)], "key int"), "key"
    )
    with pytest.raises(ValueError, match=r"key, such as \[7\]"):
        require_unique_key(
            create_literal_df(spark, [(1,), (7,), (7,)], "key int"), "key"
        )


@pytest.mark.parametrize("small, limit", [(True, "100000"), (True, "0"), (False, "0")])
def test_lookup_join_does_not_match_null_keys(spark, small, limit):
    df = create_literal_df(
        spark, [("a", 1), ("b", None), ("c", 3)], "name string, key int"
    )
    lookup_df = create_literal_df(
        spark, [(1, "one"), (None, "none"), (None, "none")], "key int, found string"
    )
    with overridden(spark, {BROADCAST_LIMIT: limit}):
        joined_df = join_lookup(df, lookup_df, "key", "left", small=small)
    assert_rows(joined_df, [("a", 1, "one"), ("b", None, None), ("c", 3, None)])
