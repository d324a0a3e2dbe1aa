"""Tests that each query with reference SQL matches its rows, column types and ordering."""

import re

import pyarrow as pa
import pytest

from tallyhouse.plans import catalog, get_reference_sql
from tallyhouse.settings import BROADCAST_LIMIT, overridden
from tests.helpers import assert_rows, is_cache_empty, run_sql

QUERIES = {name: query for name, query in catalog().items() if get_reference_sql(query)}
JOIN_QUERIES = [
    "borough_category_summary",
    "borough_flows",
    "fare_against_route_average",
    "top_trips_per_borough",
    "sql_rank_in_borough",
    "age_category_join",
    "one_hot_encoding",
    "scaled_features",
    "stream_clean_trips",
]


def _get_column_types(table):
    return [
        (
            field.name,
            field.type.value_type if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _assert_query_matches_sql(spark, name, data_dir):
    reference_sql = get_reference_sql(QUERIES[name])
    expected = run_sql(reference_sql, data_dir)
    actual = QUERIES[name](spark, data_dir)
    assert _get_column_types(actual.limit(0).toArrow()) == _get_column_types(expected)
    assert_rows(
        actual,
        expected,
        ordered=bool(re.search(r"^ORDER BY", reference_sql, re.MULTILINE)),
        cent_columns=re.findall(r", 2\) AS (\w+)", reference_sql),
    )
    assert is_cache_empty(spark)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_sql(spark, request, data, name):
    _assert_query_matches_sql(spark, name, request.getfixturevalue(data))


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_query_matches_sql_with_broadcast_disabled(spark, awkward_dir, name):
    with overridden(
        spark, {BROADCAST_LIMIT: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        _assert_query_matches_sql(spark, name, awkward_dir)
