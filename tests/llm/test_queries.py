"""Test that text queries match their reference SQL and that Spark-native operators need no Python workers."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.udf import UserDefinedFunction

from tallyhouse.llm import queries
from tallyhouse.plans import get_reference_sql
from tests.helpers import assert_rows, run_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.benchmark_contamination,
        queries.deduplicated_lines,
    ],
)
def test_query_matches_sql(spark, sample_dir, query):
    expected = run_sql(get_reference_sql(query), sample_dir)
    actual = query(spark, sample_dir)
    assert actual.columns == expected.column_names
    assert_rows(actual, expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.sanitised_personal_data,
        queries.hilbert_shards,
        queries.deduplicated_lines,
    ],
)
def test_query_needs_no_python_workers(spark, tiny_dir, monkeypatch, query):
    monkeypatch.setattr(UserDefinedFunction, "__init__", None)
    monkeypatch.setattr(DataFrame, "rdd", None)
    assert (
        query(spark, tiny_dir).count()
        == spark.read.parquet(f"{tiny_dir}/documents.parquet").count()
    )
