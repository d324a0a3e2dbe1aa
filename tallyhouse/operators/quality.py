"""Data quality checks and profiling. Each runs in a single pass and shuffles only counts."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    trim,
    when,
)

from tallyhouse.functions.numeric import exceeds, percent


def all_positive(columns: Sequence[str]) -> Column:
    """Build a predicate that all columns are greater than 0. NaN passes; a null yields null or false."""
    return reduce(operator.and_, (col(name) > 0 for name in columns), lit(True))


def filter_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows that satisfy ``all_positive``, using a filter that is safe for predicate pushdown."""
    dtypes = df.select(*columns).dtypes
    predicates = [
        exceeds(name, 0) if data_type in ("float", "double") else col(name) > 0
        for name, data_type in dtypes
    ]
    return df.filter(reduce(operator.and_, predicates, lit(True)))


def reject_non_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows that ``filter_positive`` drops, with the failing columns listed in ``failed_checks``."""
    failures = {name: col(name).isNull() | (col(name) <= 0) for name in columns}
    failed_checks = concat_ws(
        ",", *(when(failed, name) for name, failed in failures.items())
    )
    return df.filter(reduce(operator.or_, failures.values(), lit(False))).withColumn(
        "failed_checks", failed_checks
    )


def count_valid(
    df: DataFrame, is_valid: Column, group_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Count ``original_rows`` and ``valid_rows`` per group, or for the whole table by default."""
    return df.groupBy(*group_cols).agg(
        count("*").alias("original_rows"), count_if(is_valid).alias("valid_rows")
    )


def with_removal_stats(counts_df: DataFrame, decimals: int | None = None) -> DataFrame:
    """Add ``removed_rows`` and ``removed_pct`` to the output of ``count_valid``."""
    removed_rows = col("original_rows") - col("valid_rows")
    removed_pct = percent(removed_rows, "original_rows")
    return counts_df.withColumns(
        {
            "removed_rows": removed_rows,
            "removed_pct": (
                removed_pct if decimals is None else F.round(removed_pct, decimals)
            ),
        }
    )


def null_counts(columns: Sequence[str]) -> list[Column]:
    """Build a null-count aggregate for each column, aliased to its name. NaN does not count as null."""
    return [count_if(isnull(name)).alias(name) for name in columns]


def null_profile(df: DataFrame) -> DataFrame:
    """Return one row with ``total_rows`` and the null count of each column."""
    return df.agg(count("*").alias("total_rows"), *null_counts(df.columns))


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of all string columns."""
    return [name for name, data_type in df.dtypes if data_type == "string"]


def trim_string_columns(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces (U+0020 only) from every string column."""
    return df.withColumns({name: trim(name) for name in get_string_columns(df)})


def missing_value_profile(df: DataFrame, unanswered_marker: str = "?") -> DataFrame:
    """Return one row per column, counting nulls and values that trim to empty or ``unanswered_marker``."""
    string_cols = get_string_columns(df)

    def count_matches(name: str, value: str) -> Column:
        return (
            count_if(trim(name) == value)
            if name in string_cols
            else lit(0).cast("bigint")
        )

    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(isnull(name)).alias("null_count"),
            count_matches(name, "").alias("blank_count"),
            count_matches(name, unanswered_marker).alias("unanswered_count"),
        )
        for name in df.columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
