"""Process several categorical columns at once in long format: one row per record and column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, count, desc

from tallyhouse.operators.running_totals import with_row_number


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``category``, with ``keep`` as the identifier columns."""
    return df.unpivot(list(keep), list(columns), "column_name", "category")


def frequency_order() -> list[Column]:
    """Return the sort order for category indices: descending frequency, with ties broken by code point."""
    return [desc("num_records"), asc("category")]


def category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign zero-based indices to each column's non-null values, in ``frequency_order``.

    All columns are counted in a single pass and may have any cardinality.
    """
    counts = (
        unpivot_categories(df, columns)
        .filter(col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(count("*").alias("num_records"))
    )
    return with_row_number(counts, ["column_name"], frequency_order(), "category_index")
