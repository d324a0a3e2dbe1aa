"""Exploratory income statistics for prepared census records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.census.records import CATEGORY_COLUMNS
from tallyhouse.functions.numeric import percent
from tallyhouse.operators.categories import unpivot_categories


def class_distribution(prepared_df: DataFrame) -> DataFrame:
    """Return the record count and percentage for each label, including null."""
    counts_df = prepared_df.groupBy("label").agg(count("*").alias("num_records"))
    total_records = counts_df.agg(F.sum("num_records")).scalar()
    return counts_df.withColumn(
        "percentage", F.round(percent("num_records", total_records), 2)
    )


def income_rate_by_category(prepared_df: DataFrame) -> DataFrame:
    """Compute the high-income rate for each value of every categorical column in a single pass."""
    return (
        unpivot_categories(
            prepared_df.filter(col("label").isNotNull()),
            CATEGORY_COLUMNS,
            keep=["label"],
        )
        .groupBy("column_name", "category")
        .agg(count("*").alias("num_records"), F.sum("label").alias("num_high"))
        .withColumn("high_rate", col("num_high") / col("num_records"))
    )
