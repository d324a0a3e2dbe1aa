"""Prepare, profile and split the census records."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.census import profiles
from tallyhouse.census.records import (
    CATEGORY_COLUMNS,
    FIELD_NAMES,
    prepare,
    with_age_category,
)
from tallyhouse.operators.quality import missing_value_profile
from tallyhouse.operators.splits import split_sizes, with_split
from tallyhouse.sources.tables import CENSUS

log = logging.getLogger(__name__)

_TRIMMED = ", ".join(
    f"trim({name}, ' ') AS {name}" for name in (*CATEGORY_COLUMNS, "income")
)

LABEL_SQL = "(trim(income, ' ') = '>50K')::INT"

CATEGORY_VALUES_SQL = f"""
unnest({list(CATEGORY_COLUMNS)}) AS column_name, trim(unnest([{', '.join(CATEGORY_COLUMNS)}]), ' ') AS category
"""


def census_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim every string column of the census and add the income label.

    Padding would split one category into several. Only spaces are trimmed; tabs, case and '?' are
    preserved, and blank strings become empty rather than null.
    """
    return prepare(CENSUS.read_as_stored(spark, data_dir))


CENSUS_TRIMMED_SQL = f"SELECT * REPLACE ({_TRIMMED}), {LABEL_SQL} AS label FROM census"


def census_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank and unanswered values of each census field.

    The three are counted separately because a null numeric value excludes a record from training,
    whereas blank strings and '?' become categories of their own.
    """
    return missing_value_profile(CENSUS.read(spark, data_dir).drop("record_id"))


CENSUS_MISSING_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_count,
           count(*) FILTER (trim({name}::VARCHAR, ' ') = '') AS blank_count,
           count(*) FILTER (trim({name}::VARCHAR, ' ') = '?') AS unanswered_count
    FROM census
    """ for name in FIELD_NAMES)


def income_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the income label distribution to show class imbalance.

    The majority class's share is the baseline accuracy of always predicting that label. Records without
    an income form a null class.
    """
    return profiles.class_distribution(prepare(CENSUS.read(spark, data_dir)))


INCOME_CLASS_DISTRIBUTION_SQL = f"""
SELECT {LABEL_SQL} AS label, count(*) AS num_records, round(count(*) / sum(count(*)) OVER () * 100, 2) AS percentage
FROM census
GROUP BY label
"""


def income_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of high earners for each value of each categorical column.

    This shows which categories are predictive before any model is trained. Rates are unweighted and
    exclude records without an income.
    """
    return profiles.income_rate_by_category(prepare(CENSUS.read(spark, data_dir)))


INCOME_RATE_BY_CATEGORY_SQL = f"""
SELECT column_name, category, count(*) AS num_records, sum(label)::BIGINT AS num_high, avg(label) AS high_rate
FROM (SELECT {CATEGORY_VALUES_SQL}, {LABEL_SQL} AS label FROM census WHERE income IS NOT NULL)
GROUP BY ALL
"""


def age_category_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join census records to a small static lookup table of age categories.

    The join key is ``age % 100``, so records with a null age or a negative remainder have no match and
    are dropped. Logs the number of joined records.
    """
    joined_df = with_age_category(prepare(CENSUS.read(spark, data_dir))).select(
        "record_id", "id", "category", "label"
    )
    if log.isEnabledFor(logging.INFO):
        log.info("%d records found an age category", joined_df.count())
    return joined_df


AGE_CATEGORY_JOIN_SQL = f"""
SELECT record_id, (age % 100)::BIGINT AS id, 'category_' || id AS category, {LABEL_SQL} AS label
FROM census
WHERE age % 100 >= 0
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the census records 80/20, reproducibly across row orders and file layouts.

    A record's split depends only on its ID and the seed, so the assignment is stable as the table
    grows.
    """
    split_df = with_split(CENSUS.read(spark, data_dir).select("record_id"), "record_id")
    if log.isEnabledFor(logging.INFO):
        log.info("split sizes: %s", split_sizes(split_df))
    return split_df
