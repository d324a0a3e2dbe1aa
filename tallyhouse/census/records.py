"""Column definitions, preprocessing and validation for census records."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.quality import trim_string_columns
from tallyhouse.sources.csv_lines import validate_unquoted_lines
from tallyhouse.sources.tables import CENSUS_SCHEMA, create_literal_df

HIGH_INCOME = ">50K"
AGE_CATEGORIES = 100

_FIELD_TYPES = dict(field.split() for field in CENSUS_SCHEMA.split(", "))
FIELD_NAMES = tuple(_FIELD_TYPES)
CATEGORY_COLUMNS = tuple(
    name
    for name, dtype in _FIELD_TYPES.items()
    if dtype == "string" and name != "income"
)
NUMERIC_COLUMNS = tuple(name for name, dtype in _FIELD_TYPES.items() if dtype == "int")


def with_label(trimmed_df: DataFrame) -> DataFrame:
    """Add ``label``: 1 if income is exactly '>50K', null if it is null, else 0."""
    return trimmed_df.withColumn("label", (col("income") == HIGH_INCOME).cast("int"))


def prepare(census_df: DataFrame) -> DataFrame:
    """Trim all string columns and add the label."""
    return with_label(trim_string_columns(census_df))


def parse_and_validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse headerless CSV lines against the 15-field census schema, adding a validation result to each."""
    return validate_unquoted_lines(lines_df, CENSUS_SCHEMA)


def is_complete() -> Column:
    """Return whether all numeric fields are non-null, as required to build a feature vector."""
    return reduce(operator.and_, (col(name).isNotNull() for name in NUMERIC_COLUMNS))


def is_usable() -> Column:
    """Return whether income and all numeric fields are non-null, as required for training."""
    return is_complete() & col("income").isNotNull()


def with_age_category(df: DataFrame, *, small: bool = True) -> DataFrame:
    """Add the join key ``id`` (``age % 100``) and its ``category`` from a lookup table of ids 0 to 99.

    Records with a null age or a negative remainder have no match and are dropped.
    """
    lookup_df = create_literal_df(
        df.sparkSession,
        (
            (category_id, f"category_{category_id}")
            for category_id in range(AGE_CATEGORIES)
        ),
        "id bigint, category string",
    )
    keyed_df = df.withColumn("id", col("age").cast("bigint") % AGE_CATEGORIES)
    return join_lookup(keyed_df, lookup_df, "id", small=small)
