"""Census feature engineering steps, each exposed as a query."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.census.income import fit_census_encoding
from tallyhouse.census.records import CATEGORY_COLUMNS, NUMERIC_COLUMNS, is_complete
from tallyhouse.ml.encoding import fit_encoding
from tallyhouse.operators.categories import category_index
from tallyhouse.operators.quality import trim_string_columns
from tallyhouse.plans.census_profiles import CATEGORY_VALUES_SQL
from tallyhouse.sources.tables import CENSUS, CENSUS_INTAKE

log = logging.getLogger(__name__)

_IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in NUMERIC_COLUMNS)

# Unpivot complete records to one row per feature: an active one-hot indicator or a numeric value.
_FEATURE_VALUES_SQL = f"""
    SELECT * FROM (SELECT {{key}}, {CATEGORY_VALUES_SQL}, 1::DOUBLE AS value FROM {{table}} WHERE {_IS_COMPLETE})
    WHERE category IS NOT NULL
    UNION ALL
    SELECT {{key}}, unnest({list(NUMERIC_COLUMNS)}), NULL, unnest([{', '.join(NUMERIC_COLUMNS)}])
    FROM {{table}}
    WHERE {_IS_COMPLETE}
"""

WITH_SLOTS_SQL = f"""
WITH cells AS ({_FEATURE_VALUES_SQL.format(table="census", key="record_id")}), padded AS (
    SELECT column_name, category, count(*) AS num_records,
           list_resize(list(value), (SELECT count(*) FROM census WHERE {_IS_COMPLETE}), 0) AS with_zeros
    FROM cells
    GROUP BY column_name, category
), slots AS (
    SELECT (row_number() OVER (ORDER BY list_position({[*CATEGORY_COLUMNS, *NUMERIC_COLUMNS]}, column_name),
                                        num_records DESC, category) - 1)::INT AS slot,
           column_name, category, list_avg(with_zeros) AS feature_mean,
           coalesce(list_stddev_samp(with_zeros), 0) AS feature_std
    FROM padded
)"""


def category_index_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each categorical column by descending frequency.

    This is the vocabulary used for encoding. Indices start at 0 and ties are broken by code point; nulls
    are not indexed.
    """
    return category_index(
        trim_string_columns(CENSUS.read(spark, data_dir)), CATEGORY_COLUMNS
    )


CATEGORY_INDEX_MAP_SQL = f"""
SELECT column_name, category, count(*) AS num_records,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INT AS category_index
FROM (SELECT {CATEGORY_VALUES_SQL} FROM census)
WHERE category IS NOT NULL
GROUP BY column_name, category
"""


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and one-hot encode new records with the census vocabulary, keeping unseen values.

    Null and unseen values encode as all zeros, so new records never change the vector size.
    """
    encoding = fit_encoding(
        trim_string_columns(CENSUS.read(spark, data_dir)), CATEGORY_COLUMNS
    )
    return encoding.one_hot(
        trim_string_columns(CENSUS_INTAKE.read(spark, data_dir)), "intake_id"
    )


ONE_HOT_ENCODING_SQL = f"""
WITH known AS ({CATEGORY_INDEX_MAP_SQL}), widths AS (
    SELECT column_name, count(*)::INT AS size FROM known GROUP BY column_name
), indexed AS (
    SELECT intake_id, column_name, coalesce(category_index, size, 0) AS category_index, coalesce(size, 0) AS width
    FROM (SELECT intake_id, {CATEGORY_VALUES_SQL} FROM census_intake)
    LEFT JOIN known USING (column_name, category)
    LEFT JOIN widths USING (column_name)
)
SELECT *, [(place = category_index)::INT FOR place IN range(width)] AS one_hot FROM indexed
"""


def feature_scale_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every slot of the feature vector with its source, mean and standard deviation.

    Use this to interpret feature vectors or model coefficients. Records with a missing numeric value
    are excluded.
    """
    return fit_census_encoding(
        trim_string_columns(CENSUS.read(spark, data_dir))
    ).slots.drop("category_index")


FEATURE_SCALE_STATS_SQL = f"{WITH_SLOTS_SQL} SELECT * FROM slots"


def assembled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each complete record's one-hot and numeric features into a sparse, unscaled vector.

    The vector is represented by its non-zero slots and their values. Logs the number of records dropped
    for missing numeric values.
    """
    census_df = trim_string_columns(CENSUS.read(spark, data_dir))
    encoding = fit_census_encoding(census_df)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%d records are left out for a missing number",
            census_df.count() - encoding.num_records,
        )
    return encoding.as_lists(census_df.filter(is_complete()), "record_id", scaled=False)


ASSEMBLED_FEATURES_SQL = f"""{WITH_SLOTS_SQL}
SELECT record_id, (SELECT count(*)::INT FROM slots) AS width,
       coalesce(list(slot ORDER BY slot) FILTER (value <> 0), []) AS slots,
       coalesce(list(value ORDER BY slot) FILTER (value <> 0), []) AS slot_values
FROM cells JOIN slots ON cells.column_name = slots.column_name AND cells.category IS NOT DISTINCT FROM slots.category
GROUP BY record_id
"""


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit encoding and scaling on the census, then transform new records into feature vectors.

    Each feature is divided by its standard deviation in the census but not centred, which preserves
    sparsity. Records with a missing numeric value are dropped.
    """
    encoding = fit_census_encoding(trim_string_columns(CENSUS.read(spark, data_dir)))
    intake_df = trim_string_columns(CENSUS_INTAKE.read(spark, data_dir)).filter(
        is_complete()
    )
    return encoding.as_lists(intake_df, "intake_id", scaled=True)


SCALED_FEATURES_SQL = f"""{WITH_SLOTS_SQL}, fresh AS ({_FEATURE_VALUES_SQL.format(table="census_intake", key="intake_id")})
SELECT intake_id, (SELECT count(*)::INT FROM slots) AS width,
       coalesce(list(slot ORDER BY slot) FILTER (value <> 0 AND feature_std > 0), []) AS slots,
       coalesce(list(value / feature_std ORDER BY slot) FILTER (value <> 0 AND feature_std > 0), []) AS slot_values
FROM fresh
LEFT JOIN slots ON fresh.column_name = slots.column_name AND fresh.category IS NOT DISTINCT FROM slots.category
GROUP BY intake_id
"""
