"""Assign fare tiers using native threshold expressions, a Python UDF or a pandas UDF."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.trip_inputs import FARE_TIER_SQL, WITH_CLEAN_SQL, load_valid
from tallyhouse.sources.tables import TRIPS, ZONES
from tallyhouse.trips import reports, tiers
from tallyhouse.trips.tiers import FARE_TIERS


def _load_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return TRIPS.read(spark, data_dir).select(
        "tpep_pickup_datetime", "pulocationid", "fare_amount"
    )


def fare_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a fare tier to every trip using a list of thresholds.

    Invalid trips are included. A fare equal to a threshold falls in the higher tier, and null or NaN
    fares map to 'Unknown'. Prefer this implementation because it runs entirely in the JVM.
    """
    return tiers.tier_by_thresholds(_load_fares(spark, data_dir))


FARE_TIERS_SQL = f"SELECT tpep_pickup_datetime, pulocationid, fare_amount, {FARE_TIER_SQL} AS fare_tier FROM trips"


def fare_tiers_by_value_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a fare tier to every trip using a row-at-a-time Python UDF.

    This is the simplest way to write a rule that thresholds cannot express, but the slowest to run.
    """
    return tiers.tier_by_python_udf(
        _load_fares(spark, data_dir), FARE_TIERS.value_rule()
    )


FARE_TIERS_BY_VALUE_RULE_SQL = FARE_TIERS_SQL


def fare_tiers_by_batch_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a fare tier to every trip using a vectorised pandas UDF.

    Use this for rules that can be expressed in pandas or NumPy but not as thresholds.
    """
    return tiers.tier_by_pandas_udf(
        _load_fares(spark, data_dir), FARE_TIERS.batch_rule()
    )


FARE_TIERS_BY_BATCH_RULE_SQL = FARE_TIERS_SQL


def fare_tier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the three fare tier implementations agree on every trip.

    Run this before switching implementations, since null and NaN handling can easily differ.
    ``num_differing`` counts mismatches against the threshold-based implementation.
    """
    return tiers.compare_tier_methods(
        _load_fares(spark, data_dir),
        FARE_TIERS,
        FARE_TIERS.value_rule(),
        FARE_TIERS.batch_rule(),
    )


FARE_TIER_AGREEMENT_SQL = f"""
SELECT unnest(['cuts', 'per_value', 'per_batch']) AS rule_form, fare_tier, num_trips, 0::BIGINT AS num_differing
FROM (SELECT {FARE_TIER_SQL} AS fare_tier, count(*) AS num_trips FROM trips GROUP BY ALL)
"""


def fare_tier_share_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each borough's trips and revenue by fare tier.

    Only valid trips are included, so the 'Unknown' tier contains only NaN fares.
    """
    return reports.fare_tier_shares(
        load_valid(spark, data_dir), ZONES.read(spark, data_dir)
    )


FARE_TIER_SHARE_BY_BOROUGH_SQL = f"""{WITH_CLEAN_SQL}
SELECT pickup_borough, {FARE_TIER_SQL} AS fare_tier, count(*) AS num_trips, sum(total_amount) AS total_revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS share_of_borough
FROM clean
GROUP BY pickup_borough, fare_tier
"""
