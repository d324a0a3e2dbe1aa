"""Fare tiers, from a list of cuts or from the caller's own code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.functions.bands import Bands
from tallyhouse.functions.rules import BatchRule, ValueRule, per_batch, per_value

# The standard tiers, cut in units of the fare.
FARE_TIERS = Bands(
    (5, 15, 30), ("Low", "Standard", "High", "Premium"), missing="Unknown"
)


def tier_by_thresholds(trips: DataFrame, tiers: Bands = FARE_TIERS) -> DataFrame:
    """Add ``fare_tier`` without leaving the JVM."""
    return trips.withColumn("fare_tier", tiers.of("fare_amount"))


def tier_by_python_udf(trips: DataFrame, rule: ValueRule) -> DataFrame:
    """Add ``fare_tier`` from code that gets one fare at a time, missing ones included."""
    return trips.withColumn("fare_tier", per_value(rule, "fare_amount"))


def tier_by_pandas_udf(trips: DataFrame, rule: BatchRule) -> DataFrame:
    """Add ``fare_tier`` from code that gets a Series of fares at a time."""
    return trips.withColumn("fare_tier", per_batch(rule, "fare_amount"))


def compare_tier_methods(
    trips: DataFrame, tiers: Bands, value_rule: ValueRule, batch_rule: BatchRule
) -> DataFrame:
    """Trips per form of the rule and tier, and how many of them the cuts put into another tier.

    All three forms see every trip in the same pass.
    """
    forms = {
        "cuts": tiers.of("fare_amount"),
        "per_value": per_value(value_rule, "fare_amount"),
        "per_batch": per_batch(batch_rule, "fare_amount"),
    }
    outcomes = (
        trips.withColumns(forms)
        .groupBy(*forms)
        .count()
        .withColumn("expected", col("cuts"))
    )
    differing = when(col("fare_tier").eqNullSafe(col("expected")), 0).otherwise(
        col("count")
    )
    return (
        outcomes.unpivot(["expected", "count"], list(forms), "rule_form", "fare_tier")
        .groupBy("rule_form", "fare_tier")
        .agg(F.sum("count").alias("num_trips"), F.sum(differing).alias("num_differing"))
    )
