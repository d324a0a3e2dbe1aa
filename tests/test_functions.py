"""Test column expressions on boundary values."""

from math import inf, nan

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.functions.bands import Bands
from tallyhouse.functions.numeric import percent, round_half_up
from tallyhouse.functions.rules import per_batch, per_value
from tallyhouse.sources.tables import create_literal_df
from tallyhouse.trips.tiers import (
    FARE_TIERS,
    compare_tier_methods,
    tier_by_pandas_udf,
    tier_by_python_udf,
)
from tests.helpers import assert_rows, collect_rows


def _create_fares_df(spark, *values):
    return create_literal_df(
        spark, [(value,) for value in values], "fare_amount double"
    )


@pytest.mark.parametrize("missing, expected", [("none", "none"), (None, "high")])
def test_bands_match_across_native_expression_python_udf_and_pandas_udf(
    spark, missing, expected
):
    bands = Bands((0, 2.5), ("low", "mid", "high"), missing)
    fares_df = _create_fares_df(spark, None, nan, -inf, -0.1, -0.0, 2.49, 2.5, inf)
    band_exprs = [bands.of("fare_amount"), per_value(bands.value_rule(), "fare_amount")]
    actual_df = fares_df.select(
        *band_exprs, per_batch(bands.batch_rule(), "fare_amount")
    )
    expected_labels = [expected, expected, "low", "low", "mid", "mid", "high", "high"]
    assert collect_rows(actual_df) == [(label,) * 3 for label in expected_labels]


@pytest.mark.parametrize(
    "cuts, names",
    [((), "a"), ((1,), "a"), ((2, 1), "abc"), ((1, 1), "abc"), ((1, nan), "abc")],
)
def test_invalid_bands_raise_value_error(cuts, names):
    with pytest.raises(ValueError):
        Bands(cuts, names)


def test_python_udf_rule_receives_null_and_nan_fares(spark):
    tiers_df = tier_by_python_udf(
        _create_fares_df(spark, None, nan, 1.5), lambda fare: f"got {fare}"
    ).select("fare_tier")
    assert collect_rows(tiers_df) == [("got None",), ("got nan",), ("got 1.5",)]


def test_pandas_udf_rule_can_return_a_list(spark):
    tiers_df = tier_by_pandas_udf(
        _create_fares_df(spark, None, 1.5), lambda fares: [str(fare) for fare in fares]
    )
    assert collect_rows(tiers_df.select("fare_tier")) == [("nan",), ("1.5",)]


def test_compare_tier_methods_reports_mismatches(spark):
    def incorrect_rule(fare):
        return None if fare is None else "Low"

    assert_rows(
        compare_tier_methods(
            _create_fares_df(spark, None, 1.0, 5.0),
            FARE_TIERS,
            incorrect_rule,
            FARE_TIERS.batch_rule(),
        ).where("rule_form = 'per_value' OR num_differing > 0"),
        [("per_value", None, 1, 1), ("per_value", "Low", 2, 1)],
    )


def test_round_half_up_rounds_ties_away_from_zero_and_preserves_special_values(spark):
    values = [0.125, -0.125, 0.124, 2.999, 1e300, inf, -inf, nan, None]
    rounded_df = _create_fares_df(spark, *values).select(
        round_half_up(col("fare_amount"), 2)
    )
    assert_rows(
        rounded_df,
        [(value,) for value in [0.13, -0.13, 0.12, 3.0, *values[4:]]],
        ordered=True,
    )


def test_percent_returns_null_for_zero_denominator(spark):
    assert collect_rows(
        _create_fares_df(spark, 0.0, 4.0).select(percent(lit(1), "fare_amount"))
    ) == [(None,), (25.0,)]
