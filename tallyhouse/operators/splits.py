"""Reproducible random splits. A row's split depends only on its key and the seed, so no shuffle or
sort is needed and the splits are disjoint regardless of row order or file layout."""

import math
from collections.abc import Mapping
from itertools import accumulate
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from tallyhouse.functions.bands import Bands
from tallyhouse.functions.draws import uniform

TRAIN = "train"
TEST = "test"
DEFAULT_SPLIT_FRACTIONS = MappingProxyType({TRAIN: 0.8, TEST: 0.2})
DEFAULT_SEED = 42


def with_split(
    df: DataFrame,
    key: str,
    shares: Mapping[str, float] = DEFAULT_SPLIT_FRACTIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column sampled from ``shares``, which maps split names to probabilities."""
    if min(shares.values(), default=0) <= 0 or not math.isclose(
        sum(shares.values()), 1
    ):
        raise ValueError(f"shares must be positive and add up to 1: {dict(shares)}")
    split_bands = Bands(cuts=list(accumulate(shares.values()))[:-1], names=list(shares))
    return df.withColumn("split", uniform(key, seed)).withColumn(
        "split", split_bands.of("split")
    )


def with_fold(
    df: DataFrame, key: str, num_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``fold`` column, uniformly distributed from 0 to ``num_folds`` - 1."""
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    return df.withColumn("fold", floor(uniform(key, seed) * num_folds).cast("int"))


def part(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows whose ``split`` equals ``split_name``."""
    return df.filter(col("split") == split_name)


def split_sizes(df: DataFrame) -> dict[str, int]:
    """Return the row count of each non-empty ``split``."""
    return dict(df.groupBy("split").count().collect())
