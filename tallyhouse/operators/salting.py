"""Salt hot keys so that no single key overloads a task. Null is treated as a regular key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from tallyhouse.settings import get_shuffle_partitions
from tallyhouse.sources.workspace import checkpoint

SALT = "_salt"
_NUM_SALTS = "_salts"
_BUCKETS_PER_PARTITION = 4


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], num_buckets: int | None = None
) -> DataFrame:
    """Return keys with more than ``1 / num_buckets`` of the rows, and the number of salts each needs.

    There are fewer than ``num_buckets`` hot keys regardless of table size, so they are safe to broadcast.
    The default is a few buckets per shuffle partition.
    """
    num_buckets = num_buckets or _BUCKETS_PER_PARTITION * get_shuffle_partitions(
        df.sparkSession
    )
    counts_df = df.groupBy(*keys).agg(count("*").alias("_rows"))
    share = col("_rows") / counts_df.agg(F.sum("_rows")).scalar()
    salt_counts_df = counts_df.select(
        *keys, ceil(share * num_buckets).cast("int").alias(_NUM_SALTS)
    )
    return broadcast(checkpoint(salt_counts_df.filter(col(_NUM_SALTS) > 1)))


def with_salt(
    df: DataFrame, hot_keys_df: DataFrame, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``SALT`` column that splits each hot key into buckets. All other keys get salt 0.

    The salt is derived from the ``spread_by`` columns and the row's partition ID. Unlike a row
    hash, the partition ID can separate exact duplicates; unlike a random number, it is stable
    across task retries.
    """
    salt_source = spark_partition_id().cast("bigint") + (
        F.hash(*spread_by) if spread_by else 0
    )
    return (
        _with_num_salts(df, hot_keys_df)
        .withColumn(SALT, pmod(salt_source, _NUM_SALTS).cast("int"))
        .drop(_NUM_SALTS)
    )


def explode_salts(df: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    """Replicate each row for every ``SALT`` value that ``with_salt`` can assign to its key."""
    salts = sequence(lit(0), col(_NUM_SALTS) - 1)
    return (
        _with_num_salts(df, hot_keys_df)
        .withColumn(SALT, explode(salts))
        .drop(_NUM_SALTS)
    )


def _with_num_salts(df: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    join_keys = [name for name in hot_keys_df.columns if name != _NUM_SALTS]
    return join_null_safe(df, hot_keys_df, join_keys, "left").fillna({_NUM_SALTS: 1})


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join on shared key columns using null-safe equality, keeping the key columns from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    join_conditions = [
        equal_null(key, right_key) for key, right_key in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
