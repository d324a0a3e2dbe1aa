"""Many-to-one joins between a large table and a lookup table with one row per key.

A table is broadcast only after its size has been measured, and every join falls back to a
shuffle join above the broadcast limit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    explode,
    lit,
    map_entries,
    octet_length,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tallyhouse.operators.salting import (
    SALT,
    find_hot_keys,
    join_null_safe,
    explode_salts,
    with_salt,
)
from tallyhouse.settings import get_broadcast_limit

_WORD_BYTES = 8
_SMALL_TABLE_ROWS = 1000
_STREAM_SALTS = 16


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's size in Spark's row format: one word plus any variable-length content."""
    if isinstance(data_type, StringType | BinaryType):
        content_bytes = octet_length(value).cast("bigint")
    elif isinstance(data_type, ArrayType):
        header_bytes = lit(_WORD_BYTES).cast("bigint")
        content_bytes = aggregate(
            value,
            header_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        content_bytes = _estimate_value_bytes(map_entries(value), ArrayType(entry_type))
    elif isinstance(data_type, StructType):
        content_bytes = _estimate_row_bytes(value, data_type)
    else:
        return _WORD_BYTES
    return zeroifnull(content_bytes) + _WORD_BYTES


def _estimate_row_bytes(row: DataFrame | Column, schema: StructType) -> Column:
    return lit(
        sum(
            (
                _estimate_value_bytes(row[field.name], field.dataType)
                for field in schema
            ),
            _WORD_BYTES,
        )
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total uncompressed size of ``df`` is within the session's broadcast limit."""
    sizes_df = df.select(_estimate_row_bytes(df, df.schema).alias("bytes"))
    # Most lookup tables have few rows, so sum their sizes on the driver to avoid a shuffle.
    size_rows = sizes_df.take(_SMALL_TABLE_ROWS + 1)
    if len(size_rows) > _SMALL_TABLE_ROWS:
        size_rows = sizes_df.agg(F.sum("bytes")).collect()
    return sum(size for (size,) in size_rows) <= get_broadcast_limit(df.sparkSession)


def require_unique_key(lookup: DataFrame, key: str) -> None:
    """Raise if a non-null join key is duplicated, since joining on it would multiply rows."""
    counts = lookup.filter(col(key).isNotNull()).groupBy(key).count()
    duplicate_keys = [row[key] for row in counts.filter(col("count") > 1).take(5)]
    if duplicate_keys:
        raise ValueError(
            f"the lookup repeats values of {key}, such as {sorted(duplicate_keys)}"
        )


def _require_inner_or_left(how: str) -> None:
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    small: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``key``. Null keys never match.

    With ``small``, the lookup is broadcast if it fits the broadcast limit, and hot keys are salted
    if it does not. Without ``small``, Spark chooses the join strategy.
    The result is the same in every case.
    """
    _require_inner_or_left(how)
    columns = [*df.columns, *(name for name in lookup.columns if name != key)]
    if small and fits_broadcast(lookup):
        lookup = broadcast(lookup)
    elif small:
        return join_salted(df, lookup.dropna(subset=key), [key], how)
    return df.join(lookup, key, how).select(*columns)


def join_per_key(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, using null-safe equality.

    If ``lookup`` fits the broadcast limit, ``df`` is not shuffled. Otherwise hot keys are salted to
    avoid skewed tasks. ``lookup`` is read more than once, so pass a stored or
    checkpointed table.
    """
    _require_inner_or_left(how)
    if fits_broadcast(lookup):
        return join_null_safe(df, broadcast(lookup), keys, how)
    return join_salted(df, lookup, keys, how)


def join_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join as in ``join_per_key``, using salting for a lookup that is too large to broadcast.

    An initial pass finds the hot keys. A stream's keys cannot be counted in advance, so all of them
    are salted into a fixed number of buckets.
    """
    if df.isStreaming:
        salted_df = df.withColumn(SALT, spark_partition_id() % _STREAM_SALTS)
        replicated_lookup = lookup.withColumn(
            SALT, explode(lit(list(range(_STREAM_SALTS))))
        )
    else:
        hot_keys = find_hot_keys(df, keys)
        salted_df = with_salt(df, hot_keys)
        replicated_lookup = explode_salts(lookup, hot_keys)
    return join_null_safe(
        salted_df, replicated_lookup.hint("merge"), [*keys, SALT], how
    ).drop(SALT)
