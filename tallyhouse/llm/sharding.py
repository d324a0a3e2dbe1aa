"""Shard a table along a Hilbert curve over several of its columns, using only built-in functions.

Rows that are close on the curve are close in every dimension. Each shard therefore covers a narrow range of each
column, so a filter on any of them can skip most files, whereas a plain sort only benefits its leading column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyhouse.llm.corpus import stored, temp_column_name
from tallyhouse.operators.running_totals import (
    with_running_totals,
    bucket_by_sort_order,
)
from tallyhouse.sources.parquet import write_parquet
from tallyhouse.sources.workspace import checkpoint

# monotonically_increasing_id stores the row number in this many low bits, below the partition ID.
_ROW_BITS = 33


def hilbert_index(coordinates: Column, num_dimensions: int, bits: int) -> Column:
    """Return the Hilbert index of an array of ``num_dimensions`` ints, each below 2^``bits``.

    Implements Skilling's "Programming the Hilbert curve" (2004). Starting from the most significant, each bit of each
    axis yields one bit of the index's Gray code, and inverts or swaps the lower bits to orient the next subcube.
    """
    if not (num_dimensions >= 1 and 1 <= bits <= 30 and num_dimensions * bits <= 63):
        raise ValueError(
            "the index needs a dimension or more, of 1 to 30 bits each and 63 bits in all"
        )

    def encode_bit(state: Column, step: Column) -> Column:
        point = state["point"]
        index = state["index"]
        axis = step % num_dimensions
        bit_mask = call_function(
            "shiftleft", lit(1), bits - 1 - (step / num_dimensions).cast("int")
        )
        is_set = point[axis].bitwiseAND(bit_mask) != 0
        xor_mask = when(is_set, bit_mask - 1).otherwise(
            point[0].bitwiseXOR(point[axis]).bitwiseAND(bit_mask - 1)
        )
        swap_axis = when(is_set, 0).otherwise(axis)
        rotated = transform(
            point,
            lambda x, i: when(
                (i == 0) | (i == swap_axis), x.bitwiseXOR(xor_mask)
            ).otherwise(x),
        )
        return struct(
            rotated.alias("point"),
            (2 * index + (index + is_set.cast("int")) % 2).alias("index"),
        )

    initial_state = struct(
        coordinates.alias("point"), lit(0).cast("bigint").alias("index")
    )
    return aggregate(
        sequence(lit(0), lit(num_dimensions * bits - 1)), initial_state, encode_bit
    )["index"]


def _axis_values(dimensions: Sequence[str]) -> Column:
    """Return a row's value on each axis as a struct with one field set, so all share a type and nulls are sortable."""

    def to_axis_struct(axis_name: str) -> Column:
        return struct(
            *(
                when(lit(name == axis_name), col(name)).alias(name)
                for name in dimensions
            )
        )

    return array(*map(to_axis_struct, dimensions))


def _quantile_boundaries(
    df: DataFrame, dimensions: Sequence[str], num_bins: int
) -> Column:
    """Return the exact lower bounds of ``num_bins`` equal-frequency bins per axis, as one array in axis order."""
    values = df.select(posexplode(_axis_values(dimensions)).alias("axis", "value"))
    counts = values.groupBy("axis", "value").agg(count("*").alias("n"))
    ranked = with_running_totals(
        bucket_by_sort_order(counts, ["axis"], ["value"]), ["axis"], ["value"], ["n"]
    )
    bin_range = [
        expr(f"({rank} * {num_bins} + n_total - 1) DIV n_total")
        for rank in ("(n_so_far - n)", "n_so_far")
    ]
    bounds = ranked.select(
        explode(
            array_repeat(
                struct("axis", "value"), (bin_range[1] - bin_range[0]).cast("int")
            )
        )
    )
    return stored(
        bounds.agg(sort_array(collect_list("col"))["value"].alias("cuts")),
        "quantile-cuts",
    ).scalar()


def with_curve_index(
    df: DataFrame, dimensions: Sequence[str], bits: int = 8
) -> DataFrame:
    """Add ``curve_index``. Each dimension is first quantised by rank into 2^``bits`` bins, with nulls first.

    Ranking works for any sortable type, and distributes a skewed column as evenly as a uniform one.
    """
    bounds_col, num_bins = temp_column_name(), 2**bits

    def find_bin(value: Column, axis: Column) -> Column:
        def bisect(bin_id: Column, stride: Column) -> Column:
            return when(
                col(bounds_col)[axis * num_bins + bin_id + stride] < value,
                bin_id + stride,
            ).otherwise(bin_id)

        return aggregate(lit([2**bit for bit in reversed(range(bits))]), lit(0), bisect)

    index = hilbert_index(
        transform(_axis_values(dimensions), find_bin), len(dimensions), bits
    )
    return (
        df.withColumn(bounds_col, _quantile_boundaries(df, dimensions, num_bins))
        .withColumn("curve_index", index)
        .drop(bounds_col)
    )


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    tiebreakers: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard``, and ``slot``, the gapless zero-based row number within the shard.

    Rows are sorted by curve index and then by ``tiebreakers``, and split into shards whose sizes differ by at most
    one. They are shuffled once, by a range partitioning that also splits up rows sharing a hot curve index.

    Nulls sort first in every column. Text is not read unless it is a dimension. Rows that tie on every sort key,
    such as duplicates, get adjacent slots in arbitrary order. With fewer rows than shards, some shards are
    empty. Other columns pass through unless their name collides with an added column.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    id_col, partition_col, offset_col, total_col = (
        temp_column_name() for _ in range(4)
    )
    sort_cols = ["curve_index", *tiebreakers]
    indexed = with_curve_index(df, dimensions, bits).withColumn(
        partition_col, spark_partition_id()
    )
    indexed = indexed.repartitionByRange(
        *sort_cols, partition_col
    ).sortWithinPartitions(*sort_cols)
    # Range boundaries are resampled each time a plan runs, so checkpoint to keep them stable.
    numbered = checkpoint(
        indexed.withColumns(
            {id_col: monotonically_increasing_id(), partition_col: spark_partition_id()}
        )
    )

    # These global windows only process one row per partition.
    preceding_window = (
        Window.partitionBy()
        .orderBy(partition_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_offsets = (
        numbered.groupBy(partition_col)
        .count()
        .select(
            partition_col,
            zeroifnull(F.sum("count").over(preceding_window)),
            F.sum("count").over(Window.partitionBy()),
        )
    )
    position_sql = f"({offset_col} + {id_col} % {2**_ROW_BITS})"
    shard_sql = f"({position_sql} * {num_shards} DIV {total_col})"
    slot_sql = f"{position_sql} - ({shard_sql} * {total_col} + {num_shards - 1}) DIV {num_shards}"
    return (
        numbered.drop("shard", "slot")
        .join(
            broadcast(partition_offsets.toDF(partition_col, offset_col, total_col)),
            partition_col,
        )
        .withColumns({"shard": expr(shard_sql).cast("int"), "slot": expr(slot_sql)})
        .drop(id_col, partition_col, offset_col, total_col)
    )


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return a pruning manifest: each shard's ``num_rows``, plus ``min_<name>`` and ``max_<name>`` per dimension."""
    min_max_aggs = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    return sharded_df.groupBy("shard").agg(count("*").alias("num_rows"), *min_max_aggs)


def write_shards(sharded_df: DataFrame, location: str) -> None:
    """Write ``assign_shards`` output as Parquet partitioned by shard, each file sorted by slot, without a shuffle."""
    write_parquet(sharded_df.sortWithinPartitions("shard", "slot"), location, "shard")
