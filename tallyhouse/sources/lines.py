"""Read text files as DataFrames of numbered lines, so that rejected lines can be traced to their source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, trim

from tallyhouse.operators.joins import join_per_key
from tallyhouse.operators.running_totals import (
    with_running_totals,
    bucket_by_sort_order,
)
from tallyhouse.sources.parquet import is_parquet
from tallyhouse.sources.tables import NUMBERED_LINES_SCHEMA
from tallyhouse.sources.workspace import checkpoint

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def read_lines(
    spark: SparkSession, location: str, *, gapless: bool = False
) -> DataFrame:
    """Read (line_id, line) from a ``.parquet`` table with these columns, or otherwise from text files.

    For text files, ids are unique and increase across files in file name order. By default they are generated during
    the scan, have gaps, and depend on the input splits. ``gapless`` ids are consecutive from 1 and identical
    on any cluster, at the cost of checkpointing one copy of the text.
    """
    if is_parquet(location):
        return spark.read.schema(NUMBERED_LINES_SCHEMA).parquet(location)
    lines_df = _read_ordered_text_lines(spark, location)
    return _assign_consecutive_ids(lines_df) if gapless else lines_df


def drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    """Drop lines that are empty or contain only spaces."""
    return lines_df.filter(trim("line") != "")


def _with_exclusive_running_total(
    df: DataFrame, order_col: str, value_col: str
) -> DataFrame:
    cumulative_df = with_running_totals(
        bucket_by_sort_order(df, [], [order_col]), [], [order_col], [value_col]
    )
    return cumulative_df.withColumn(
        "before", col(f"{value_col}_so_far") - col(value_col)
    )


def _read_ordered_text_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read text lines and assign ids that preserve file and line order.

    An id's high bits hold the starting block of the line's split, and its low bits hold the row index within the task.
    Blocks are the size of Spark's smallest split and are numbered across all files using only the file sizes.
    """
    sql_conf = spark._jsparkSession.sessionState().conf()
    block_bytes = max(
        min(sql_conf.filesMaxPartitionBytes(), sql_conf.filesOpenCostInBytes()), 1
    )
    files_df = spark.read.format("binaryFile").load(location)
    sizes_df = files_df.selectExpr(
        "_metadata.file_path", f"length DIV {block_bytes} + 1 AS blocks"
    )
    offsets_df = _with_exclusive_running_total(
        sizes_df, "file_path", "blocks"
    ).selectExpr("xxhash64(file_path) AS file", "before")
    text_df = spark.read.text(location).selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        f"_metadata.file_block_start DIV {block_bytes} AS block",
        f"monotonically_increasing_id() % {2**_ROW_BITS} AS place",
        "value AS line",
    )
    joined_df = join_per_key(text_df, checkpoint(offsets_df), ["file"])
    return joined_df.selectExpr(
        f"(before + block) * {2**_ROW_BITS} + place AS line_id", "line"
    )


def _assign_consecutive_ids(lines_df: DataFrame) -> DataFrame:
    """Renumber lines from 1, checkpointing first because input splits can change with the executor count."""
    checkpointed_df = checkpoint(lines_df).withColumn(
        "split", shiftright("line_id", _ROW_BITS)
    )
    splits_df = checkpointed_df.groupBy("split").agg(
        F.min("line_id").alias("first"), count("*").alias("lines")
    )
    offsets_df = checkpoint(
        _with_exclusive_running_total(splits_df, "split", "lines").selectExpr(
            "split", "before + 1 - first AS shift"
        )
    )
    return join_per_key(checkpointed_df, offsets_df, ["split"]).selectExpr(
        "line_id + shift AS line_id", "line"
    )
