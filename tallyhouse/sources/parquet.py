"""Read and write Parquet tables, optionally partitioned by a column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from tallyhouse.settings import overridden
from tallyhouse.sources.folders import require_safe_overwrite

# Each task keeps one writer open per output partition instead of buffering all its rows to sort by partition.
# A task that reaches this limit falls back to sorting its remaining rows.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def is_parquet(location: str) -> bool:
    """Return whether the file or directory name has a ``.parquet`` extension."""
    return location.rstrip("/").endswith(".parquet")


def write_parquet(
    rows: DataFrame,
    location: str,
    folder_per: str | None = None,
    *,
    rebalance: bool = False,
    keep_other_folders: bool = False,
) -> None:
    """Overwrite the table at ``location`` with ``rows``, optionally partitioned by ``folder_per``.

    ``rebalance`` shuffles first, so that small partitions get one file and a very large partition is
    still written by many tasks. ``keep_other_folders`` enables dynamic partition overwrite, which
    replaces only the partitions that receive rows.
    """
    if not (folder_per and keep_other_folders):
        require_safe_overwrite(rows.sparkSession, location)
    partition_cols = [folder_per] if folder_per else []
    if rebalance:
        rows = rows.hint("rebalance", *partition_cols)
    writer = rows.write.mode("overwrite").partitionBy(*partition_cols)
    with overridden(rows.sparkSession, CONCURRENT_WRITERS_CONF if folder_per else {}):
        writer.option(
            "partitionOverwriteMode", "dynamic" if keep_other_folders else "static"
        ).parquet(location)


def read_parquet(
    spark: SparkSession,
    location: str,
    schema: StructType,
    folder_per: str | None = None,
) -> DataFrame:
    """Read a Parquet table with the types and column order of ``schema``.

    Partition directory names do not distinguish empty strings from null. If ``folder_per`` is a
    non-nullable string column in ``schema``, the default partition's value is read as an empty string.
    """
    df = spark.read.schema(schema).parquet(location).select(*schema.names)
    if (
        folder_per
        and schema[folder_per].dataType == StringType()
        and not schema[folder_per].nullable
    ):
        return df.fillna({folder_per: ""})
    return df


def publish_parquet(
    rows: DataFrame,
    location: str,
    folder_per: str | None = None,
    *,
    rebalance: bool = False,
) -> DataFrame:
    """Overwrite the table at ``location`` with ``rows`` and read it back."""
    write_parquet(rows, location, folder_per, rebalance=rebalance)
    return read_parquet(rows.sparkSession, location, rows.schema, folder_per)
