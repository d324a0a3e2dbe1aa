"""Shared streaming helpers for the Parquet file source, file sink and query startup."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.settings import overridden
from tallyhouse.sources.merged_table import get_data_location
from tallyhouse.sources.parquet import CONCURRENT_WRITERS_CONF, read_parquet


@dataclass(frozen=True)
class Stream:
    """A started streaming query, a reader for its output table, and its session setting overrides."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    settings: ExitStack = field(default_factory=ExitStack)

    def wait(self) -> DataFrame:
        """Block until the query terminates, raising if it failed, and return the output table."""
        with self.settings:
            try:
                self.query.awaitTermination()
            finally:
                self.query.stop()
        return self.read()


def read_parquet_stream(
    spark: SparkSession, location: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory or glob pattern, oldest file first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files a week older than the newest one, which could skip files that were moved in.
    return reader.option("maxFileAge", "36500d").parquet(location)


def start(
    writer: DataStreamWriter, output: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start the query, or resume it from ``<output>/checkpoint``.

    A micro-batch runs every ``trigger_interval``, such as '1 minute'. Without an interval, the query processes
    the available files and stops. The checkpoint is stored next to the table, so the two can be moved together.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def append_to_table(
    df: DataFrame,
    output: str,
    trigger_interval: str | None,
    partition_col: str | None = None,
) -> Stream:
    """Append each row to a Parquet table exactly once; Spark's sink log hides files from uncommitted batches.

    Partitioned output uses concurrent writers. The sink reads that setting from the session for every batch,
    so the override stays active until ``wait`` returns.
    """
    spark = df.sparkSession
    table_path = get_data_location(output)
    writer = df.writeStream.format("parquet").option("path", table_path)
    if partition_col:
        writer = writer.partitionBy(partition_col)
    with ExitStack() as stack:
        stack.enter_context(
            overridden(spark, CONCURRENT_WRITERS_CONF if partition_col else {})
        )
        query = start(writer, output, trigger_interval)
        return Stream(
            query,
            lambda: read_parquet(spark, table_path, df.schema, partition_col),
            stack.pop_all(),
        )
