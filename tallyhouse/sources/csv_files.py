"""Read and write CSV files with a header, using a dialect (RFC 4180) that round-trips any string."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.folders import require_safe_overwrite

_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"'}


def write_single_csv(
    report: DataFrame, location: str, order: Sequence[Column | str] = ()
) -> None:
    """Overwrite the directory at ``location`` with a single CSV file, sorted by ``order``.

    A single task writes the file, so this is intended for aggregated reports. Repartitioning adds
    a shuffle before the write, which preserves the parallelism of the upstream stages.
    """
    require_safe_overwrite(report.sparkSession, location)
    output_df = report.repartition(1)
    if order:
        output_df = output_df.sortWithinPartitions(*order)
    output_df.write.csv(
        location,
        mode="overwrite",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS
    )


def read_csv(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    *,
    multiline: bool = True
) -> DataFrame:
    """Read CSV with an explicit schema, matching fields by position. Malformed fields become null.

    An unquoted empty field is null and a quoted one is an empty string. If no field contains a line
    break, pass ``multiline=False`` so that Spark can split a large file across tasks.
    """
    # With the default nullValue, Spark would also read quoted empty strings as null.
    return spark.read.csv(
        location, schema=schema, multiLine=multiline, nullValue="\0", **_CSV_OPTIONS
    )
