"""Load the zone lookup for joins, and parse, validate and deduplicate manually edited zone files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from tallyhouse.operators.joins import require_unique_key
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.csv_lines import parse_quoted_lines
from tallyhouse.sources.parquet import is_parquet
from tallyhouse.sources.tables import ZONES

ZONE_FILE_SCHEMA = "locationid int, borough string, zone string, service_zone string"


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup, with one row per locationid.

    A ``.parquet`` path is read as the stored lookup table. Any other path is read as a source CSV
    file with a header, and is rejected if it contains duplicate ids.
    """
    if is_parquet(path):
        return spark.read.schema(ZONES.schema).parquet(path)
    zones = read_csv(spark, path, ZONES.schema)
    require_unique_key(zones, "locationid")
    return zones


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into a zone record with its line_id. Lines with invalid ids keep their other fields."""
    return parse_quoted_lines(lines, ZONE_FILE_SCHEMA)


def find_key_violations(parsed_zones: DataFrame) -> DataFrame:
    """Report duplicate ids ('repeated') and lines with a null id ('unusable')."""
    is_null_id = col("locationid").isNull()
    return (
        parsed_zones.groupBy("locationid")
        .agg(
            when(is_null_id, "unusable").otherwise("repeated").alias("problem"),
            count("*").alias("num_lines"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
        .filter(is_null_id | (col("num_lines") > 1))
    )


def get_latest_zones(parsed_zones: DataFrame) -> DataFrame:
    """Deduplicate by non-null locationid, keeping the record with the highest line_id, including its nulls."""
    latest_record = max_by(struct("borough", "zone", "service_zone"), "line_id")
    return (
        parsed_zones.filter(col("locationid").isNotNull())
        .groupBy("locationid")
        .agg(latest_record.alias("last_line"))
        .select("locationid", "last_line.*")
    )
