"""Jobs that maintain the zone lookup table."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folders import require_disjoint_paths
from tallyhouse.sources.lines import read_lines
from tallyhouse.sources.merged_table import UpsertTable
from tallyhouse.sources.tables import ZONES
from tallyhouse.trips.zones import get_latest_zones, parse_zone_lines


def _get_zone_lookup_table(spark: SparkSession, table: str) -> UpsertTable:
    return UpsertTable(spark, table, ZONES.schema, keys=["locationid"])


def create_zone_lookup(spark: SparkSession, zones: str, table: str) -> DataFrame:
    """Initialise the lookup table from a Parquet zone table. Rerunning is a no-op."""
    require_disjoint_paths(spark, [zones], [table])
    lookup = _get_zone_lookup_table(spark, table)
    lookup.upsert("initial", spark.read.schema(ZONES.schema).parquet(zones))
    return lookup.read()


def merge_zone_file(spark: SparkSession, lines: str, table: str) -> DataFrame:
    """Upsert a CSV file of updated and new zones into the lookup table, using the last line for each id.

    The upsert is idempotent and never deletes rows.
    """
    require_disjoint_paths(spark, [lines], [table])
    lookup = _get_zone_lookup_table(spark, table)
    # A file may be edited and redelivered under the same name, so use a fresh id to avoid skipping it as a duplicate.
    lookup.upsert(
        uuid.uuid4().hex, get_latest_zones(parse_zone_lines(read_lines(spark, lines)))
    )
    return lookup.read()
