"""Jobs that maintain a trip table partitioned by pickup borough.

Both rewrite only the affected partitions. They are idempotent: a rerun, even after an interruption, neither
loses nor duplicates trips.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.folder_table import PartitionedTable
from tallyhouse.sources.folders import require_disjoint_paths
from tallyhouse.sources.lines import read_lines
from tallyhouse.sources.tables import TRIPS
from tallyhouse.sources.workspace import checkpoint
from tallyhouse.trips.cleaning import PICKUP_NAME_COLUMNS, UNKNOWN
from tallyhouse.trips.measures import summarise
from tallyhouse.trips.zones import get_latest_zones, parse_zone_lines

log = logging.getLogger(__name__)

BOROUGH = "pickup_borough"


def get_trip_table(spark: SparkSession, table: str) -> PartitionedTable:
    """Return the partitioned trip table at the given path."""
    return PartitionedTable(
        spark, table, BOROUGH, f"{TRIPS.schema}, pickup_zone string"
    )


def compact_trip_files(
    spark: SparkSession, table: str, rows_per_file: int = 5_000_000
) -> DataFrame:
    """Compact each borough partition into the fewest files of at most ``rows_per_file`` rows.

    Returns one row per borough, computed from the stored files: trip count, revenue, file counts before and
    after compaction, and the row count of the largest file.
    """
    trip_table = get_trip_table(spark, table)
    before_df = (
        trip_table.files().groupBy(BOROUGH).agg(count("*").alias("files_before"))
    )
    trip_table.compact(rows_per_file)
    file_stats = count("*").alias("files_after"), F.max("num_rows").alias(
        "largest_file_rows"
    )
    after_df = trip_table.files().groupBy(BOROUGH).agg(*file_stats)
    return checkpoint(
        summarise(trip_table.read(), [BOROUGH], ["total_revenue"])
        .join(before_df, BOROUGH)
        .join(after_df, BOROUGH)
    )


def _with_revised_zone_names(df: DataFrame, revisions_df: DataFrame) -> DataFrame:
    """Add ``new_borough`` and ``new_zone``: the pickup zone's revised names, falling back to the current ones."""
    name_exprs = {
        f"new_{name}": coalesce(f"new_{name}", f"pickup_{name}")
        for name in ("borough", "zone")
    }
    return join_lookup(
        df, revisions_df, "pulocationid", "left", small=True
    ).withColumns(name_exprs)


def restate_zones(spark: SparkSession, table: str, lines: str) -> DataFrame:
    """Apply a CSV file of updated and new zones to the stored trips, using the last line for each id.

    Returns one row per (old borough, new borough) pair found in the trips, with the trip count, the number of
    trips whose zone name changed, and the revenue. Reapplying the same file is a no-op.
    """
    require_disjoint_paths(spark, [lines], [table])
    latest_zones_df = get_latest_zones(
        parse_zone_lines(read_lines(spark, lines))
    ).fillna(UNKNOWN)
    names_df = latest_zones_df.selectExpr(
        "locationid AS pulocationid", "borough AS new_borough", "zone AS new_zone"
    )
    trip_table = get_trip_table(spark, table)
    revisions_df = checkpoint(names_df)
    trips_df = trip_table.read()

    zone_totals_df = _with_revised_zone_names(
        summarise(trips_df, ["pulocationid", *PICKUP_NAME_COLUMNS], ["total_revenue"]),
        revisions_df,
    )
    renamed_trips = when(
        col("new_zone") != col("pickup_zone"), col("num_trips")
    ).otherwise(0)
    transitions_df = checkpoint(
        zone_totals_df.groupBy(col(BOROUGH).alias("old_borough"), "new_borough").agg(
            F.sum("num_trips").alias("num_trips"),
            F.sum(renamed_trips).alias("renamed_trips"),
            F.sum("total_revenue").alias("total_revenue"),
        )
    )
    changes_df = transitions_df.filter(
        "old_borough <> new_borough OR renamed_trips > 0"
    )
    affected_boroughs = [
        name
        for (name,) in changes_df.selectExpr("explode(array(old_borough, new_borough))")
        .distinct()
        .collect()
    ]
    restated_df = _with_revised_zone_names(
        trips_df.filter(col(BOROUGH).isin(affected_boroughs)), revisions_df
    )
    new_names = {BOROUGH: col("new_borough"), "pickup_zone": col("new_zone")}
    trip_table.rewrite(
        affected_boroughs, restated_df.withColumns(new_names).select(*trips_df.columns)
    )
    log.info("rewrote the folders of %s", sorted(affected_boroughs))
    return transitions_df
