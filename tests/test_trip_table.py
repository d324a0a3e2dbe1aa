"""Tests that trip table compaction and zone restatement preserve all trips, even when interrupted."""

import shutil
from pathlib import Path

import pytest

from tallyhouse.jobs.trip_table import compact_trip_files, restate_zones, get_trip_table
from tallyhouse.sources import folder_table, folders
from tests.helpers import assert_rows, collect_rows

PICKUP_BOROUGH_EXPR = "CASE pulocationid WHEN 0 THEN '' WHEN 1 THEN 'N/A' WHEN 2 THEN '007' ELSE 'Northam' END AS pickup_borough"


@pytest.fixture
def table(spark, tmp_path):
    """Write 1,000 trips in 5 files per borough and return the path. The 700 Northam trips differ only by zone ID."""
    df = spark.range(0, 1000, 1, 5).selectExpr(
        "id % 10 AS pulocationid", "'Mill' AS pickup_zone", "2D total_amount"
    )
    df.selectExpr("*", PICKUP_BOROUGH_EXPR).write.partitionBy("pickup_borough").parquet(
        str(tmp_path / "trips")
    )
    return str(tmp_path / "trips")


@pytest.fixture
def zone_file(tmp_path):
    (tmp_path / "zones.csv").write_text(
        "id,borough,zone\n0,Eastby,Old\n0,Eastby,Mill\n1,,\n3,Northam,Dock\n"
    )
    return str(tmp_path / "zones.csv")


def _list_partition_files(table_path, borough="*"):
    return sorted(Path(table_path).glob(f"pickup_borough={borough}/*.parquet"))


def _count_trips_by_borough_and_zone(spark, table_path):
    return (
        get_trip_table(spark, table_path)
        .read()
        .groupBy("pickup_borough", "pickup_zone")
        .count()
    )


RESTATED_TRIP_COUNTS = [
    ("007", "Mill", 100),
    ("Eastby", "Mill", 100),
    ("Northam", "Dock", 100),
    ("Northam", "Mill", 600),
    ("Unknown", "Unknown", 100),
]


def test_compaction_minimizes_file_count_within_row_limit_and_is_idempotent(
    spark, table, many_partitions
):
    original_rows = collect_rows(get_trip_table(spark, table).read())
    small_partition_stats = [
        (borough, 100, 200.0, 5, 1, 100) for borough in ("", "007", "N/A")
    ]
    assert_rows(
        compact_trip_files(spark, table, 300),
        [*small_partition_stats, ("Northam", 700, 1400.0, 5, 3, 300)],
    )
    compacted_files = _list_partition_files(table)
    compact_trip_files(spark, table, 300)
    assert _list_partition_files(table) == compacted_files and len(compacted_files) == 6
    assert_rows(get_trip_table(spark, table).read(), original_rows)


def test_restatement_rewrites_only_affected_partitions_and_is_idempotent(
    spark, table, zone_file
):
    unaffected_files = _list_partition_files(table, "007")
    expected_changes = [
        ("", "Eastby", 100, 0),
        ("007", "007", 100, 0),
        ("N/A", "Unknown", 100, 100),
    ]
    expected_changes += [("Northam", "Northam", 700, 100)]
    assert_rows(
        restate_zones(spark, table, zone_file).drop("total_revenue"), expected_changes
    )
    assert_rows(_count_trips_by_borough_and_zone(spark, table), RESTATED_TRIP_COUNTS)
    restated_files = _list_partition_files(table)
    restate_zones(spark, table, zone_file)
    assert (
        _list_partition_files(table) == restated_files
        and _list_partition_files(table, "007") == unaffected_files
    )


@pytest.mark.parametrize("stop_at", ["/ready/", "N%2FA", "/done/"])
def test_rerun_after_interruption_does_not_lose_or_duplicate_trips(
    spark, table, zone_file, monkeypatch, stop_at
):
    def inject_failure(func):
        def wrapper(first_arg, location, *args, **kwargs):
            if stop_at in location and "/folders/" not in location:
                raise InterruptedError
            func(first_arg, location, *args, **kwargs)

        return wrapper

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            folder_table, "write_parquet", inject_failure(folder_table.write_parquet)
        )
        patch.setattr(folders, "mark", inject_failure(folders.mark))
        restate_zones(spark, table, zone_file)
    if stop_at != "/ready/":
        # Simulate a copy that was interrupted after deleting one of its target partitions.
        shutil.rmtree(Path(table, "pickup_borough=Northam"))
    restate_zones(spark, table, zone_file)
    assert_rows(_count_trips_by_borough_and_zone(spark, table), RESTATED_TRIP_COUNTS)
