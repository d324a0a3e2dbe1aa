"""Tests that streaming results match batch results across micro-batches, restarts and replays."""

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from tallyhouse.jobs.trips import merge_into_daily_summary, read_daily_summary
from tallyhouse.plans import streams
from tallyhouse.settings import overridden
from tallyhouse.sources.tables import CENSUS, CENSUS_INTAKE, LATE_TRIPS, TRIPS, ZONES
from tallyhouse.streaming import trips
from tallyhouse.streaming.files import append_to_table, read_parquet_stream
from tallyhouse.streaming.income import follow_income_scores
from tests.awkward_tables import DEFAULT_TRIP
from tests.exact_models import read_records
from tests.helpers import assert_rows, files_begun, run_sql, write_file


def _delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = Path(output_dir, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


@pytest.mark.parametrize(
    "follow, needs_zones, tables, statement",
    [
        pytest.param(
            trips.follow_clean_trips,
            True,
            [TRIPS],
            streams.STREAM_CLEAN_TRIPS_SQL,
            id="clean",
        ),
        pytest.param(
            trips.follow_borough_summary,
            True,
            [TRIPS],
            streams.STREAM_BOROUGH_SUMMARY_SQL,
            id="summary",
        ),
        pytest.param(
            trips.follow_filter_loss,
            False,
            [TRIPS],
            streams.STREAM_FILTER_LOSS_SQL,
            id="loss",
        ),
        pytest.param(
            trips.follow_hourly_zone_demand,
            False,
            [TRIPS, LATE_TRIPS],
            streams.STREAM_HOURLY_ZONE_DEMAND_SQL,
            id="demand",
        ),
    ],
)
def test_trips_are_counted_exactly_once(
    spark, awkward_dir, tmp_path, follow, needs_zones, tables, statement
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    files = [
        path
        for table in tables
        for path in sorted(Path(table.location(awkward_dir)).iterdir())
    ]
    options = {"zones": ZONES.location(awkward_dir)} if needs_zones else {}

    def ingest_files(file_indices, file_times):
        for i in file_indices:
            os.utime(shutil.copy(files[i], input_dir / f"{i}.parquet"), file_times)
        return follow(
            spark, trips=str(input_dir), output=output_dir, files_per_batch=1, **options
        ).wait()

    ingest_files(range(2), file_times=None)
    _delete_last_commit(output_dir)
    # Backdate the remaining files' modification times to simulate files moved into the input directory.
    result_df = ingest_files(range(2, len(files)), file_times=(1e9, 1e9))

    expected = run_sql(statement, awkward_dir)
    assert_rows(result_df.select(expected.column_names), expected)


def test_outlier_dates_are_fully_counted_across_two_batches(
    spark, awkward_dir, tmp_path
):
    days = ["0001-01-01", "0224-01-15", "1582-10-10", "+10001-01-15", None]
    trip_df = spark.read.parquet(
        write_file(tmp_path / "trip.parquet", TRIPS.schema, [DEFAULT_TRIP])
    )
    input_dir = f"{tmp_path}/inbox"
    summary_dir = f"{tmp_path}/summary"
    for copies in (3, 2):
        pickup_times = explode(lit(days * copies).cast("array<timestamp_ntz>"))
        trip_df.withColumn("tpep_pickup_datetime", pickup_times).write.parquet(
            f"{input_dir}/{copies}"
        )
        merge_into_daily_summary(
            spark,
            f"{input_dir}/{copies}",
            ZONES.location(awkward_dir),
            summary_dir,
            str(copies),
        )
        filter_loss_df = trips.follow_filter_loss(
            spark, f"{input_dir}/*", f"{tmp_path}/losses"
        ).wait()
        demand_df = trips.follow_hourly_zone_demand(
            spark, f"{input_dir}/*", f"{tmp_path}/demand"
        ).wait()

    expected = [(day, 5) for day in days]
    assert_rows(
        read_daily_summary(spark, summary_dir).selectExpr(
            "string(pickup_date)", "num_trips"
        ),
        expected,
    )
    assert_rows(
        filter_loss_df.selectExpr("string(pickup_date)", "original_rows"), expected
    )
    assert_rows(
        demand_df.selectExpr("string(date(hour_start))", "num_trips"), expected[:-1]
    )


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    stream = trips.follow_filter_loss(
        spark, str(tmp_path / "inbox"), str(tmp_path / "output"), every="1 second"
    )
    try:
        for count in (1, 2):
            file = write_file(
                tmp_path / f"{count}.parquet", TRIPS.schema, [DEFAULT_TRIP]
            )
            shutil.move(file, tmp_path / "inbox")
            stream.query.processAllAvailable()
            assert stream.read().first().valid_rows == count
    finally:
        stream.query.stop()


@pytest.mark.parametrize(
    "follow", [trips.follow_clean_trips, trips.follow_borough_summary]
)
def test_stream_without_input_files_returns_empty_table(
    spark, tiny_dir, tmp_path, follow
):
    (tmp_path / "inbox").mkdir()
    assert (
        follow(
            spark,
            str(tmp_path / "inbox"),
            ZONES.location(tiny_dir),
            str(tmp_path / "output"),
        )
        .wait()
        .isEmpty()
    )


def test_summary_limits_state_partitions_and_preserves_session_config(
    spark, awkward_dir, tmp_path
):
    input_paths = TRIPS.location(awkward_dir), ZONES.location(awkward_dir)
    with overridden(spark, {"spark.sql.shuffle.partitions": "500"}):
        stream = trips.follow_borough_summary(spark, *input_paths, str(tmp_path))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
        stream.wait()
    assert stream.query.lastProgress.stateOperators[0].numShufflePartitions < 10


def test_scoring_reuses_original_model_after_restart(
    spark, tiny_dir, awkward_dir, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    records = read_records(CENSUS_INTAKE.location(tiny_dir))[:50]

    def ingest_and_score(first_id, census_dir):
        records_with_ids = [
            record | {"intake_id": first_id + i} for i, record in enumerate(records)
        ]
        write_file(
            input_dir / f"{first_id}.parquet", CENSUS_INTAKE.schema, records_with_ids
        )
        return follow_income_scores(
            spark, CENSUS.location(census_dir), str(input_dir), output_dir
        ).wait()

    ingest_and_score(0, tiny_dir)
    _delete_last_commit(output_dir)
    scores = sorted(ingest_and_score(50, awkward_dir).collect())
    assert [row.intake_id for row in scores] == list(range(100))
    assert [row[1:] for row in scores[:50]] == [row[1:] for row in scores[50:]]


def test_stream_opens_partition_files_before_consuming_entire_input_file(
    spark, tmp_path
):
    write_file(
        tmp_path / "inbox" / "ids.parquet",
        "id bigint",
        ({"id": i} for i in range(50_000)),
    )
    ids_df = read_parquet_stream(spark, str(tmp_path / "inbox"), "id bigint")
    df = ids_df.select(
        (col("id") % 3).alias("group"),
        files_begun(tmp_path, last_id=49_999, expected=3),
    )
    stored_df = append_to_table(df, str(tmp_path / "output"), None, "group").wait()
    assert_rows(stored_df.agg(F.count("*"), F.max("files_begun")), [(50_000, 3)])
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
