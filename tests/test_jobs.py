"""Tests for batch job outputs, reported metrics and the CLI."""

import logging
from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.jobs import census, trips, zones
from tallyhouse.plans import catalog, census_files, trip_jobs, trip_quality, zone_files
from tallyhouse.sources.csv_files import read_csv, write_single_csv
from tallyhouse.sources.merged_table import get_data_location
from tallyhouse.sources.parquet import read_parquet
from tallyhouse.sources.tables import CENSUS_LINES, LATE_TRIPS, TRIPS, ZONES
from tallyhouse.trips.zones import read_zones
from tests import awkward_tables
from tests.helpers import assert_rows, collect_rows, run_sql, write_file


def test_borough_summary_overwrites_both_outputs_and_reports_quality(
    spark, tiny_dir, awkward_dir, tmp_path
):
    zone_file, parquet_dir, csv_dir = (
        str(tmp_path / name) for name in ("zones.csv", "summary.parquet", "summary.csv")
    )
    for data_dir in (tiny_dir, awkward_dir):
        write_single_csv(ZONES.read(spark, data_dir), zone_file)
        result = trips.publish_borough_summary(
            spark, TRIPS.location(data_dir), zone_file, parquet_dir, csv_dir
        )

    rows = collect_rows(result.rows)
    assert_rows(
        read_parquet(spark, parquet_dir, result.rows.schema, "pickup_borough"), rows
    )
    assert_rows(read_csv(spark, csv_dir, result.rows.schema), rows, ordered=True)
    assert len(list(Path(parquet_dir).glob("pickup_borough=*/*.parquet"))) == len(
        {row[0] for row in rows}
    )
    assert len(list(Path(csv_dir).glob("*.csv"))) == 1

    quality = result.quality
    (null_counts,) = run_sql(
        trip_quality.TRIP_NULL_PROFILE_SQL, awkward_dir
    ).to_pylist()
    (filter_loss,) = collect_rows(
        run_sql(trip_quality.TRIP_FILTER_LOSS_REPORT_SQL, awkward_dir)
    )
    assert {"total_rows": quality.original_rows, **quality.nulls} == null_counts
    assert (
        quality.original_rows,
        quality.valid_rows,
        quality.removed_rows,
    ) == filter_loss[:3]
    assert (
        quality.without_borough
        == collect_rows(run_sql(trip_quality.TRIPS_WITHOUT_ZONE_SQL, awkward_dir))[0][
            -1
        ]
    )


def test_duplicate_zone_id_fails_job_before_writing(spark, tiny_dir, tmp_path):
    zone_file = tmp_path / "zones.csv"
    zone_file.write_text("id,borough,zone,area\n1,A,One,x\n1,B,Other,x\n")
    with pytest.raises(ValueError, match="repeats"):
        trips.publish_quick_summary(
            spark, TRIPS.location(tiny_dir), str(zone_file), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "given, output",
    [
        ("raw/day=1", name)
        for name in ("raw/day=1", "raw/x/../day=1/", "raw", "raw/day=1/out", "link")
    ]
    + [("raw/day=*", "raw/day=1")],
)
def test_job_rejects_overlapping_input_and_output_paths(
    spark, tiny_dir, tmp_path, given, output
):
    input_file = write_file(
        tmp_path / "raw/day=1/part-0.parquet",
        TRIPS.schema,
        [awkward_tables.DEFAULT_TRIP],
    )
    (tmp_path / "link").symlink_to(tmp_path / "raw")
    with pytest.raises(ValueError, match="overlaps"):
        trips.store_clean_trips(
            spark,
            f"{tmp_path}/{given}",
            ZONES.location(tiny_dir),
            f"file://{tmp_path}/{output}",
        )
    assert Path(input_file).exists()


def test_census_ingestion_reads_files_once_and_accounts_for_every_line(
    spark, tmp_path, monkeypatch
):
    # This record and the malformed lines are synthetic test data.
    line = "39, Private, 7, HS, 9, Single, ?, Own, White, , 0, 0, 40, Peru, >50K"
    input_dir = tmp_path / "files"
    output_dirs = [str(tmp_path / name) for name in ("records", "quarantine")]
    input_dir.mkdir()
    (input_dir / "a.csv").write_bytes(f"{line}\r\n\r\n{line}\rcut, short\n".encode())
    (input_dir / "b.csv").write_text(f"   \nx{line}")
    census.ingest_census_files(spark, str(input_dir), *output_dirs)
    original_publish = census.publish_parquet

    def publish_and_truncate_input(df, location):
        published_df = original_publish(df, location)
        (input_dir / "b.csv").write_text("")
        return published_df

    monkeypatch.setattr(census, "publish_parquet", publish_and_truncate_input)
    result = census.ingest_census_files(spark, str(input_dir), *output_dirs)
    assert (result.accepted_lines, result.refused_lines, result.skipped_lines) == (
        2,
        2,
        2,
    )
    assert_rows(
        result.records.select("age", "occupation", "sex", "label"),
        [(39, "?", None, 1)] * 2,
    )
    assert_rows(
        result.quarantine.select("line", "reason"),
        [("cut, short", "field_count"), (f"x{line}", "bad_number")],
    )


def test_accepts_trip_files_with_different_column_case_and_compatible_types(
    spark, tiny_dir, tmp_path
):
    input_df = TRIPS.read(spark, tiny_dir).selectExpr(
        "* EXCEPT (pulocationid, dolocationid, passenger_count)",
        "int(pulocationid) AS PULocationID",
        "int(dolocationid) AS DOLocationID",
        "double(passenger_count) AS passenger_count",
    )
    input_df.write.parquet(str(tmp_path / "in"))
    output_dirs = [str(tmp_path / name) for name in ("parquet", "csv")]
    result = trips.publish_borough_summary(
        spark, str(tmp_path / "in"), ZONES.location(tiny_dir), *output_dirs
    )
    assert_rows(
        result.rows, collect_rows(trip_jobs.borough_summary_job(spark, tiny_dir))
    )


def test_clean_table_and_archive_preserve_all_trip_columns(
    spark, awkward_dir, tmp_path
):
    raw_df = TRIPS.read(spark, awkward_dir)
    input_path = TRIPS.location(awkward_dir)
    for _ in range(2):
        clean_df = trips.store_clean_trips(
            spark, input_path, ZONES.location(awkward_dir), str(tmp_path / "clean")
        )
        rejected_df = trips.quarantine_trips(
            spark, input_path, str(tmp_path / "rejected")
        )
        trips.archive_by_day(spark, input_path, str(tmp_path / "archive"))
    assert_rows(
        clean_df.select(raw_df.columns).union(rejected_df.select(raw_df.columns)),
        collect_rows(raw_df),
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "archive")).select(raw_df.columns),
        collect_rows(raw_df),
    )
    assert (tmp_path / "clean" / "pickup_borough=Northam").is_dir()
    assert (tmp_path / "archive" / "pickup_date=1969-12-31").is_dir()


def test_daily_summary_merge_is_idempotent(spark, awkward_dir, tmp_path):
    for table in (TRIPS, LATE_TRIPS, TRIPS, LATE_TRIPS):
        input_paths = table.location(awkward_dir), ZONES.location(awkward_dir)
        trips.merge_into_daily_summary(spark, *input_paths, str(tmp_path), table.name)
    expected = run_sql(trip_jobs.DAILY_SUMMARY_LATE_MERGE_SQL, awkward_dir)
    assert_rows(trips.read_daily_summary(spark, str(tmp_path)), expected)


def test_zone_file_merge_is_idempotent(spark, awkward_dir, tmp_path):
    zone_file = tmp_path / "changes.csv"
    table_dir = str(tmp_path / "lookup")
    zone_file.write_text("\n".join(awkward_tables.ZONE_LINES), "utf-8")
    for _ in range(2):
        zones.create_zone_lookup(spark, ZONES.location(awkward_dir), table_dir)
        zones.merge_zone_file(spark, str(zone_file), table_dir)
        assert_rows(
            read_zones(spark, get_data_location(table_dir)),
            run_sql(zone_files.ZONE_LOOKUP_UPSERT_SQL, awkward_dir),
        )


def test_census_preparation_reports_line_and_label_counts(
    spark, awkward_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "tallyhouse"):
        result = census.prepare_census(
            spark, CENSUS_LINES.location(awkward_dir), str(tmp_path)
        )
    expected = run_sql(census_files.CENSUS_PREPARE_JOB_SQL, awkward_dir)
    labels = expected["label"].to_pylist()
    assert_rows(spark.read.parquet(str(tmp_path)), expected)
    assert result.accepted_lines == len(labels)
    assert (
        result.refused_lines
        == run_sql(census_files.CENSUS_CSV_REJECTS_SQL, awkward_dir).num_rows
    )
    assert result.labels == {label: labels.count(label) for label in (0, 1, None)}
    assert (
        f"label 1: {labels.count(1)} records ({labels.count(1) / len(labels):.2%})"
        in caplog.text
    )


def test_cli_runs_jobs_streams_and_queries(spark, tiny_dir, tmp_path, capsys):
    cli.main(
        [
            "generate-matrix",
            "--output",
            f"{tmp_path}/matrix",
            "--rows",
            "7",
            "--width",
            "3",
        ],
        spark,
    )
    assert [
        len(row.features) for row in spark.read.parquet(f"{tmp_path}/matrix").collect()
    ] == [3] * 7

    cli.main(
        [
            "query",
            "--name",
            "valid_trips",
            "--data-dir",
            tiny_dir,
            "--output",
            f"{tmp_path}/valid",
        ],
        spark,
    )
    cli.main(
        [
            "follow-filter-loss",
            "--trips",
            f"{tmp_path}/valid",
            "--output",
            f"{tmp_path}/loss",
        ],
        spark,
    )
    totals_df = (
        spark.read.parquet(get_data_location(f"{tmp_path}/loss"))
        .groupBy()
        .sum("original_rows", "valid_rows")
    )
    assert totals_df.first() == (spark.read.parquet(f"{tmp_path}/valid").count(),) * 2

    cli.main(["query", "--name", "hourly_demand", "--data-dir", tiny_dir], spark)
    assert "pickup_hour" in capsys.readouterr().out

    cli.main(["explain", "--name", "hourly_demand", "--data-dir", tiny_dir], spark)
    assert "PushedFilters" in capsys.readouterr().out


def test_cli_runs_ad_hoc_sql(spark, awkward_dir, tmp_path):
    statement = """
        SELECT pickup_borough, pickup_zone, trip_distance, fare_amount, total_amount,
               rank() OVER (PARTITION BY pickup_borough ORDER BY total_amount DESC) AS place,
               round(avg(fare_amount) OVER (PARTITION BY pickup_borough), 2) AS usual_fare
        FROM clean_trips
        WHERE pickup_borough NOT IN ('Unknown', 'EWR')
    """
    input_args = [
        "--trips",
        TRIPS.location(awkward_dir),
        "--zones",
        ZONES.location(awkward_dir),
    ]
    cli.main(
        ["ask", "--statement", statement, *input_args, "--output", str(tmp_path)], spark
    )
    expected = collect_rows(catalog()["sql_rank_in_borough"](spark, awkward_dir))
    assert_rows(
        spark.read.parquet(str(tmp_path)), expected, cent_columns=["usual_fare"]
    )


@pytest.mark.parametrize(
    "arguments, names", [([], ["query", "compare-models"]), (["query"], catalog())]
)
def test_help_lists_commands_and_queries(capsys, arguments, names):
    with pytest.raises(SystemExit):
        cli.main([*arguments, "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in names)
