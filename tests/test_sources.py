"""Tests for CSV, text and Parquet round trips and for the shared workspace."""

import re
from math import inf, nan
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.plans import census_files
from tallyhouse.settings import overridden
from tallyhouse.sources.csv_files import read_csv, write_single_csv
from tallyhouse.sources.csv_lines import parse_with_inferred_schema
from tallyhouse.sources.lines import read_lines
from tallyhouse.sources.parquet import publish_parquet
from tallyhouse.sources.tables import (
    CENSUS_LINES,
    NUMBERED_LINES_SCHEMA,
    create_literal_df,
)
from tallyhouse.sources.workspace import new_scratch_dir, get_checkpoint_dir
from tests.helpers import (
    assert_rows,
    files_begun,
    get_physical_plan,
    collect_rows,
    run_sql,
)

# Synthetic names that incorrect CSV options would corrupt.
EDGE_CASE_NAMES = [
    "a,b",
    " x ",
    'say "hi"',
    "",
    None,
    "a\nb",
    "a\r\nb",
    "back\\",
    '\\"',
    "#1",
    "灯台",
    "\t",
    '"',
    "\\N",
    "null",
]


def test_single_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    rows = [
        (name, number, [1e-7, nan, inf, -inf, None][number % 5])
        for number, name in enumerate(EDGE_CASE_NAMES)
    ]
    df = create_literal_df(spark, rows, "name string, number int, amount double")
    for _ in range(2):
        write_single_csv(df.repartition(4), str(tmp_path), ["number"])
    (csv_file,) = tmp_path.glob("*.csv")
    assert csv_file.read_text("utf-8").startswith("name,number,amount\n")
    assert_rows(read_csv(spark, str(tmp_path), df.schema), rows, ordered=True)


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(spark, tmp_path):
    schema = "code string, number int"
    rows = [("007", 1), (None, 2), ("a/b", 3)]
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        publish_parquet(
            create_literal_df(spark, [("stale", 0)], schema), str(tmp_path), "code"
        )
        assert_rows(
            publish_parquet(
                create_literal_df(spark, rows, schema), str(tmp_path), "code"
            ),
            rows,
        )
    assert len(list(tmp_path.glob("code=*"))) == 3


@pytest.mark.parametrize("write", [publish_parquet, write_single_csv])
@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_non_spark_files_are_never_overwritten(spark, tmp_path, write, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write(spark.range(3), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("foreign", ["notes.txt", "day=1/notes.txt", "x=notes.txt"])
def test_write_fails_on_one_non_spark_file_among_many_part_files(
    spark, tmp_path, foreign
):
    (tmp_path / "day=1").mkdir()
    for name in [*(f"part-{i:05}.parquet" for i in range(400)), foreign]:
        (tmp_path / name).touch()
    with pytest.raises(FileExistsError, match="notes.txt"):
        publish_parquet(spark.range(3), str(tmp_path))
    assert (tmp_path / foreign).exists()


def test_partial_output_from_interrupted_write_is_overwritten(spark, tmp_path):
    (tmp_path / "_temporary" / "0").mkdir(parents=True)
    (tmp_path / "id=7").mkdir()
    (tmp_path / "part-00000.parquet").touch()
    assert_rows(publish_parquet(spark.range(2), str(tmp_path)), [(0,), (1,)])


def test_text_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    lines = ["" if number % 50 == 0 else f"line {number} é" for number in range(1, 901)]
    (tmp_path / "a.csv").write_text("\n".join(lines[:200]) + "\n", "utf-8")
    (tmp_path / "b.csv").write_bytes(("\r\n".join(lines[200:]) + "\r\n").encode())
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert_rows(
            read_lines(spark, str(tmp_path), gapless=True), enumerate(lines, start=1)
        )
        single_pass_df = read_lines(spark, str(tmp_path))
        assert re.findall(
            r"^\(\d+\) (Scan text|Exchange)",
            get_physical_plan(single_pass_df),
            re.MULTILINE,
        ) == ["Scan text"]
        assert [
            line for _, line in sorted(dict(collect_rows(single_pass_df)).items())
        ] == lines


def test_schema_inference_picks_narrowest_compatible_types(spark):
    lines = ["1,  2, 3, 4,", " -5, 9999999999, 2.5e1 , x, ", "too, short"]
    parsed_df = parse_with_inferred_schema(
        create_literal_df(spark, enumerate(lines), NUMBERED_LINES_SCHEMA),
        ["a", "b", "c", "d", "e"],
    )
    assert [dtype for _, dtype in parsed_df.dtypes[1:]] == [
        "int",
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert collect_rows(parsed_df) == [
        (0, 1, 2, 3.0, "4", None),
        (1, -5, 9999999999, 25.0, "x", None),
    ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_load_with_inferred_schema_preserves_all_values(spark, request, data):
    data_dir = request.getfixturevalue(data)
    loaded_df = census_files.census_csv_inferred_load(spark, data_dir)
    inferred_types = run_sql(
        f"{census_files.CENSUS_CSV_INFERRED_TYPES_SQL} ORDER BY ordinal", data_dir
    )
    assert loaded_df.dtypes[1:] == collect_rows(
        inferred_types.select(["column_name", "inferred_type"])
    )

    parsers = [
        {"double": float, "string": str}.get(dtype, int)
        for _, dtype in loaded_df.dtypes[1:]
    ]
    expected = []
    for line_id, line in collect_rows(CENSUS_LINES.read(spark, data_dir)):
        fields = [field.strip(" ") for field in line.split(",")]
        if len(fields) == len(parsers):
            expected.append(
                (
                    line_id,
                    *(
                        parse(field) if field else None
                        for parse, field in zip(parsers, fields)
                    ),
                )
            )
    assert_rows(loaded_df, expected)


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = new_scratch_dir(spark, "x")
    second_dir = new_scratch_dir(spark, "x")
    assert first_dir != second_dir
    assert first_dir.startswith(
        spark.conf.get("spark.checkpoint.dir", get_checkpoint_dir(spark))
    )
    assert publish_parquet(spark.range(3), first_dir).agg(F.sum("id")).first()[0] == 3


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_task_opens_partition_files_before_consuming_all_rows(spark, tmp_path):
    ids_df = spark.range(0, 50_000, 1, 1)
    df = ids_df.select(
        (col("id") % 3).alias("group"),
        files_begun(tmp_path, last_id=49_999, expected=3),
    )
    stored_df = publish_parquet(df, str(tmp_path / "table"), "group")
    assert collect_rows(stored_df.agg(count("*"), F.max("files_begun"))) == [
        (50_000, 3)
    ]
