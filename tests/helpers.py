"""Test helpers for writing small tables, querying them with DuckDB, and comparing results."""

import math
import time
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import arrow_udf

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}


def write_file(path, schema, rows):
    """Write dict rows to a single Parquet file, filling missing columns with nulls."""
    fields = [
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema.split(", "))
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(fields)), path)
    return str(path)


def write_table(table, data_dir, rows, files=1):
    """Write dict rows to a directory of Parquet files and return its location."""
    location = table.location(str(data_dir))
    for file_index in range(files):
        write_file(
            f"{location}/part-{file_index}.parquet",
            table.schema,
            rows[file_index::files],
        )
    return location


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.from_arrow(pq.read_table(path)).create(path.stem)
        return connection.sql(statement).to_arrow_table()


def collect_rows(result):
    """Return the rows of a DataFrame or an Arrow table as tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (1, value)


def _values_match(actual, expected, tolerance):
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _values_match(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance + 1e-9
        )
    return actual == expected


def assert_rows(actual, expected, *, ordered=False, cent_columns=()):
    """Assert that a DataFrame matches an Arrow table or a list of tuples, within floating-point tolerance.

    Values in ``cent_columns`` may differ by one cent, since floating-point error can round a half cent either way.
    """
    tolerances = [0.01 if name in cent_columns else 0.0 for name in actual.columns]
    actual_rows = collect_rows(actual)
    expected_rows = (
        collect_rows(expected) if isinstance(expected, pa.Table) else list(expected)
    )
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(*cell)
            for cell in zip(row, expected_row, tolerances, strict=True)
        ), f"{row} != {expected_row}"


def get_physical_plan(df, mode="formatted"):
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def files_begun(location, last_id, expected):
    """Return a column counting the data files under ``location`` when the row with ``last_id`` is read.

    Polls for up to 20 seconds for the count to reach ``expected``.
    """

    def count_files(ids):
        file_count = 0
        for _ in range(100 if last_id in ids.to_pylist() else 0):
            file_count = len(list(Path(location).rglob("part-*.parquet")))
            if file_count == expected:
                break
            time.sleep(0.2)
        return pa.array([file_count] * len(ids))

    return arrow_udf(count_files, "bigint")("id").alias("files_begun")


def is_cache_empty(spark):
    return spark._jsparkSession.sharedState().cacheManager().isEmpty()
