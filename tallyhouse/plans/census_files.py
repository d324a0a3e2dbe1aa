"""Ingest a headerless, space-padded census CSV file."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.census.records import FIELD_NAMES, NUMERIC_COLUMNS
from tallyhouse.jobs.census import prepare_census, quarantine_census_lines
from tallyhouse.sources.csv_lines import infer_types, parse_with_inferred_schema
from tallyhouse.sources.tables import CENSUS_LINES
from tallyhouse.sources.workspace import new_scratch_dir

_TYPED_FIELDS = ", ".join(
    f"fields[{position}]::{'INT' if name in NUMERIC_COLUMNS else 'VARCHAR'} AS {name}"
    for position, name in enumerate(FIELD_NAMES, start=1)
)

WITH_CHECKED_LINES_SQL = f"""
WITH split AS (
    SELECT *, [nullif(trim(field, ' '), '') FOR field IN string_split(line, ',')] AS fields
    FROM census_lines
    WHERE trim(line, ' ') <> ''
), cells AS (
    SELECT line_id, unnest({list(FIELD_NAMES)}) AS column_name, unnest(range(15)) AS ordinal, unnest(fields) AS field
    FROM split
    WHERE len(fields) = 15
), ranked AS (
    SELECT *, CASE WHEN field IS NULL THEN NULL
                   WHEN regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS INT) IS NOT NULL THEN 1
                   WHEN regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL THEN 2
                   WHEN regexp_full_match(field, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 3
                   ELSE 4 END AS type_rank
    FROM cells
), misfits AS (
    SELECT line_id, arg_min(column_name, ordinal) AS bad_column
    FROM ranked
    WHERE column_name IN {NUMERIC_COLUMNS} AND type_rank > 1
    GROUP BY line_id
), checked AS (
    SELECT *, CASE WHEN len(fields) <> 15 THEN 'field_count' WHEN bad_column IS NOT NULL THEN 'bad_number' END AS reason
    FROM split LEFT JOIN misfits USING (line_id)
)"""


def census_prepare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse census lines into named, typed, trimmed columns and add the income label.

    A line is valid if it has 15 fields and its numeric fields are integers or missing. Empty fields
    become null. Logs the accepted, rejected and per-label counts.
    """
    return prepare_census(spark, CENSUS_LINES.location(data_dir)).rows


CENSUS_PREPARE_JOB_SQL = f"""{WITH_CHECKED_LINES_SQL}
SELECT line_id, {_TYPED_FIELDS}, (income = '>50K')::INT AS label FROM checked WHERE reason IS NULL
"""


def census_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine census lines that do not match the 15-field schema, with a rejection reason.

    These are the lines rejected by ``census_prepare_job``, kept verbatim so they can be fixed and
    resubmitted. Blank lines are excluded.
    """
    return quarantine_census_lines(
        spark, CENSUS_LINES.location(data_dir), new_scratch_dir(spark, "census-rejects")
    )


CENSUS_CSV_REJECTS_SQL = f"""{WITH_CHECKED_LINES_SQL}
SELECT line_id, line, len(fields)::INT AS num_fields, reason, bad_column FROM checked WHERE reason IS NOT NULL
"""


def census_csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each census field from all its values.

    A single non-conforming value widens its field from int to bigint, double or string, so the result
    shows which fields would fail strict schema validation.
    """
    return infer_types(CENSUS_LINES.read(spark, data_dir), FIELD_NAMES)


CENSUS_CSV_INFERRED_TYPES_SQL = f"""{WITH_CHECKED_LINES_SQL}
SELECT column_name, ordinal::INT AS ordinal,
       ['int', 'bigint', 'double', 'string'][coalesce(max(type_rank), 4)] AS inferred_type,
       count(line_id) - count(field) AS null_count
FROM (SELECT unnest({list(FIELD_NAMES)}) AS column_name, unnest(range(15)) AS ordinal)
LEFT JOIN ranked USING (column_name, ordinal)
GROUP BY column_name, ordinal
"""


def census_csv_inferred_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every 15-field census line with an inferred schema, so none is rejected for a type mismatch.

    Intended for exploring an unfamiliar file. Column types depend on the data; jobs use the explicit
    schema of ``census_prepare_job``.
    """
    return parse_with_inferred_schema(CENSUS_LINES.read(spark, data_dir), FIELD_NAMES)
