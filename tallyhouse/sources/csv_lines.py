"""Parse DataFrames of numbered CSV lines, preserving each line's id.

Two dialects are supported. *Quoted* files have a header and may enclose fields in double quotes;
they are parsed permissively. *Unquoted* files have no header or quoting, pad their fields with
spaces, and are validated strictly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    from_csv,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    split,
    struct,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.numeric import DECIMAL_PATTERN, parse_decimal, parse_integer
from tallyhouse.sources.lines import drop_blank_lines
from tallyhouse.sources.tables import create_literal_df

# Ordered from narrowest to widest: each type accepts all values of the previous one.
WIDENING_TYPES = ("int", "bigint", "double", "string")
BLANK = "blank"


def _field_types(schema: str) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }


def _cast_field(text: Column, field_type: str) -> Column:
    if field_type not in WIDENING_TYPES:
        raise ValueError(
            f"a CSV field must have one of the types {WIDENING_TYPES}, not {field_type}"
        )
    if field_type == "string":
        return text
    return (
        parse_decimal(text)
        if field_type == "double"
        else parse_integer(text, field_type)
    )


def _trim_to_null(field_expr: str) -> Column:
    return expr(f"nullif(trim({field_expr}), '')")


def _with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` so that Spark does not inline it into downstream filters.

    Predicate pushdown would reparse the line for each field that a filter references. Exploding a
    single-element array blocks the pushdown.
    """
    return explode(array(value))


def parse_quoted_lines(lines_df: DataFrame, schema: str) -> DataFrame:
    """Parse each data line of a quoted file into ``line_id`` and the fields of ``schema``, by position.

    The first non-blank line is the header. Fields that are missing, empty or of the wrong type
    become null, extra fields are dropped, and strings are not trimmed.
    """
    field_types = _field_types(schema)
    non_blank_df = drop_blank_lines(lines_df)
    header_id = non_blank_df.agg(F.min("line_id")).scalar()
    string_schema = ", ".join(f"`{name}` string" for name in field_types)
    return (
        non_blank_df.filter(col("line_id") > header_id)
        .select(
            "line_id", from_csv("line", string_schema, {"escape": '"'}).alias("fields")
        )
        .select(
            "line_id",
            *(
                _cast_field(col("fields")[name], dtype).alias(name)
                for name, dtype in field_types.items()
            ),
        )
    )


def validate_unquoted_lines(lines_df: DataFrame, schema: str) -> DataFrame:
    """Validate each ``line`` of an unquoted file, keeping the input columns and adding typed fields as ``record``.

    ``reason`` is null for a line that matches ``schema``. Otherwise it is 'blank', 'field_count', or
    'bad_number' with the first invalid field named in ``bad_column``.
    """
    field_types = _field_types(schema)
    text_cols = {
        f"_text_{name}": _trim_to_null(f"get(_fields, {index})")
        for index, name in enumerate(field_types)
    }
    record = struct(
        *(
            _cast_field(col(f"_text_{name}"), dtype).alias(name)
            for name, dtype in field_types.items()
        )
    )
    cast_failures = [
        when(isnotnull(f"_text_{name}") & isnull(f"record.{name}"), name)
        for name, dtype in field_types.items()
        if dtype != "string"
    ]
    count_matches = col("num_fields") == len(field_types)
    reason = (
        when(trim("line") == "", BLANK)
        .when(~count_matches, "field_count")
        .when(isnotnull("bad_column"), "bad_number")
    )
    # Each projection reuses columns from the previous one. A single expression would repeat the
    # parsing and generate a method too large for the JVM to JIT-compile.
    return (
        lines_df.withColumn("_fields", split("line", ","))
        .withColumns({"num_fields": size("_fields"), **text_cols})
        .withColumn("record", record)
        .withColumn(
            "bad_column",
            when(count_matches, coalesce(*cast_failures, lit(None).cast("string"))),
        )
        .select(
            *lines_df.columns,
            "num_fields",
            _with_pushdown_barrier(reason).alias("reason"),
            "bad_column",
            "record",
        )
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return ``line_id`` and the typed fields of the lines that passed ``validate_unquoted_lines``."""
    return validated_df.filter(col("reason").isNull()).select("line_id", "record.*")


def refused(validated_df: DataFrame) -> DataFrame:
    """Return the raw lines rejected by ``validate_unquoted_lines`` with their reason, excluding blank lines."""
    return validated_df.filter(col("reason") != BLANK).drop("record")


def infer_types(lines_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Infer the narrowest type and count the nulls for each named field of an unquoted file.

    All lines with the expected field count are scanned. Padding never widens a type, and an
    all-null field defaults to string.
    """
    text = col("text")
    int_rank, bigint_rank, double_rank, string_rank = range(len(WIDENING_TYPES))
    type_rank = (
        when(~text.rlike(DECIMAL_PATTERN), string_rank)
        .when(parse_integer(text, "int").isNotNull(), int_rank)
        .when(parse_integer(text, "bigint").isNotNull(), bigint_rank)
        .when(text.isNotNull(), double_rank)
    )
    field_stats_df = (
        lines_df.select(_with_pushdown_barrier(split("line", ",")).alias("fields"))
        .filter(size("fields") == len(names))
        .select(posexplode("fields").alias("ordinal", "field"))
        .withColumn("text", _trim_to_null("field"))
        .groupBy("ordinal")
        .agg(F.max(type_rank).alias("rank"), count_if(text.isNull()).alias("nulls"))
    )
    columns_df = create_literal_df(
        lines_df.sparkSession, enumerate(names), "ordinal int, column_name string"
    )
    return columns_df.join(field_stats_df, "ordinal", "left").select(
        "column_name",
        "ordinal",
        lit(list(WIDENING_TYPES))[coalesce("rank", lit(string_rank))].alias(
            "inferred_type"
        ),
        zeroifnull("nulls").alias("null_count"),
    )


def parse_with_inferred_schema(lines_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse an unquoted file into ``line_id`` and the named fields, typed by a first pass with ``infer_types``."""
    field_types = {
        row.column_name: row.inferred_type
        for row in infer_types(lines_df, names).collect()
    }
    return accepted(
        validate_unquoted_lines(
            lines_df, ", ".join(f"`{name}` {field_types[name]}" for name in names)
        )
    )
