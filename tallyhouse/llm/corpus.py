"""Corpus table definitions and helpers shared by all text operators. Uses only built-in Spark functions."""

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.settings import overridden
from tallyhouse.sources.tables import Table
from tallyhouse.sources.workspace import new_scratch_dir

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
PAGES = Table("pages", "page_id bigint, url string, html string")
BENCHMARK = Table("benchmark", "item_id bigint, text string")

DOCUMENT_KEY = ("doc_id", "text_hash")
WHITESPACE = " \t\n\v\f\r"

# Split skewed join keys across tasks, and clean up shuffle files as soon as the result is written.
_MATERIALISE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def materialise_at(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to ``path``, which must not already exist, and read them back."""
    spark = rows.sparkSession
    with overridden(spark, _MATERIALISE_CONF):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``rows`` as Parquet in a new shared scratch directory so they survive executor loss."""
    return materialise_at(rows, new_scratch_dir(rows.sparkSession, purpose))


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back to rows whose join key may be skewed.

    Spark splits a skewed key across tasks only if neither side of the join reuses the partitioning of its
    aggregation. Materialising the aggregate with ``stored`` also works.
    """
    return aggregated_df.hint("rebalance")


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def clean_text() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses ``lower``, which gives the same result much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def digest(value: Column) -> Column:
    """Return SHA-256 truncated to 128 bits, enough to make collisions negligible at any corpus size."""
    return unhex(substring(sha2(value, 256), 1, 32))


def _text_hash() -> Column:
    return xxhash64(col("text").cast("string")).alias("text_hash")


def select_keyed_text(docs_df: DataFrame, *columns: Column) -> DataFrame:
    """Select a report's inputs: ``DOCUMENT_KEY``, the full cleaned ``text`` and the given columns."""
    return docs_df.select("doc_id", _text_hash(), clean_text().alias("text"), *columns)


def filter_by_report(
    docs_df: DataFrame, report_df: DataFrame, *, once: bool = False
) -> DataFrame:
    """Semi-join ``docs_df`` to ``report_df`` on the document key. With ``once``, also deduplicate by id and text."""
    join_key = temp_column_name()
    report_keys_df = report_df.select(struct(*DOCUMENT_KEY).alias(join_key))
    # Cast up front: an implicit cast in the join would hide the existing partitioning by key and add a shuffle.
    rows = docs_df.withColumn(
        join_key,
        struct("doc_id", _text_hash()).cast(dict(report_keys_df.dtypes)[join_key]),
    )
    if once:
        rows = rows.dropDuplicates([join_key])
    return rows.join(report_keys_df, join_key, "left_semi").drop(join_key)


def update_from_report(
    docs_df: DataFrame,
    report_df: DataFrame,
    value_col: str,
    build_updates: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Set the columns that ``build_updates`` derives from the report's ``value_col`` (null for unmatched documents)."""
    join_key = temp_column_name()
    matched_col = temp_column_name()
    lookup_df = (
        report_df.select(*DOCUMENT_KEY, value_col)
        .dropDuplicates(list(DOCUMENT_KEY))
        .select(struct(*DOCUMENT_KEY), value_col)
        .toDF(join_key, matched_col)
    )
    joined_df = docs_df.withColumn(join_key, struct("doc_id", _text_hash())).join(
        lookup_df, join_key, "left"
    )
    return joined_df.withColumns(build_updates(col(matched_col))).drop(
        join_key, matched_col
    )
