"""Ingestion jobs for headerless census CSV files. Blank lines are skipped rather than accepted or rejected."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count_if, struct, when

from tallyhouse.census.records import HIGH_INCOME, parse_and_validate_lines, with_label
from tallyhouse.operators.caching import held
from tallyhouse.sources.csv_lines import BLANK, accepted, refused
from tallyhouse.sources.folders import require_disjoint_paths, require_safe_overwrite
from tallyhouse.sources.lines import read_lines
from tallyhouse.sources.parquet import publish_parquet

log = logging.getLogger(__name__)

_LABELS = (0, 1, None)


def _count_lines(validated_df: DataFrame) -> Row:
    reason = col("reason")
    label = (col("record.income") == HIGH_INCOME).cast("int")
    label_counts = [
        count_if(reason.isNull() & label.eqNullSafe(value)).alias(f"label_{value}")
        for value in _LABELS
    ]
    filters = {
        "accepted": reason.isNull(),
        "refused": reason != BLANK,
        "skipped": reason == BLANK,
    }
    return validated_df.agg(
        *(count_if(cond).alias(name) for name, cond in filters.items()), *label_counts
    ).first()


class PreparedCensus:
    """Accepted records (``rows``), with line and label counts computed lazily on first access."""

    def __init__(self, rows: DataFrame, count: Callable[[], Row]) -> None:
        self.rows = rows
        self._count = count

    @cached_property
    def _counts(self) -> Row:
        return self._count()

    @property
    def accepted_lines(self) -> int:
        return self._counts["accepted"]

    @property
    def refused_lines(self) -> int:
        return self._counts["refused"]

    @property
    def labels(self) -> dict[int | None, int]:
        """The number of accepted lines per label, omitting labels that do not occur."""
        return {
            label: count
            for label in _LABELS
            if (count := self._counts[f"label_{label}"])
        }

    def percentage(self, label: int | None) -> float:
        """Return the percentage of accepted lines with the given label."""
        return 100 * self.labels[label] / self.accepted_lines


@dataclass(frozen=True)
class IngestedCensus:
    """The written records and quarantine tables, with accepted, rejected and skipped line counts."""

    records: DataFrame
    quarantine: DataFrame
    accepted_lines: int
    refused_lines: int
    skipped_lines: int


def prepare_census(
    spark: SparkSession, lines: str, output: str | None = None, gapless: bool = False
) -> PreparedCensus:
    """Parse census CSV lines into typed, trimmed and labelled records with named columns.

    If ``output`` is set, the records are written there as Parquet and each line is parsed only once. Otherwise,
    accessing the counts triggers an extra scan. ``gapless`` gives text file lines consecutive ids starting at 1.
    """
    require_disjoint_paths(spark, [lines], [output])
    validated_df = parse_and_validate_lines(read_lines(spark, lines, gapless=gapless))
    if output:
        # An Observation would avoid caching, but in Spark 4.1 it breaks MLlib model scoring in the same session.
        with held(validated_df.select("line_id", "reason", "record")) as cached_df:
            counts = _count_lines(cached_df)
            result = PreparedCensus(
                publish_parquet(with_label(accepted(cached_df)), output), lambda: counts
            )
    else:
        result = PreparedCensus(
            with_label(accepted(validated_df)), lambda: _count_lines(validated_df)
        )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%d lines accepted, %d refused", result.accepted_lines, result.refused_lines
        )
        for label, count in result.labels.items():
            log.info(
                "label %s: %d records (%.2f%%)", label, count, result.percentage(label)
            )
    return result


def quarantine_census_lines(
    spark: SparkSession, lines: str, output: str, gapless: bool = False
) -> DataFrame:
    """Write lines that do not match the 15-field census schema, each with its rejection reason."""
    require_disjoint_paths(spark, [lines], [output])
    return publish_parquet(
        refused(parse_and_validate_lines(read_lines(spark, lines, gapless=gapless))),
        output,
    )


def ingest_census_files(
    spark: SparkSession, files: str, output: str, quarantine: str
) -> IngestedCensus:
    """Load a directory of census text files into a typed table and a quarantine table, accounting for every line.

    The files are read and parsed once, without a shuffle. Rejected lines are written unchanged, with their
    rejection reason and source file. Rerunning overwrites both outputs.
    """
    require_disjoint_paths(spark, [files], [output, quarantine])
    require_safe_overwrite(spark, quarantine)
    validated_df = parse_and_validate_lines(
        spark.read.text(files).selectExpr(
            "value AS line", "_metadata.file_path AS file"
        )
    )
    is_accepted = col("reason").isNull()
    error = when(~is_accepted, struct("line", "reason", "bad_column", "file")).alias(
        "refusal"
    )
    with held(
        validated_df.select(
            "reason", when(is_accepted, col("record")).alias("record"), error
        )
    ) as cached_df:
        records_df = publish_parquet(
            with_label(cached_df.filter(is_accepted).select("record.*")), output
        )
        rejected_df = publish_parquet(
            refused(cached_df).select("refusal.*"), quarantine
        )
        counts = _count_lines(cached_df)[:3]
    log.info("%d lines accepted, %d refused, %d skipped", *counts)
    return IngestedCensus(records_df, rejected_df, *counts)
