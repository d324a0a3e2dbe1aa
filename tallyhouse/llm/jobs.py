"""Parquet-to-Parquet jobs that wrap the text operators so they can be run individually or chained.

Jobs preserve all document columns unless stated otherwise. They never overwrite data: an output path that
already exists or overlaps an input is rejected before any processing starts.
"""

import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, make_valid_utf8, struct

from tallyhouse.llm import (
    byte_bpe,
    decontamination,
    line_dedup,
    near_duplicates,
    personal_data,
    quality,
    secret_scan,
    sharding,
    toxicity,
    url_filter,
)
from tallyhouse.llm.corpus import materialise_at, temp_column_name
from tallyhouse.llm.minhash import MinHash
from tallyhouse.sources.folders import exists, require_disjoint_paths

log = logging.getLogger(__name__)


def _check_outputs_and_read_inputs(
    spark: SparkSession, input_paths: Sequence[str], *output_paths: str | None
) -> list[DataFrame]:
    """Check that the output paths are new and do not overlap the inputs, then read the inputs."""
    require_disjoint_paths(spark, input_paths, output_paths)
    for output in filter(None, output_paths):
        if exists(spark, output):
            raise FileExistsError(f"refusing to replace {output}")
    return [spark.read.parquet(path) for path in input_paths]


def _publish(df: DataFrame, path: str) -> DataFrame:
    written = materialise_at(df, path)
    if log.isEnabledFor(logging.INFO):
        log.info("%d rows written to %s", written.count(), path)
    return written


def _publish_if_requested(df: DataFrame, path: str | None) -> DataFrame:
    return _publish(df, path) if path else df


def _pack_passthrough_columns(
    df: DataFrame, *required_columns: str
) -> tuple[DataFrame, list[Column]]:
    """Pack passthrough columns into a struct so an operator cannot overwrite them.

    Return the packed DataFrame and the column expressions that restore the original columns.
    """
    struct_name = temp_column_name()
    passthrough = [name for name in df.columns if name not in required_columns]
    original_columns = [
        col(struct_name)[name].alias(name) if name in passthrough else col(name)
        for name in df.columns
    ]
    return (
        df.select(*required_columns, struct(*passthrough).alias(struct_name))
        if passthrough
        else df
    ), original_columns


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text`` if the column is present."""
    return (
        docs.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


def redact_secrets(
    spark: SparkSession,
    documents: str,
    output: str,
    report: str | None = None,
    owner: str = "source",
    repository: str = "doc_id",
) -> None:
    """Replace likely live credentials with [SECRET], leaving widely copied examples unchanged.

    The report contains the location and verdict of each finding, but never the secret itself.
    """
    (docs,) = _check_outputs_and_read_inputs(spark, [documents], output, report)
    findings = _publish_if_requested(
        secret_scan.find_secrets(docs, owner, repository), report
    )
    _publish(_refresh_n_chars(secret_scan.redact_secrets(docs, findings)), output)


def sanitise_personal_data(
    spark: SparkSession, documents: str, output: str, max_disclosure: float = 0.9
) -> None:
    """Mask addresses, card numbers, phone numbers and related words that exceed the disclosure threshold."""
    (docs,) = _check_outputs_and_read_inputs(spark, [documents], output)
    packed, original_columns = _pack_passthrough_columns(docs, "text")
    sanitised = personal_data.sanitise(packed, max_disclosure).withColumn(
        "text", col("sanitised")
    )
    _publish(_refresh_n_chars(sanitised.select(*original_columns)), output)


def filter_pages(
    spark: SparkSession,
    pages: str,
    outcomes: str,
    output: str,
    max_bad_rate: float = 0.5,
) -> None:
    """Drop pages from hosts classified as bad with high confidence.

    Host reputation is learnt from outcomes, a table with a url column and a boolean bad column.
    """
    crawled, labelled = _check_outputs_and_read_inputs(spark, [pages, outcomes], output)
    urls, original_columns = _pack_passthrough_columns(crawled, "url")
    classified = url_filter.classify_urls(
        urls, url_filter.host_reputation(urls, labelled), max_bad_rate=max_bad_rate
    )
    _publish(
        classified.filter(col("verdict") == url_filter.ALLOW).select(*original_columns),
        output,
    )


def filter_by_quality(
    spark: SparkSession,
    documents: str,
    output: str,
    report: str | None = None,
    band_factor: float = 2.0,
) -> None:
    """Drop short, repetitive and unnatural documents. The report lists each document's signals and perplexity."""
    (docs,) = _check_outputs_and_read_inputs(spark, [documents], output, report)
    quality_report = _publish_if_requested(
        quality.assess_quality(docs, band_factor=band_factor), report
    )
    _publish(quality.drop_rejected(docs, quality_report), output)


def remove_shared_lines(
    spark: SparkSession,
    documents: str,
    output: str,
    min_length: int = 20,
    min_documents: int = 3,
) -> None:
    """Deduplicate lines across documents, keeping each shared line only in the document with the largest id."""
    (docs,) = _check_outputs_and_read_inputs(spark, [documents], output)
    packed, original_columns = _pack_passthrough_columns(docs, "doc_id", "text")
    deduplicated = line_dedup.apply_bitmaps(
        packed, line_dedup.keep_bitmaps(docs, min_length, min_documents)
    )
    _publish(_refresh_n_chars(deduplicated.select(*original_columns)), output)


def remove_near_duplicates(
    spark: SparkSession,
    documents: str,
    output: str,
    report: str | None = None,
    percent: int = 75,
) -> None:
    """Keep one document per near-duplicate cluster. The report maps each document to the one retained.

    The LSH bands are tuned for a similarity of at least 75 percent; at 60 percent they miss one pair in a hundred.
    """
    (docs,) = _check_outputs_and_read_inputs(spark, [documents], output, report)
    clusters = _publish_if_requested(
        near_duplicates.find_near_duplicates(docs, MinHash(percent=percent)), report
    )
    _publish(near_duplicates.drop_near_duplicates(docs, clusters), output)


def decontaminate(
    spark: SparkSession, documents: str, benchmark: str, output: str, cut: bool = False
) -> None:
    """Drop documents contaminated by a benchmark or, if cut is set, remove only the matching passages."""
    docs, benchmark_items = _check_outputs_and_read_inputs(
        spark, [documents, benchmark], output
    )
    packed, original_columns = _pack_passthrough_columns(docs, "text")
    scanned = decontamination.find_contamination(packed, benchmark_items)
    if cut:
        _publish(
            _refresh_n_chars(
                decontamination.remove_contaminated_passages(scanned).select(
                    *original_columns
                )
            ),
            output,
        )
    else:
        _publish(
            decontamination.drop_contaminated(scanned).select(*original_columns), output
        )


def train_toxicity_model(
    spark: SparkSession, documents: str, labels: str, output: str
) -> None:
    """Train and save a toxicity model. The labels table has the columns doc_id and toxic (0 or 1)."""
    docs, toxicity_labels = _check_outputs_and_read_inputs(
        spark, [documents, labels], output
    )
    toxicity.save_model(spark, toxicity.train_toxicity(docs, toxicity_labels), output)


def remove_toxic(
    spark: SparkSession, documents: str, model: str, output: str, threshold: float = 0.5
) -> None:
    """Drop documents that a saved toxicity model scores at or above the threshold."""
    docs, _ = _check_outputs_and_read_inputs(spark, [documents, model], output)
    packed, original_columns = _pack_passthrough_columns(docs, "text")
    scored = toxicity.score_toxicity(
        packed, toxicity.load_model(spark, model), threshold
    )
    _publish(scored.filter(col("predicted") == 0).select(*original_columns), output)


def shard_documents(
    spark: SparkSession,
    documents: str,
    output: str,
    manifest: str,
    shards: int,
    by: str = "lang,source,n_chars",
) -> None:
    """Write evenly sized shards clustered by multiple columns, plus a manifest of each shard's value bounds.

    Adds or overwrites the columns curve_index, shard and slot.
    """
    (docs,) = _check_outputs_and_read_inputs(spark, [documents], output, manifest)
    cluster_columns = by.split(",")
    sharded = sharding.assign_shards(docs, cluster_columns, shards)
    sharding.write_shards(sharded, output)
    _publish(
        sharding.shard_bounds(
            spark.read.schema(sharded.schema).parquet(output), cluster_columns
        ),
        manifest,
    )


def _load_ranks(vocabulary: str) -> byte_bpe.Ranks:
    return byte_bpe.read_ranks(Path(vocabulary).name, str(Path(vocabulary).parent))


def tokenise(spark: SparkSession, documents: str, vocabulary: str, output: str) -> None:
    """Replace text with token_ids and n_tokens. The vocabulary is the path to a local .tiktoken file."""
    (docs,) = _check_outputs_and_read_inputs(spark, [documents], output)
    _publish(byte_bpe.encode_texts(docs, _load_ranks(vocabulary)).drop("text"), output)


def detokenise(spark: SparkSession, tokens: str, vocabulary: str, output: str) -> None:
    """Decode the output of tokenise back into text. Text that was null decodes to an empty string."""
    (encoded,) = _check_outputs_and_read_inputs(spark, [tokens], output)
    packed, original_columns = _pack_passthrough_columns(encoded, "token_ids")
    text = make_valid_utf8(col("decoded").cast("string")).alias("text")
    _publish(
        byte_bpe.decode_ids(packed, _load_ranks(vocabulary))
        .select(*original_columns, text)
        .drop("token_ids", "n_tokens"),
        output,
    )


COMMANDS = (
    redact_secrets,
    sanitise_personal_data,
    filter_pages,
    filter_by_quality,
    remove_shared_lines,
    remove_near_duplicates,
    decontaminate,
    train_toxicity_model,
    remove_toxic,
    shard_documents,
    tokenise,
    detokenise,
)
