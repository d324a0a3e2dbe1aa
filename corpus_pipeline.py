"""Corpus preprocessing pipeline: quality filtering, line dedup, near-dedup, decontamination and BPE tokenisation.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes the full
output of the previous stage. All stages except the last return the five columns of ``documents``.

In every stage: extra input columns are ignored and dropped regardless of name; nulls in ``lang``, ``source``
and ``n_chars`` pass through; text is never truncated; and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tallyhouse.cli import main
from tallyhouse.llm.byte_bpe import encode_texts, read_ranks
from tallyhouse.llm.corpus import BENCHMARK, DOCUMENTS, stored
from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tallyhouse.llm.line_dedup import apply_bitmaps, keep_bitmaps
from tallyhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tallyhouse.llm.quality import assess_quality, drop_rejected
from tallyhouse.llm.queries import VOCABULARY, token_digests
from tallyhouse.llm.stages import run_stages

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or outside their language's perplexity range.

    Null and empty texts are dropped as too short. Values exactly at a threshold pass. Duplicate rows and
    rows with a null id are evaluated like any other row.
    """
    return drop_rejected(docs, assess_quality(docs)).select(*COLUMNS)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three documents, keeping them in the one with the largest id.

    ``n_chars`` is updated to match. No rows are dropped, even if the text is null or becomes empty. Rows
    with the same id, including null, are treated as one document and have the same lines removed.
    """
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("n_chars"))
    return (
        apply_bitmaps(docs, keep_bitmaps(docs))
        .withColumn("n_chars", n_chars)
        .select(*COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of exact and near duplicates.

    Identical rows are reduced to one. Texts that are null or contain no words never match and are always kept.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), find_near_duplicates(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap passages in the ``benchmark`` table.

    Other rows, including null and empty texts, are unchanged. Rows are evaluated independently, regardless of id.
    """
    return drop_contaminated(
        find_contamination(docs, BENCHMARK.read_as_stored(spark, sf_dir))
    ).select(*COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its packed ``token_ids``, plus digests of the ids and of the decoded text.

    Null and empty texts produce no tokens. Rows are encoded independently, regardless of id.
    """
    encoded_df = encode_texts(docs, read_ranks(VOCABULARY), decode_again=True)
    return encoded_df.select(
        "doc_id", "n_tokens", *token_digests(), "lang", "source", "token_ids"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared directory."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def publish(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Run the pipeline and write each stage's result under the output path. Only incomplete or stale stages run."""
    return run_stages(
        spark, STAGES, data_dir, output, side_tables={"decontamination": [BENCHMARK]}
    )


if __name__ == "__main__":
    main(commands=[publish], program="corpus_pipeline.py")
