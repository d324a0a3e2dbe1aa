"""Score documents for toxicity with a small recurrent network trained on labelled documents.

Training uses a bounded sample. Scoring evaluates every window of every text, without a shuffle.
"""

from functools import partial
from io import BytesIO

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tallyhouse.llm import window_classifier
from tallyhouse.llm.batches import SliceFunction, with_computed_columns
from tallyhouse.llm.corpus import select_keyed_text, stored, clean_text
from tallyhouse.llm.window_classifier import Classifier, Model
from tallyhouse.sources.tables import create_literal_df

_MODEL_FILE_SCHEMA = "arrays binary"


def _limit_per_label(df: DataFrame, order_col: str, limit: int) -> DataFrame:
    non_toxic, toxic = (
        df.filter(col("label") == label).orderBy(order_col).limit(limit)
        for label in (0, 1)
    )
    return non_toxic.union(toxic)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample ``text`` and ``label`` by hash, capped at ``max_rows`` rows and ``max_bytes`` per label."""
    sampled_labels = _limit_per_label(
        labels.withColumn("draw", xxhash64("doc_id")), "draw", max_rows
    ).drop("draw")
    labelled = (
        select_keyed_text(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .filter(octet_length("text") <= max_bytes)
    )
    texts = stored(
        labelled.select("text_hash", "text", "label").distinct(), "labelled-texts"
    )
    sizes = texts.select("text_hash", "label", octet_length("text").alias("size"))
    running_total = F.sum("size").over(Window.partitionBy("label").orderBy("text_hash"))
    cumulative = (
        _limit_per_label(sizes, "text_hash", max_rows)
        .coalesce(1)
        .withColumn("size", running_total)
    )
    return texts.join(
        broadcast(cumulative.filter(col("size") <= max_bytes)),
        ["text_hash", "label"],
        "left_semi",
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows_per_label: int = 2000,
    max_bytes_per_label: int = 8 * 1024 * 1024,
    steps: int = 400,
    seed: int = 42,
) -> Model:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    At most ``max_rows_per_label`` untruncated texts and ``max_bytes_per_label`` are collected per label,
    regardless of corpus size. The sample is reweighted to match the original class distribution.

    Null labels and null IDs are ignored. An ID with conflicting labels is toxic, and texts are deduplicated.
    Unless both classes are present, the model predicts a constant score, below 0.5 unless all examples are toxic.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    doc_labels = stored(
        valid_labels.groupBy("doc_id").agg(
            F.max(col("toxic").cast("int")).alias("label")
        ),
        "labels",
    )
    sample = _sample_training_data(
        docs, doc_labels, max_rows_per_label, max_bytes_per_label
    ).toArrow()
    sample = sample.sort_by([("text_hash", "ascending"), ("label", "ascending")])
    sample_labels = sample["label"].to_pylist()
    totals = dict(doc_labels.groupBy("label").count().collect())
    weights = {
        label: totals[label] / sum(totals.values()) / sample_labels.count(label)
        for label in set(sample_labels)
    }
    return window_classifier.fit(
        sample["text"].to_pylist(),
        sample_labels,
        [weights[label] for label in sample_labels],
        steps,
        seed,
    )


def save_model(spark: SparkSession, model: Model, location: str) -> None:
    """Save a model to a new location on any Spark-supported file system, as one Parquet row holding a NumPy archive."""
    archive = BytesIO()
    np.savez(
        archive,
        word_hashes=model.word_hashes,
        gram_hashes=model.gram_hashes,
        **model.network,
    )
    create_literal_df(spark, [(archive.getvalue(),)], _MODEL_FILE_SCHEMA).write.parquet(
        location
    )


def load_model(spark: SparkSession, location: str) -> Model:
    """Load a model written by ``save_model``."""
    arrays = dict(
        np.load(
            BytesIO(
                spark.read.schema(_MODEL_FILE_SCHEMA).parquet(location).first().arrays
            )
        )
    )
    return Model(arrays.pop("word_hashes"), arrays.pop("gram_hashes"), arrays)


def _make_scorer(model: Model) -> SliceFunction:
    classifier = Classifier(model)
    return lambda texts: {"score": classifier.scores(texts.to_pylist())}


def score_toxicity(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``: 1 if the score is at or above the threshold, else 0.

    The score is the maximum over the text's windows and depends only on the text. Null or empty text is scored
    as one empty window, and long texts are not truncated. Duplicate rows are preserved, and empty input gives
    empty output. Other columns, including nulls, pass through unless their name collides with an added column.
    """
    scored = with_computed_columns(
        docs.drop("predicted"),
        clean_text(),
        "score double",
        partial(_make_scorer, model),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
