"""Test the toxicity model's gradients against finite differences and its scores against held-out labels."""

from zlib import crc32

import numpy as np
import pytest

from tallyhouse.llm import queries, recurrent, toxicity
from tallyhouse.llm.corpus import DOCUMENTS, LABELS
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity
from tallyhouse.llm.window_classifier import Classifier
from tallyhouse.sources.tables import create_literal_df
from tests.helpers import collect_rows
from tests.llm.corpora import (
    as_dicts,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)

# These insults are synthetic test data.
INSULTS = ["grumblewort", "grumblesnout", "grumblefoot"]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = recurrent.init_network(3, 2, rng)
    inputs = rng.normal(size=(5, 3, 4))
    labels = np.array([0.0, 1.0, 1.0, 0.0])
    weights = rng.uniform(size=4)
    param_grads, input_grads = recurrent.gradients(network, inputs, labels, weights)

    def compute_loss():
        logits = recurrent.logits(network, inputs)
        return weights @ (np.logaddexp(0, logits) - labels * logits)

    for values, gradient in [
        (inputs, input_grads),
        *((network[name], param_grads[name]) for name in network),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-7


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_prose(i, 40)} {INSULTS[i % 3] if i < 60 else ''} {generate_prose(-i, 40)}"
        for i in range(300)
    ]
    labels = [(i, None, int(i < 60)) for i in range(300)] + [
        (0, 1, 0),
        (None, 1, 1),
        (9000, 1, 0),
        (9004, 1, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, make_document_rows(texts) + make_edge_case_rows()),
        "label",
        "toxic",
        "size",
    )
    return train_toxicity(docs, create_literal_df(spark, labels, LABELS.schema))


def test_detects_insults_at_any_position_and_in_unseen_inflections(model):
    words = split_words(generate_prose("unseen", 100))
    classifier = Classifier(model)
    assert (
        min(
            classifier.scores(
                [" ".join([*words[:i], INSULTS[0], *words[i:]]) for i in range(101)]
            )
        )
        > 0.5
    )
    assert (
        classifier.scores([f"{generate_prose('long', 60_000)} GRUMBLEWORTS!"])[0] > 0.5
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "score", "predicted"
    )
    scored_rows = as_dicts(score_toxicity(docs, model))
    assert len(scored_rows) == len(make_edge_case_rows()) and sorted(
        scored_rows[0]
    ) == sorted(docs.columns)
    for row in scored_rows:
        assert row["predicted"] == 0
        assert row["score"] == pytest.approx(
            Classifier(model).scores([row["text"] or ""])[0], abs=1e-5
        )
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_model_trained_without_labels_predicts_non_toxic(spark):
    untrained_model = train_toxicity(
        documents(spark, []), create_literal_df(spark, [], LABELS.schema)
    )
    assert (
        collect_rows(
            score_toxicity(
                documents(spark, make_document_rows(INSULTS)), untrained_model
            ).select("predicted")
        )
        == [(0,)] * 3
    )


def test_training_sample_respects_row_and_byte_limits(spark):
    docs = documents(spark, make_document_rows([f"text {i:05}" for i in range(200)]))
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS label")
    assert (
        toxicity._sample_training_data(
            docs, labels, max_rows=30, max_bytes=10_000
        ).count()
        == 60
    )
    assert (
        toxicity._sample_training_data(docs, labels, max_rows=30, max_bytes=105).count()
        == 20
    )


def test_classifies_held_out_documents_accurately(spark, large_dir):
    labels = {
        doc_id: is_toxic
        for doc_id, _, is_toxic in read_sample_rows(large_dir, "labels")
    }
    scored_rows = as_dicts(queries.toxicity_scores(spark, large_dir))
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in scored_rows
    )
    clean_scores, toxic_scores = (
        np.array(
            [
                row["score"]
                for row in scored_rows
                if row["held_out"] and labels.get(row["doc_id"]) == label
            ]
        )
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.95
    assert (toxic_scores >= 0.5).mean() > 0.8 and (clean_scores >= 0.5).mean() < 0.02


def test_held_out_labels_do_not_leak_into_scores(spark, tiny_dir, tmp_path):
    flipped_label_expr = "IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    LABELS.read(spark, tiny_dir).selectExpr("doc_id", flipped_label_expr).write.parquet(
        LABELS.location(tmp_path)
    )
    DOCUMENTS.read(spark, tiny_dir).select("doc_id", "text").repartition(
        3
    ).write.parquet(DOCUMENTS.location(tmp_path))
    baseline_df = queries.toxicity_scores(spark, tiny_dir).select("doc_id", "score")
    flipped_df = queries.toxicity_scores(spark, str(tmp_path)).select("doc_id", "score")
    assert dict(collect_rows(flipped_df)) == pytest.approx(
        dict(collect_rows(baseline_df)), abs=1e-5
    )
