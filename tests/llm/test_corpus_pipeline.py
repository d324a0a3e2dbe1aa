"""Test the corpus pipeline end to end, and each stage on edge-case inputs."""

import pytest

import corpus_pipeline
from tallyhouse.llm.corpus import BENCHMARK, DOCUMENTS
from tallyhouse.sources.tables import create_literal_df
from tests.helpers import collect_rows
from tests.llm.corpora import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    same_rows,
    sha256,
    with_conflicting_columns,
    split_words,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_removes_injected_defects_and_keeps_clean_documents(spark, tmp_path):
    boilerplate = "Subscribe to our made-up newsletter."
    question = generate_prose("item", 40)
    single_line_text = generate_prose(0, 200).replace("\n", " ")
    clean_texts = [generate_prose(i, 200) for i in range(10, 70)]
    dirty_texts = [
        "too short",
        " | ".join(f"link{i}" for i in range(200)),
        *(f"{generate_prose(i, 200)}\n{boilerplate}" for i in (2, 3, 4)),
        single_line_text,
        f"{single_line_text} again",
        f"{generate_prose(7, 200)} {question}",
    ]
    documents(spark, make_document_rows(dirty_texts + clean_texts)).write.parquet(
        DOCUMENTS.location(tmp_path)
    )
    create_literal_df(spark, [(1, question)], BENCHMARK.schema).write.parquet(
        BENCHMARK.location(tmp_path)
    )
    expected = {
        2: generate_prose(2, 200),
        3: generate_prose(3, 200),
        4: dirty_texts[4],
        5: single_line_text,
        **dict(enumerate(clean_texts, len(dirty_texts))),
    }
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert dict(collect_rows(result_df.select("doc_id", "decoded_sha256"))) == {
        i: sha256(text) for i, text in expected.items()
    }
    assert (
        result_df.filter("n_tokens = 0 OR 4 * n_tokens != length(token_ids)").count()
        == 0
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, tiny_dir, name):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(
        documents(spark, rows),
        "kept",
        "n_dropped",
        "component_id",
        "contaminated",
        "n_tokens",
    )
    result_df = STAGES[name](spark, docs_df, tiny_dir)
    if name == "byte_bpe":
        assert same_rows(
            collect_rows(result_df.select("doc_id", "decoded_sha256")),
            [(r[0], sha256(r[1] or "")) for r in rows],
        )
    else:
        expected = {
            "quality_rules": [row for row in rows if len(split_words(row[1])) >= 50],
            "near_dedup": set(rows),
        }
        assert result_df.dtypes == documents(spark, []).dtypes
        assert same_rows(collect_rows(result_df), expected.get(name, rows))


def test_line_dedup_recomputes_n_chars(spark, tiny_dir):
    docs_df = documents(
        spark,
        make_document_rows([f"é{i}\na line that all three share" for i in range(3)]),
    )
    assert sorted(
        collect_rows(STAGES["line_dedup"](spark, docs_df, tiny_dir).select("n_chars"))
    ) == [(2,), (2,), (30,)]


def test_pipeline_handles_empty_input(spark, tmp_path):
    for table in (DOCUMENTS, BENCHMARK):
        create_literal_df(spark, [], table.schema).write.parquet(
            table.location(tmp_path)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
