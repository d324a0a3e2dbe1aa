"""Test that a pipeline resumes after an interruption and reruns stages whose inputs have changed."""

import pytest

from tallyhouse.llm.corpus import BENCHMARK, DOCUMENTS
from tallyhouse.llm.stages import run_stages
from tests.helpers import write_file, write_table


@pytest.fixture
def data_dir(tmp_path):
    input_dir = str(tmp_path / "data")
    write_file(
        f"{input_dir}/documents.parquet/first.parquet",
        DOCUMENTS.schema,
        [{"doc_id": i} for i in range(10)],
    )
    write_file(
        f"{input_dir}/benchmark.parquet/first.parquet",
        BENCHMARK.schema,
        [{"item_id": 2}],
    )
    return input_dir


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def make_filter_stage(condition, calls):
    def stage(spark, docs, data_dir):
        calls.append(condition)
        return docs.filter(condition)

    return stage


def collect_doc_ids(docs):
    return sorted(row.doc_id for row in docs.collect())


def test_resume_reruns_only_the_incomplete_stage(spark, data_dir, output, tmp_path):
    def fail_after_partial_write(spark, docs, data_dir):
        # Simulate a partially written table.
        write_file(
            f"{output}/2-large/attempt-1/part-0.parquet",
            DOCUMENTS.schema,
            [{"doc_id": 99}],
        )
        raise InterruptedError

    calls = []
    even_stage = ("even", make_filter_stage("doc_id % 2 = 0", calls))
    with pytest.raises(InterruptedError):
        run_stages(
            spark, [even_stage, ("large", fail_after_partial_write)], data_dir, output
        )
    for _ in range(2):
        assert collect_doc_ids(
            run_stages(
                spark,
                [even_stage, ("large", make_filter_stage("doc_id > 4", calls))],
                data_dir,
                output,
            )
        ) == [6, 8]
    assert calls == ["doc_id % 2 = 0", "doc_id > 4"]
    assert (tmp_path / "out/2-large/attempt-1/part-0.parquet").exists()


@pytest.mark.parametrize(
    ("file", "expected"), [("second", [6, 8, 12]), ("first", [12])]
)
def test_adding_or_replacing_documents_reruns_all_stages(
    spark, data_dir, output, file, expected
):
    stages = [
        ("even", make_filter_stage("doc_id % 2 = 0", [])),
        ("large", make_filter_stage("doc_id > 4", [])),
    ]
    first_run_df = run_stages(spark, stages, data_dir, output)
    write_file(
        f"{data_dir}/documents.parquet/{file}.parquet",
        DOCUMENTS.schema,
        [{"doc_id": 11}, {"doc_id": 12}],
    )
    assert collect_doc_ids(run_stages(spark, stages, data_dir, output)) == expected
    assert collect_doc_ids(first_run_df) == [6, 8]


def test_completed_stage_reruns_when_upstream_stage_changes(spark, data_dir, output):
    large_stage = ("large", make_filter_stage("doc_id > 4", []))
    run_stages(
        spark,
        [("even", make_filter_stage("doc_id % 2 = 0", [])), large_stage],
        data_dir,
        output,
    )
    assert collect_doc_ids(
        run_stages(
            spark,
            [("odd", make_filter_stage("doc_id % 2 = 1", [])), large_stage],
            data_dir,
            output,
        )
    ) == [5, 7, 9]


def test_side_table_change_reruns_only_its_consumer_and_downstream_stages(
    spark, data_dir, output
):
    def drop_benchmark_docs(spark, docs, data_dir):
        return docs.join(
            BENCHMARK.read(spark, data_dir).selectExpr("item_id AS doc_id"),
            "doc_id",
            "left_anti",
        )

    calls, side_tables = [], {"unlisted": [BENCHMARK]}
    even_stage = ("even", make_filter_stage("doc_id % 2 = 0", calls))
    small_stage = ("small", make_filter_stage("doc_id < 7", calls))
    stages = [even_stage, ("unlisted", drop_benchmark_docs), small_stage]
    assert collect_doc_ids(
        run_stages(spark, stages, data_dir, output, side_tables)
    ) == [0, 4, 6]
    write_file(
        f"{data_dir}/benchmark.parquet/second.parquet",
        BENCHMARK.schema,
        [{"item_id": 4}],
    )
    assert collect_doc_ids(
        run_stages(spark, stages, data_dir, output, side_tables)
    ) == [0, 6]
    assert calls == ["doc_id % 2 = 0", "doc_id < 7", "doc_id < 7"]


def test_stage_with_empty_output_is_marked_complete(spark, data_dir, output):
    calls = []
    stages = [
        ("none", make_filter_stage("false", calls)),
        ("all", make_filter_stage("true", calls)),
    ]
    for _ in range(2):
        assert collect_doc_ids(run_stages(spark, stages, data_dir, output)) == []
    assert calls == ["false", "true"]


def test_rejects_output_path_inside_input_table(spark, tmp_path):
    with pytest.raises(ValueError, match="overlaps"):
        run_stages(
            spark, [], str(tmp_path), f"{write_table(DOCUMENTS, tmp_path, [])}/out"
        )
