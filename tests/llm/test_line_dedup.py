"""Test line deduplication against a dict-based reference implementation."""

from collections import defaultdict

from tallyhouse.llm import line_dedup
from tallyhouse.llm.corpus import stored
from tallyhouse.llm.line_dedup import apply_bitmaps, keep_bitmaps
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_document_rows,
    make_edge_case_rows,
    same_rows,
    with_conflicting_columns,
)

NOTICE = "All rights are reserved."


def _expected(rows):
    def normalise(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)
    canonical_id_by_line = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_id_by_line.get(normalise(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_matches_reference_when_frequent_line_spans_partitions(spark, many_partitions):
    variant = f"\t{NOTICE.upper()}\r"
    texts = [
        f"{NOTICE}\nline {i} is in one document\n{variant}\nline {i // 3} is in three texts"
        for i in range(300)
    ]
    texts += ["é" * 19, "é" * 20] * 3 + ["É" * 20, "\u00a0" + "é" * 20]
    texts += ["twice in just two documents\n" * 400] * 2 + [f"{NOTICE}\nshort\n" * 200]
    rows = make_document_rows(texts) + make_edge_case_rows()
    rows += [
        (None, NOTICE, None, None, None),
        (9999, f"{NOTICE}\n{NOTICE}", "en", "s", 0),
    ]
    rows += rows[:2] + [(9100, "one document, three times", "en", "s", 0)] * 3
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_lines", "n_dropped", "keep_flips", "line", "position"
    )
    cleaned_df = apply_bitmaps(docs_df, keep_bitmaps(docs_df))
    assert sorted(cleaned_df.columns) == sorted(docs_df.columns)
    assert same_rows(
        collect_rows(cleaned_df.select("doc_id", "text", "n_lines", "n_dropped")),
        _expected(rows),
    )


def test_bitmaps_are_run_length_encoded_and_handle_long_texts(spark):
    texts = [
        "a\nb\n" + f"{NOTICE}\n" * 1000 + f"c\n{NOTICE}",
        f"x\n{NOTICE}\n" * 100_000,
        NOTICE,
        "untouched",
    ]
    docs_df = documents(spark, make_document_rows(texts))
    bitmaps_df = keep_bitmaps(docs_df)
    flips = dict(collect_rows(bitmaps_df.select("doc_id", "keep_flips")))
    assert flips == {0: [2, 1002, 1003, 1004], 1: list(range(1, 200_001))}
    assert (
        dict(collect_rows(apply_bitmaps(docs_df, bitmaps_df).select("doc_id", "text")))[
            1
        ]
        == "x\n" * 100_000
    )


def test_sorts_occurrences_once_and_avoids_partition_skew(spark, many_partitions):
    docs_df = documents(
        spark,
        make_document_rows(
            [f"{NOTICE}\nline {i} is in one document" for i in range(4000)]
        ),
    )
    duplicates_df = line_dedup._find_duplicate_occurrences(
        stored(line_dedup._line_hashes(docs_df, 20), "line-hashes"), 3
    )
    plan = get_physical_plan(duplicates_df, "simple")
    assert plan.count("rangepartitioning") == plan.count("- Sort ") == 1
    partition_counts = dict(
        collect_rows(
            duplicates_df.selectExpr("spark_partition_id() AS part")
            .groupBy("part")
            .count()
        )
    )
    assert (
        sum(partition_counts.values()) == 3999 and max(partition_counts.values()) < 1500
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert apply_bitmaps(docs_df, keep_bitmaps(docs_df)).count() == 0
