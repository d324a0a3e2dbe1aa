"""Test benchmark decontamination against a brute-force n-gram search."""

import re
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import Row

from tallyhouse.llm import decontamination
from tallyhouse.llm.corpus import BENCHMARK
from tallyhouse.llm.decontamination import (
    remove_contaminated_passages,
    drop_contaminated,
    find_contamination,
)
from tallyhouse.settings import BROADCAST_LIMIT, overridden
from tallyhouse.sources.tables import create_literal_df
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    same_rows,
    with_conflicting_columns,
)

QUESTION = [f"q{i}" for i in range(30)]
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[10:] + ["more", "words"])),
    (2, "Short, ITEM é"),
    (2, "same id"),
    (None, "nameless item"),
    (3, "..."),
    (4, None),
]


def _word_ngrams(text, n):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    n = n or min(len(words), 13) or 1
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def _expected(doc_id, text):
    hit_positions, item_ids = set(), set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_ngrams = set(_word_ngrams(item_text, None))
        for n in set(map(len, item_ngrams)):
            for start in (
                i
                for i, ngram in enumerate(_word_ngrams(text, n))
                if ngram in item_ngrams
            ):
                hit_positions |= set(range(start, start + n))
                item_ids.add("" if item_id is None else str(item_id))
    n_words = len(_word_ngrams(text, 1))
    return (
        doc_id,
        n_words,
        len(hit_positions),
        sorted(item_ids),
        len(hit_positions) > 0 and 20 * len(hit_positions) >= n_words,
    )


@pytest.fixture
def benchmark_items(spark):
    return create_literal_df(spark, BENCHMARK_ITEMS, BENCHMARK.schema)


@pytest.mark.parametrize("limit", ["1000000", "700"])
def test_hits_match_brute_force_with_single_or_chunked_index(
    spark, benchmark_items, limit
):
    texts = [
        "; ".join(QUESTION).upper() + " more_words",
        " ".join(QUESTION[:12]),
        " ".join(QUESTION[12:20]),
        " ".join(QUESTION[:13] + ["x"] * 247),
        " ".join(QUESTION[:13] + ["x"] * 248),
        "short item é short\nitem É, same id same id; nameless item",
        f"{generate_prose(1, 40_000)} {' '.join(QUESTION[17:])}",
    ]
    rows = make_document_rows(texts) + make_edge_case_rows()
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_hit", "passages", "item_ids", "contaminated"
    )
    with overridden(spark, {BROADCAST_LIMIT: limit}):
        scanned_df = find_contamination(docs_df, benchmark_items)
    actual = collect_rows(
        scanned_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    )
    assert same_rows(actual, [_expected(*row[:2]) for row in rows])
    assert (
        drop_contaminated(scanned_df).filter("extra = 'clash'").count() == len(rows) - 3
    )


def test_removes_contaminated_passages_from_original_text(spark, benchmark_items):
    texts = [
        f"\U0001f600 Before: {'-'.join(QUESTION)}! Between SAME ID.",
        "Clean.",
        None,
    ]
    cleaned_df = remove_contaminated_passages(
        find_contamination(documents(spark, make_document_rows(texts)), benchmark_items)
    )
    assert dict(collect_rows(cleaned_df.select("doc_id", "text"))) == {
        0: "\U0001f600 Before: ! Between .",
        1: "Clean.",
        2: None,
    }


def test_hash_collision_is_not_a_match():
    index = decontamination._build_index([Row(item_id="1", text="two words")], 13)
    matching, colliding = (
        SimpleNamespace(value=index | overrides)
        for overrides in ({}, {"text": "\ntwo birds"})
    )
    assert decontamination._make_scanner(matching)(pa.array(["two words"]))[
        "item_ids"
    ] == (["1"],)
    assert decontamination._make_scanner(colliding)(pa.array(["two words"]))[
        "item_ids"
    ] == ([],)


def test_scans_corpus_once_without_shuffle(spark, tiny_dir, benchmark_items):
    scanned_df = find_contamination(
        spark.read.parquet(f"{tiny_dir}/documents.parquet"), benchmark_items
    )
    plan = get_physical_plan(drop_contaminated(scanned_df), "simple")
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_empty_tables(spark, benchmark_items):
    assert find_contamination(documents(spark, []), benchmark_items).count() == 0
    scanned_df = find_contamination(
        documents(spark, make_document_rows(["same id"])), benchmark_items.limit(0)
    )
    assert collect_rows(scanned_df.select("n_words", "n_hit", "contaminated")) == [
        (2, 0, False)
    ]
