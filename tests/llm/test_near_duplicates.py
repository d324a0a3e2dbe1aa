"""Test near-duplicate components against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tallyhouse.sources.tables import create_literal_df
from tests.helpers import collect_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    same_rows,
    with_conflicting_columns,
    split_words,
)


def _find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def _shingles(text):
    words = split_words(ascii_lower(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def _expected(texts):
    shingle_sets = [_shingles(text) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    roots = _find_component_roots(
        range(len(shingle_sets)),
        [
            (i, j)
            for (i, a), (j, b) in pairs
            if a and 100 * len(a & b) >= 75 * len(a | b)
        ],
    )
    return [(i, len(shingle_sets[i]), root, i == root) for i, root in roots.items()]


def _make_edge_case_texts():
    rng = random.Random(3)

    def replace_random_words(original, n_edits):
        words = split_words(original)
        for position in rng.sample(range(len(words)), n_edits):
            words[position] = f"edit{rng.random()}"
        return " ".join(words)

    word_sequence = [f"w{i}" for i in range(700)]
    texts = [
        " ".join(word_sequence[start : start + 100]) for start in range(0, 600, 12)
    ]
    texts += [
        replace_random_words(generate_prose("no original", 120), rng.randint(1, 5))
        for _ in range(150)
    ]
    texts += [
        f"{generate_prose('passage', 80)} {generate_prose(i, rng.randint(5, 60))}"
        for i in range(150)
    ]
    texts += [generate_prose("copied", 60)] * 100 + [
        generate_prose("copied", 60).upper().replace("É", "é")
    ]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
        "A  b",
        "a b",
        "a b c",
        "É",
        "é",
    ]
    texts += ["", "", " \n", None, None]
    rng.shuffle(texts)
    return texts


def test_components_match_pairwise_comparison(spark):
    texts = _make_edge_case_texts()
    report_df = find_near_duplicates(documents(spark, make_document_rows(texts)))
    assert same_rows(collect_rows(report_df.drop("text_hash")), _expected(texts))


def test_small_blocks_find_edges_missed_by_hub_comparison(spark):
    """Each document matches only its pair, but all of its LSH bands likely come from the shared passage."""
    passage = " ".join(f"w{i}" for i in range(2000))
    texts = [f"{passage} {generate_prose(i // 2, 25)} {i}" for i in range(40)]
    report_df = find_near_duplicates(
        documents(spark, make_document_rows(texts)),
        MinHash(percent=99, bands=3),
        block_shingles=9000,
    )
    assert sorted(collect_rows(report_df.select("doc_id", "component_id"))) == [
        (i, i - i % 2) for i in range(40)
    ]


def test_keeps_one_row_per_component_on_edge_cases(spark):
    rows = make_edge_case_rows()
    duplicate_rows = [
        (None, rows[8][1], "en", None, 0),
        (9004, rows[7][1] + " more", "en", None, 0),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows + duplicate_rows),
        "kept",
        "component_id",
        "signature",
        "document",
    )
    report_df = find_near_duplicates(docs_df)
    assert report_df.count() == len(rows) + 2
    assert same_rows(
        collect_rows(report_df.filter("NOT kept").select("doc_id", "component_id")),
        [(None, 9005), (9004, 9004)],
    )
    deduplicated_df = drop_near_duplicates(docs_df, report_df)
    assert deduplicated_df.columns == docs_df.columns
    assert same_rows(
        [row[0] for row in collect_rows(deduplicated_df)], [row[0] for row in set(rows)]
    )


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_handles_chains_hubs_and_self_loops(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [(999, leaf) for leaf in range(500, 700)] + [(7, 7), (500, 999)]
    roots = _find_component_roots({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_literal_df(spark, [*edges, (None, 3)], "a bigint, b bigint")
    )
    assert dict(collect_rows(components_df)) == {
        node: root for node, root in roots.items() if node != root
    }


def test_minhash_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        MinHash(percent=0)
