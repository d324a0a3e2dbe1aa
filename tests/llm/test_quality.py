"""Test the language model against a reference implementation, and quality filtering against counts and labels."""

import math
import random
import re
import string
from collections import Counter
from functools import cache
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import kneser_ney, quality, queries
from tallyhouse.llm.quality import SIGNALS, assess_quality, drop_rejected
from tallyhouse.llm.words import SortedHashIndex
from tallyhouse.settings import BROADCAST_LIMIT, overridden
from tallyhouse.sources.tables import create_literal_df
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.corpora import (
    as_dicts,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    same_rows,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)

SEQUENCES_SCHEMA = "id int, language bigint, tokens array<bigint>, weight double"


def _ngrams(tokens, order):
    padded = ["<s>"] * (order - 1) + tokens
    return [tuple(padded[i : i + order]) for i in range(len(tokens))]


def _fit_reference_model(sequences, order, min_occurrences):
    counts = {
        order: Counter(
            ngram for tokens in sequences for ngram in _ngrams(tokens, order)
        )
    }
    occurrences = Counter(
        ngram[i:] for ngram in counts[order].elements() for i in range(order)
    )
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    totals = Counter()
    backoff_mass = Counter()
    discounted_counts = Counter()
    for ngram_counts in counts.values():
        n, discounts = Counter(ngram_counts.values()), {}
        for k, default in ((1, 0.5), (2, 1.0), (3, 1.5)):
            estimate = (
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                if n[k] and n[1] + n[2]
                else 0
            )
            discounts[k] = estimate if 0 < estimate < k else default
        for ngram, count in ngram_counts.items():
            discounted_counts[ngram] = (
                count - discounts[min(count, 3)]
                if occurrences[ngram] >= min_occurrences
                else 0
            )
            totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += count - discounted_counts[ngram]

    def probability(ngram):
        lower_order_prob = (
            probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(counts[1]) + 1)
        )
        context = ngram[:-1]
        return (
            (discounted_counts[ngram] + backoff_mass[context] * lower_order_prob)
            / totals[context]
            if totals[context]
            else lower_order_prob
        )

    return probability


@pytest.mark.parametrize("order, least", [(1, 1), (3, 1), (3, 2)])
def test_perplexity_matches_reference_at_any_broadcast_limit(spark, order, least):
    rng = random.Random(1)
    languages, vocabulary = (
        [rng.getrandbits(64) - 2**63 for _ in range(size)] for size in (3, 300)
    )

    def sample_sequence(vocab_size):
        return rng.choices(
            vocabulary[:vocab_size],
            [1 / (rank + 1) for rank in range(vocab_size)],
            k=rng.randrange(1, 60),
        )

    train_rows = [(i, languages[i % 2], sample_sequence(200), 1.0) for i in range(80)]
    held_out_rows = [
        (i, languages[i % 2], sample_sequence(300), 1.0) for i in range(80, 100)
    ]
    reference_models = {
        languages[i]: _fit_reference_model(
            [row[2] for row in train_rows[i::2]], order, least
        )
        for i in (0, 1)
    }
    expected = {
        i: math.exp(
            -sum(
                math.log(reference_models[language](ngram))
                for ngram in _ngrams(tokens, order)
            )
            / len(tokens)
        )
        for i, language, tokens, _ in train_rows + held_out_rows
    }
    model = kneser_ney.fit(
        create_literal_df(spark, train_rows, SEQUENCES_SCHEMA), order, least
    )
    unscorable_rows = [
        (100, languages[0], [], 1.0),
        (101, languages[2], vocabulary[:5], 1.0),
    ]
    eval_df = create_literal_df(
        spark, train_rows + held_out_rows + unscorable_rows, SEQUENCES_SCHEMA
    )
    actual = dict(
        collect_rows(
            kneser_ney.with_perplexity(eval_df, model).select("id", "perplexity")
        )
    )
    for limit in ("0", "10000"):
        with overridden(spark, {BROADCAST_LIMIT: limit}):
            assert (
                dict(
                    collect_rows(
                        kneser_ney.with_perplexity(eval_df, model).select(
                            "id", "perplexity"
                        )
                    )
                )
                == actual
            )
    assert actual.pop(100) is None and actual.pop(101) is None
    assert actual == pytest.approx(expected, rel=1e-5)


def test_tokeniser_keeps_short_words_and_maps_long_words_to_shapes():
    words = [
        "a",
        "quick",
        "brown",
        "Foxes,",
        "Émile,",
        "the",
        "The",
        "12345",
        "WIN!!",
        "NOW$$$",
        "a",
    ]
    (tokens,) = quality._make_metrics_extractor(3)(pa.array([" ".join(words)]))[
        "tokens"
    ].to_pylist()
    assert [tokens.index(token) for token in tokens] == [
        0,
        1,
        1,
        3,
        3,
        5,
        6,
        7,
        8,
        8,
        0,
    ]
    # N-gram hashes combine tokens with XOR, so distinct tokens must differ in about half their bits.
    assert all(
        12 < ((a ^ b) % 2**64).bit_count() < 52 for a, b in combinations(set(tokens), 2)
    )


def _expected_signals(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    base_failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_signals_match_reference_counts(spark, tiny_dir):
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words,
        unique_words[1:],
        unique_words[:25] + ["x"] * 25,
        unique_words[:24] + ["x"] * 26,
    ]
    texts = [
        "a b\n \n \na b\na b \n\n<#>\n<#>",
        "a a a",
        "a a a a",
        *(" ".join(words) for words in boundary_cases),
    ]
    rows = (
        read_sample_rows(tiny_dir)
        + make_document_rows(texts, 5000)
        + make_edge_case_rows()
    )
    report = assess_quality(
        with_conflicting_columns(
            documents(spark, rows), "kept", "n_words", "family", "perplexity"
        )
    )
    assert same_rows(
        collect_rows(report.select("doc_id", *SIGNALS, "base_failed")),
        [_expected_signals(*row[:2]) for row in rows],
    )
    assert (
        report.filter(
            "base_failed AND kept OR (n_words = 0) != (perplexity IS NULL)"
        ).count()
        == 0
    )


def test_rejects_low_and_high_perplexity_but_keeps_duplicated_clean_text(spark):
    # The menus and the garbled text are synthetic test data.
    menus = [
        " | ".join(
            word for word in split_words(generate_prose(-i, 300)) if len(word) == 6
        )
        for i in range(1, 9)
    ]
    rng = random.Random(0)
    garbled_text = " ".join("".join(rng.choices("qxzwj0189", k=3)) for _ in range(150))
    clean_texts = [generate_prose(i, 200) for i in range(400)] + [
        f"{generate_prose('copied', 200)} {i}" for i in range(300)
    ]
    rows = make_document_rows([*menus, garbled_text, *clean_texts]) + [
        (-1, menus[0], "rare", None, None)
    ]
    rows += [
        (-2, clean_texts[0], "rare", None, None),
        *[(-3, garbled_text, None, None, None)] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept")
    report = assess_quality(docs)
    rows_by_id = {row["doc_id"]: row for row in as_dicts(report)}
    assert all(
        rows_by_id[i]["perplexity"] < rows_by_id[i]["min_perplexity"] for i in range(8)
    )
    assert rows_by_id[8]["perplexity"] > rows_by_id[8]["max_perplexity"]
    assert rows_by_id[-1]["perplexity"] < rows_by_id[-1]["min_perplexity"]
    assert rows_by_id[-3]["perplexity"] > rows_by_id[-3]["max_perplexity"]
    assert report.count() == len(rows)
    filtered_df = drop_rejected(docs, report)
    assert filtered_df.columns == docs.columns
    assert sorted(row[0] for row in collect_rows(filtered_df)) == [-2, *range(9, 709)]


def test_char_tokeniser_emits_one_token_per_word_character():
    char_sequences = quality._make_char_tokeniser()(
        pa.array([" ab\t\n\U0001f600a", "", " ", "b\x00 "])
    )["tokens"].to_pylist()
    tokens = sum(char_sequences, [])
    assert [
        [tokens.index(token) for token in sequence] for sequence in char_sequences
    ] == [[0, 1, 2, 3, 0, 2], [], [], [1, 7, 2]]
    assert 0 not in tokens


def test_gibberish_in_long_words_is_rejected(spark):
    # The corrupted text is synthetic. It keeps the short words, word shapes and punctuation of the first clean text.
    rng = random.Random(0)
    clean_texts = [generate_prose(i, 200) for i in range(100)]
    gibberish = re.sub(
        r"\w{4,}",
        lambda m: "".join(rng.choices(string.ascii_lowercase, k=len(m[0]))),
        clean_texts[0],
    )
    rows_by_id = {
        row["doc_id"]: row
        for row in as_dicts(
            assess_quality(
                documents(spark, make_document_rows([*clean_texts, gibberish]))
            )
        )
    }
    assert [doc_id for doc_id, row in rows_by_id.items() if not row["kept"]] == [100]
    assert rows_by_id[100]["char_perplexity"] > rows_by_id[100]["max_char_perplexity"]


def test_joining_duplicate_weights_does_not_shuffle_texts(spark, monkeypatch):
    original_fit, plans = kneser_ney.fit, []

    def fit_spy(sequences, *args, **kwargs):
        plans.append(get_physical_plan(sequences))
        return original_fit(sequences, *args, **kwargs)

    monkeypatch.setattr(kneser_ney, "fit", fit_spy)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assess_quality(
            documents(
                spark,
                make_document_rows([generate_prose(i % 25, 60) for i in range(30)]),
            ),
            order=1,
        )
    assert len(plans) == 2
    assert not any("hashpartitioning" in plan for plan in plans)


def test_ngrams_are_deduplicated_per_slice_for_counting_and_lookup(monkeypatch):
    sequences = pa.array(
        [{"text": "abc " * 1000, "language": 2**61 + 12345, "units": 3}] * 5
    )
    weighted_counts = kneser_ney._make_ngram_counter(3, quality._make_char_tokeniser)(
        sequences
    )["units"]
    occurrences = Counter(_ngrams(list("abc " * 1000), 3))
    assert sorted(weighted_counts) == sorted(
        15 * count for count in occurrences.values()
    )

    original_find = SortedHashIndex.find
    lookup_sizes = []

    def find_spy(index, keys):
        lookup_sizes.append(len(keys))
        return original_find(index, keys)

    monkeypatch.setattr(SortedHashIndex, "find", find_spy)
    empty_broadcast = SimpleNamespace(
        value=(np.empty(0, np.uint64), np.empty(0, np.int32))
    )
    result = kneser_ney._make_scorer(empty_broadcast, 3, quality._make_char_tokeniser)(
        sequences
    )
    assert sum(lookup_sizes) == 6 * len(occurrences)
    assert [len(misses) for misses in result["missed"]] == [6 * 4000] * 5


def test_char_tokenisation_is_fused_with_counting_and_scoring(spark, monkeypatch):
    original_stored, plans = kneser_ney.stored, []

    def stored_spy(df, purpose):
        if purpose in ("ngrams", "head-scores"):
            plans.append(get_physical_plan(df, "simple"))
        return original_stored(df, purpose)

    monkeypatch.setattr(kneser_ney, "stored", stored_spy)
    assess_quality(
        documents(
            spark, make_document_rows([generate_prose(i, 60) for i in range(30)])
        ),
        order=1,
    )
    assert [len(re.findall("ArrowEvalPython|MapInArrow", plan)) for plan in plans] == [
        1,
        1,
        1,
        1,
    ]
    assert not any("arrays_zip" in plan for plan in plans)


def test_char_perplexity_matches_reference_across_slices(spark):
    texts = [
        "",
        "a",
        " ",
        generate_prose("long", 30_000),
        "",
        *(generate_prose(i, 400) for i in range(80)),
        "\U0001f600 \x00",
        "",
    ]
    languages = [random.Random(seed).getrandbits(63) for seed in (1, 2)]
    char_sequences = [
        list("".join(f"{word} " for word in split_words(text))) for text in texts
    ]
    reference_models = [
        cache(_fit_reference_model(char_sequences[i::2], 3, 2)) for i in (0, 1)
    ]
    expected = {
        i: math.exp(
            -sum(
                math.log(reference_models[i % 2](ngram)) for ngram in _ngrams(tokens, 3)
            )
            / len(tokens)
        )
        for i, tokens in enumerate(char_sequences)
        if tokens
    }
    half_weight_rows = [
        (i, languages[i % 2], text, 0.5) for i, text in enumerate(texts)
    ]
    df = create_literal_df(
        spark, half_weight_rows, "id int, language bigint, text string, weight double"
    ).coalesce(1)
    model = kneser_ney.fit(df.union(df), 3, 2, quality._make_char_tokeniser)
    for limit in ("10000", "10000000"):
        with overridden(spark, {BROADCAST_LIMIT: limit}):
            scored_df = kneser_ney.with_perplexity(
                df, model, quality._make_char_tokeniser
            )
        actual = dict(collect_rows(scored_df.select("id", "perplexity")))
        assert [
            actual.pop(i) for i, tokens in enumerate(char_sequences) if not tokens
        ] == [None] * 4
        assert actual == pytest.approx(expected, rel=1e-5)


def test_quality_filter_agrees_with_sample_labels(spark, sample_dir):
    labels = {
        doc_id: label for doc_id, label, _ in read_sample_rows(sample_dir, "labels")
    }
    report = as_dicts(
        queries.perplexity_quality(spark, sample_dir).filter("NOT base_failed")
    )
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["kept"]) for row in report
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_assess_quality_handles_empty_input(spark):
    assert assess_quality(documents(spark, [])).count() == 0
