"""Test PII detection against reference regexes, and the masking of terms that disclose PII."""

import math
import re
from collections import Counter

import pytest
import regex

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import DOCUMENTS
from tallyhouse.llm.personal_data import sanitise
from tallyhouse.settings import BROADCAST_LIMIT, overridden
from tests.helpers import collect_rows
from tests.llm.corpora import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    same_rows,
    read_sample_rows,
    sha256,
    with_conflicting_columns,
)

# All names, addresses and numbers in this file are synthetic test data.
EDGE_CASE_TEXTS = [
    "\U0001f600 a.b@c.example+d@e.example_f@g.example x@y a@b..c @a.b",
    "192.0.2.1 256.1.1.1 1.2.3.4.5.6.7.8 0000192.0.2.00255 99999999999999.1.1.1 1.2.3 7.999.1.1.1.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4222222222222, 4111  1111 1111 1111, 0000000000000000000 0",
    "+1 (555) 010-0199 and +12345678 +1234567890123456 +4222222222222 +192.168.100.200@mail.example",
    "1" * 100_000 + " x " + "a." * 50_000 + "@" + "b." * 50_000 + "c",
    "12 words, " * 20_000 + "user@mail.example " * 5_000,
]


def _digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _passes_luhn(digits):
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _expected(doc_id, text):
    def find_matches(pattern, required=""):
        """Find all matches, first blanking long tokens that lack ``required`` to avoid quadratic backtracking."""
        search_text = re.sub(
            r"\S{1000,}",
            lambda m: m[0] if required in m[0] else "\n" * len(m[0]),
            text or "",
        )
        return list(re.finditer(pattern, search_text))

    matches_by_kind = {
        "email": find_matches(
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "@"
        ),
        "ip": [
            m
            for m in find_matches(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", ".")
            if max(map(int, m[0].split("."))) <= 255
        ],
        "card": [
            m
            for m in find_matches(r"[0-9]([\x20-]?[0-9])+")
            if 13 <= len(_digits(m)) <= 19 and _passes_luhn(_digits(m))
        ],
        "phone": [
            m
            for m in find_matches(r"\+[0-9][\x20().0-9-]+[0-9]")
            if 9 <= len(_digits(m)) <= 15
        ],
    }
    serialised_spans = ",".join(
        f"{kind}:{m.start()}:{m.end()}"
        for kind, matches in matches_by_kind.items()
        for m in matches
    )
    return doc_id, *map(len, matches_by_kind.values()), sha256(serialised_spans)


def test_pii_detection_matches_reference_regexes(spark, sample_dir, tmp_path):
    rows = (
        read_sample_rows(sample_dir)
        + make_document_rows(EDGE_CASE_TEXTS, 5000)
        + make_edge_case_rows()
    )
    documents(spark, rows).write.parquet(DOCUMENTS.location(tmp_path))
    actual = collect_rows(queries.sanitised_personal_data(spark, str(tmp_path)))
    assert same_rows([row[:6] for row in actual], [_expected(*row[:2]) for row in rows])
    assert all(sha256(re.sub(r"(^|,)term:.*", "", row[6])) == row[5] for row in actual)

    # The same terms must be masked in documents with and without PII.
    texts = {row[0]: row[1] for row in rows}
    spans = [
        (row[0], *span)
        for row in actual
        if any(row[1:5])
        for span in re.findall(r"term:(\d+):(\d+)", row[6])
    ]
    disclosing_terms = {
        texts[doc_id][int(start) : int(end)].lower() for doc_id, start, end in spans
    }

    def format_term_spans(text):
        words = regex.finditer(r"[\p{L}\p{M}\p{N}]+", text or "")
        return ",".join(
            f"term:{word.start()}:{word.end()}"
            for word in words
            if word[0].lower() in disclosing_terms
        )

    expected_non_pii = [
        (row[0], format_term_spans(row[1]))
        for row in rows
        if not any(_expected(*row[:2])[1:5])
    ]
    assert same_rows(
        [(row[0], row[6]) for row in actual if not any(row[1:5])], expected_non_pii
    )


def test_disclosing_terms_are_generalised_or_removed(spark):
    background_texts = [
        f"write to the zebra about {generate_prose(i, 20)}" for i in range(200)
    ]
    same_person_texts = [
        f"Write to Zebulon Quaxley{separator} at zq@mail.example"
        for separator in ("", ",", ":")
    ]
    distant_pii_text = f"Quaxley. {'write to the ' * 30}192.0.2.7"
    duplicate_texts = ["Yorvik is at y@mail.example"] * 5
    texts = [
        *same_person_texts,
        distant_pii_text,
        *duplicate_texts,
        None,
        "",
        *(f"at {text}" for text in background_texts),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, make_document_rows(texts)),
        "findings",
        "sanitised",
        "mentions",
        "masked",
    )
    result_df = sanitise(docs_df)
    actual = dict(collect_rows(result_df.select("doc_id", "sanitised")))
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    # "zeb*" is ambiguous because it also matches "zebra", whereas "qua*" would still disclose the name.
    assert actual[1] == "Write to zeb* , at [EMAIL]"
    assert actual[3] == f". {'write to the ' * 30}[IP]"
    # No other text contains "Yorvik", "yor*" or "is".
    assert actual[4] == "  at [EMAIL]"
    assert [actual[i] for i in range(9, len(texts))] == texts[9:]

    # Of 211 documents, 3 contain the address and 4 contain "quaxley",
    # so the term's disclosure score is ln(211 / 4.5) / ln(211 / 3) = 0.905.
    lenient_texts = dict(
        collect_rows(
            sanitise(docs_df, max_disclosure=0.94).select("doc_id", "sanitised")
        )
    )
    assert lenient_texts[1] == "Write to zeb* Quaxley, at [EMAIL]"


def test_masks_name_regardless_of_distance_from_address(spark):
    body = "write to the office " * 50
    pii_texts = [f"Quaxley {body}{'.' * i} zq@mail.example 192.0.2.7" for i in range(5)]
    docs_df = documents(spark, make_document_rows(pii_texts + [f"quay {body}"] * 100))
    actual = dict(collect_rows(sanitise(docs_df).select("doc_id", "sanitised")))
    assert [actual[i] for i in range(5)] == [
        f"qua* {body}{'.' * i} [EMAIL] [IP]" for i in range(5)
    ]


@pytest.mark.parametrize("settings", [{}, {BROADCAST_LIMIT: "0"}])
def test_masks_disclosing_name_in_documents_without_address(spark, settings):
    texts = [
        *["Zebulon Quaxley at zq@mail.example"] * 20,
        *["\U0001f600 QUAXLEY met Zebulon at Quaxley's"] * 2,
    ]
    with overridden(spark, settings):
        result_df = sanitise(
            documents(spark, make_document_rows(texts + ["met at the zebra"] * 300))
        )
        actual = {
            row[0]: row[1:]
            for row in collect_rows(
                result_df.select("doc_id", "sanitised", "findings.start")
            )
        }
    assert actual[0] == ("zeb*  at [EMAIL]", [0, 8, 19])
    assert actual[20] == actual[21] == ("\U0001f600  met zeb* at 's", [2, 14, 25])
    assert actual[22] == ("met at the zebra", [])


def test_disclosing_terms_match_brute_force_across_entity_frequencies(spark):
    addresses = [
        [f"{prefix}{i // n}@mail.example" for prefix, n in zip("abcd", (1, 1, 2, 6))][
            i % 3 :
        ]
        for i in range(12)
    ]
    words = [
        re.findall(r"\w+", generate_prose(i, 40)) + [f"pair{i // 2}", f"six{i // 6}"]
        for i in range(200)
    ]
    texts = [
        " ".join(doc_words + doc_addresses)
        for doc_words, doc_addresses in zip(words, addresses + [[]] * 188)
    ]
    term_counts = Counter(word for doc_words in words for word in set(doc_words))
    entity_counts = Counter(
        address for doc_addresses in addresses for address in doc_addresses
    )
    cooccurrence_counts = Counter(
        (address, word)
        for doc_words, doc_addresses in zip(words, addresses)
        for address in doc_addresses
        for word in set(doc_words)
    )
    disclosing_terms = {
        word
        for (address, word), n in cooccurrence_counts.items()
        if 1
        + math.log(n / (term_counts[word] + 0.5))
        / math.log(200 / entity_counts[address])
        > 0.9
    }
    result_df = (
        sanitise(documents(spark, make_document_rows(texts)))
        .selectExpr("doc_id", "inline(findings)")
        .filter("kind = 'term'")
    )
    actual = [
        (i, texts[i][start:end])
        for i, start, end in collect_rows(result_df.select("doc_id", "start", "end"))
    ]
    assert {1, 2, 6} <= {term_counts[word] for word in disclosing_terms}
    assert same_rows(
        actual,
        [(i, word) for i in range(12) for word in words[i] if word in disclosing_terms],
    )


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).count() == 0
