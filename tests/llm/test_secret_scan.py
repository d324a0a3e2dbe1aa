"""Test secret detection against reference regexes, and classification of secrets by ownership."""

import re

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import DOCUMENTS
from tallyhouse.llm.secret_scan import find_secrets, redact_secrets
from tests.helpers import collect_rows
from tests.llm.corpora import (
    as_dicts,
    documents,
    make_document_rows,
    make_edge_case_rows,
    same_rows,
    read_sample_rows,
    sha256,
    with_conflicting_columns,
)

# All credentials in this file are fake test values.
ACCESS = "AKIA" + "Q3ZP7TWN5RB2XJ6D"
HEX = "0123456789abcdef" * 2
OWN_TOKEN = "zq_4Fh7Kp2Lm9Xw3Rt8Yv6Bn1Cd"
COPIED_TOKEN = "pk_9Gj2Hs5Nc8Vb4Mz7Qw1Er6Ty"
EDGE_CASE_TEXTS = [
    f"\U0001f600 Password = 'hunter2hunter2' and {ACCESS}, x{HEX}x",
    f'{{"API_KEY": "{HEX}"}} apikey=short token: secret: longenoughvalue',
    f"to\u212aen=notakeyword1 AKIA12345678901 AKIA123456789012 {HEX[1:]} passwd\t=notspacesonly",
    "token=secret=abcdefgh secret=1234567 secret=12345678",
    "filler " * 50_000 + f"secret:{ACCESS}",
]


def _expected_scan_row(doc_id, text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(assignment_pattern, text or "", re.I | re.A)
            if len(m[2]) >= 8
        ],
        "access": [
            m for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16
        ],
        "hex": [m for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32],
    }
    spans = sorted(
        ((kind, m) for kind, matches in matches_by_kind.items() for m in matches),
        key=lambda span: span[1].start(),
    )
    serialised_spans = ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in spans)
    return (
        doc_id,
        *map(len, matches_by_kind.values()),
        sha256(serialised_spans),
        serialised_spans,
    )


def test_known_secret_formats_match_reference_regexes(spark, sample_dir, tmp_path):
    rows = (
        read_sample_rows(sample_dir)
        + make_document_rows(EDGE_CASE_TEXTS, 5000)
        + make_edge_case_rows()
    )
    documents(spark, rows).write.parquet(DOCUMENTS.location(tmp_path))
    actual = collect_rows(queries.secret_ownership(spark, str(tmp_path)))
    assert same_rows(
        [row[:6] for row in actual], [_expected_scan_row(*row[:2]) for row in rows]
    )


def test_owner_count_distinguishes_examples_from_live_secrets(spark):
    rows = [(i, f"{ACCESS} {COPIED_TOKEN}", "en", f"owner{i % 3}", 0) for i in range(5)]
    rows += [(i, f"{OWN_TOKEN} token={HEX}.", "en", None, 0) for i in range(10, 30)]
    rows += [(40, f"password=changeme1 secret={HEX}", "en", "owner0", 0)] * 6 + [
        (None, None, None, None, None)
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "findings", "owner", "candidates"
    )
    report = find_secrets(docs)
    fields = ("kind", "verdict", "n_owners", "n_repositories")
    findings_by_doc = {
        row["doc_id"]: [tuple(map(finding.get, fields)) for finding in row["findings"]]
        for row in as_dicts(report)
    }
    assert report.count() == len(rows)
    assert findings_by_doc[0] == [("access", "example", 3, 5)]
    assert findings_by_doc[10] == [
        ("opaque", "live", 1, 20),
        ("assign", "live", 1, 20),
        ("hex", "live", 2, 21),
    ]
    assert findings_by_doc[40] == [
        ("assign", "placeholder", 1, 1),
        ("assign", "live", 2, 21),
        ("hex", "live", 2, 21),
    ]
    assert findings_by_doc[None] == []

    redacted_df = redact_secrets(docs, report)
    texts = dict(collect_rows(redacted_df.select("doc_id", "text")))
    assert redacted_df.columns == docs.columns and redacted_df.count() == len(rows)
    assert (texts[0], texts[None]) == (rows[0][1], None)
    assert (texts[10], texts[40]) == (
        "[SECRET] [SECRET]",
        "password=changeme1 [SECRET]",
    )


def test_find_secrets_handles_empty_input(spark):
    assert find_secrets(documents(spark, [])).count() == 0
