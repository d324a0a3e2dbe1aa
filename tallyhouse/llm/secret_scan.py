"""Detect credentials, and distinguish live secrets from copied examples by their number of distinct owners.

A key from a tutorial appears in the repositories of many unrelated owners, while a leaked key has a single owner
regardless of repository count. Candidate secrets are hashed in the task that finds them; raw values never leave it.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tallyhouse.llm.batches import with_computed_columns
from tallyhouse.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_text,
    stored,
    update_from_report,
    clean_text,
)
from tallyhouse.llm.spans import replace_spans

# Known formats: a regex whose capture group is the secret, and the secret's minimum length.
_SECRET_FORMATS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
KNOWN_KINDS = tuple(_SECRET_FORMATS)
OPAQUE = "opaque"
LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"

_OPAQUE_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{20,}"
_MIXED_CHARS_PATTERN = r"(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|x{6}"
_ANY_SECRET_PATTERN = "|".join(
    [*(pattern for pattern, _ in _SECRET_FORMATS.values()), _OPAQUE_TOKEN_PATTERN]
)
_MIN_LIVE_ENTROPY = 3.0
_MIN_OPAQUE_ENTROPY = 4.0
_CANDIDATES_SCHEMA = "candidates array<struct<start:int,end:int,kind:string,secret_hash:binary,looks_live:boolean>>"


def _shannon_entropy(value: str) -> float:
    return -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    ) / len(value)


def _make_candidate(match: re.Match, kind: str, secret: str) -> tuple:
    looks_live = _shannon_entropy(secret) >= _MIN_LIVE_ENTROPY and not re.search(
        _PLACEHOLDER_PATTERN, secret
    )
    return (
        *match.span(),
        kind,
        hashlib.sha256(secret.encode()).digest()[:16],
        looks_live,
    )


def _find_candidates(text: str) -> Iterator[tuple]:
    matched_mask = bytearray(len(text))
    for kind, (pattern, min_length) in _SECRET_FORMATS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                matched_mask[match.start() : match.end()] = b"\1" * len(match[0])
                yield _make_candidate(match, kind, match[1])
    for match in re.finditer(_OPAQUE_TOKEN_PATTERN, text):
        is_random = (
            re.match(_MIXED_CHARS_PATTERN, match[0])
            and _shannon_entropy(match[0]) >= _MIN_OPAQUE_ENTROPY
        )
        if is_random and matched_mask.find(1, *match.span()) < 0:
            yield _make_candidate(match, OPAQUE, match[0])


def _scan(texts: pa.Array) -> dict[str, list]:
    """Find candidate secrets in a batch. A single-pass Arrow regex prefilter skips the Python scan for most texts."""
    prefilter_mask = pc.match_substring_regex(texts, _ANY_SECRET_PATTERN).to_pylist()
    return {
        "candidates": [
            list(_find_candidates(text.as_py())) if has_match else []
            for text, has_match in zip(texts, prefilter_mask)
        ]
    }


def count_secret_ownership(occurrences: DataFrame) -> DataFrame:
    """Count ``n_owners`` and ``n_repositories`` per ``secret_hash``, with partial aggregation before every shuffle."""
    return (
        occurrences.select("secret_hash", "owner", "repository")
        .distinct()
        .groupBy("secret_hash", "owner")
        .count()
        .groupBy("secret_hash")
        .agg(F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )


def find_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> DataFrame:
    """Return each row's ``findings``: spans sorted by start offset, then by ``KNOWN_KINDS`` order.

    Each finding has a ``kind``, the secret's corpus-wide ``n_owners`` and ``n_repositories``, and a
    ``verdict``: *example* if both counts reach their thresholds, else *live* if the secret looks random, else
    *placeholder*. Known kinds are reported regardless of verdict. Other high-entropy strings are reported
    as *opaque*, and only if they are live, because the widespread ones are checksums and public ids.

    Null or empty text has no findings; long text is not truncated. A null owner or repository counts as one
    distinct value. Duplicate rows each get their findings but do not increase the counts.
    Empty input returns an empty DataFrame; other columns are not read.
    """
    texts = select_keyed_text(
        docs, col(owner).alias("owner"), col(repository).alias("repository")
    )
    scanned = stored(
        with_computed_columns(
            texts, col("text"), _CANDIDATES_SCHEMA, lambda: _scan
        ).drop("text"),
        "secret-candidates",
    )
    occurrences = scanned.select(
        *DOCUMENT_KEY, "owner", "repository", inline("candidates")
    )
    is_widespread = (col("n_owners") >= min_example_owners) & (
        col("n_repositories") >= min_example_repositories
    )
    rank = array_position(lit([*KNOWN_KINDS, OPAQUE]), col("kind")).alias("kind_rank")
    finding = struct(
        "start", rank, "end", "kind", "verdict", "n_owners", "n_repositories"
    )
    doc_findings = (
        occurrences.join(
            stored(count_secret_ownership(occurrences), "secret-owners"), "secret_hash"
        )
        .withColumn(
            "verdict",
            when(is_widespread, EXAMPLE)
            .when(col("looks_live"), LIVE)
            .otherwise(PLACEHOLDER),
        )
        .filter((col("kind") != OPAQUE) | (col("verdict") == LIVE))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set(finding)).alias("findings"))
        .select(struct(*DOCUMENT_KEY).alias("document"), "findings")
    )
    report = scanned.select(struct(*DOCUMENT_KEY).alias("document")).join(
        doc_findings, "document", "left"
    )
    return report.select("document.*", coalesce("findings", array()).alias("findings"))


def redact_secrets(
    docs: DataFrame, report: DataFrame, verdicts: Sequence[str] = (LIVE,)
) -> DataFrame:
    """Replace findings whose verdict is in ``verdicts`` with ``[SECRET]``. Other texts, including nulls, are unchanged."""
    findings_to_redact = F.filter(
        "findings", lambda finding: finding["verdict"].isin(*verdicts)
    )

    def redact_spans(spans: Column) -> dict[str, Column]:
        redacted_text = replace_spans(
            clean_text(), spans, lambda span, length: lit("[SECRET]")
        )
        return {"text": when(spans.isNotNull(), redacted_text).otherwise(col("text"))}

    return update_from_report(
        docs,
        report.withColumn("findings", findings_to_redact).filter(size("findings") > 0),
        "findings",
        redact_spans,
    )
