"""Named queries that run each text operator on a directory of tables. Every query takes ``(spark, data_dir)``.

The queries return counts and SHA-256 digests instead of texts, spans and tokens, so that runs can be compared
without copying the corpus. Where possible, a ``<QUERY>_SQL`` constant holds the equivalent DuckDB query.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    crc32,
    flatten,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    transform,
)

from tallyhouse.llm import personal_data, secret_scan
from tallyhouse.llm.byte_bpe import encode_texts, read_ranks
from tallyhouse.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    LABELS,
    PAGES,
    stored,
    clean_text,
)
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.line_dedup import apply_bitmaps, keep_bitmaps
from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.llm.quality import assess_quality
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity
from tallyhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    host_reputation,
    classify_urls,
)

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
NUM_SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
NUM_FOLDS = 5


def _span_columns(spans: Column, known_kinds: Sequence[str]) -> list[Column]:
    """Return a count per known kind, a digest of those spans, and all spans formatted as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(selected_spans: Column) -> Column:
        return array_join(
            transform(
                selected_spans,
                lambda s: concat_ws(":", s["kind"], s["start"], s["end"]),
            ),
            ",",
        )

    counts = [
        size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in known_kinds
    ]
    return [
        *counts,
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def secret_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's credentials and count them by verdict: live, example or placeholder.

    Each document is treated as a repository, and its source as the owner.
    """
    verdicts = col("findings.verdict")
    verdict_counts = [
        (size(verdicts) - size(array_remove(verdicts, verdict)))
        .cast("bigint")
        .alias(f"n_{verdict}")
        for verdict in (secret_scan.LIVE, secret_scan.EXAMPLE, secret_scan.PLACEHOLDER)
    ]
    report = secret_scan.find_secrets(DOCUMENTS.read(spark, data_dir))
    return report.select(
        "doc_id",
        *_span_columns(col("findings"), secret_scan.KNOWN_KINDS),
        *verdict_counts,
    )


def sanitised_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII and revealing terms, with a digest of the sanitised text."""
    findings = col("findings")
    kinds = lit([*personal_data.KNOWN_KINDS, personal_data.TERM])
    findings_by_kind = flatten(
        transform(
            kinds, lambda kind: F.filter(findings, lambda span: span["kind"] == kind)
        )
    )
    n_terms = size(F.filter(findings, lambda span: span["kind"] == personal_data.TERM))
    sanitised = personal_data.sanitise(DOCUMENTS.read(spark, data_dir)).withColumn(
        "findings", findings_by_kind
    )
    return sanitised.select(
        "doc_id",
        *_span_columns(findings, personal_data.KNOWN_KINDS),
        n_terms.cast("bigint").alias("n_terms"),
        sha2(coalesce("sanitised", lit("")), 256).alias("sanitised_sha256"),
    )


def url_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation.

    A path such as ``/en/123`` contains the id of the page's document. The page is bad if that document is
    labelled toxic or low quality.
    """
    pages = PAGES.read(spark, data_dir)
    doc_id = regexp_extract("url", "://[^/?#]*/[^/?#]*/([0-9]+)", 1).try_cast("bigint")
    labels = LABELS.read(spark, data_dir).selectExpr(
        "doc_id", "quality = 0 OR toxic = 1 AS bad"
    )
    labelled_urls = pages.select("url", doc_id.alias("doc_id")).join(labels, "doc_id")
    classified = classify_urls(pages, host_reputation(pages, labelled_urls), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document, and mark it as kept if it passes the base rules and its language's perplexity bands."""
    return assess_quality(DOCUMENTS.read(spark, data_dir)).drop("text_hash")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the smallest id in its connected component, linking at 75% Jaccard similarity of 5-word shingles."""
    return find_near_duplicates(DOCUMENTS.read(spark, data_dir)).drop("text_hash")


_LOWERED_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM split WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(s) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY 1),
common AS (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS k FROM shingles x JOIN shingles y USING (s) GROUP BY 1, 2),
links AS (
    SELECT a, b FROM common JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * k >= 75 * (x.n + y.n - k)),
reach AS (SELECT doc_id, doc_id AS other FROM split UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY 1, 2
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 13-gram, and flag it as contaminated at 5% or more."""
    return find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read_as_stored(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_BENCHMARK_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION_SQL = f"""
WITH items AS (SELECT item_id::VARCHAR AS item, {_BENCHMARK_WORDS_SQL} AS w, least(len(w), 13) AS k FROM benchmark),
split AS (SELECT doc_id, {_BENCHMARK_WORDS_SQL} AS w FROM documents),
wanted AS (
    SELECT item, unnest([array_to_string(w[i:i + k - 1], ' ') FOR i IN range(1, len(w) - k + 2)]) AS s
    FROM items WHERE k > 0),
present AS (
    SELECT doc_id, k, unnest(range(1, len(w) - k + 2)) AS place,
        unnest([array_to_string(w[i:i + k - 1], ' ') FOR i IN range(1, len(w) - k + 2)]) AS s
    FROM (SELECT doc_id, w, unnest((SELECT list(DISTINCT k) FROM items WHERE k > 0)) AS k FROM split)),
hits AS (SELECT doc_id, item, unnest(range(place, place + k)) AS word FROM present JOIN wanted USING (s))
SELECT doc_id, len(w) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (doc_id) GROUP BY 1, 2
"""


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the documents into 24 shards with equal row counts, clustered by language, source and length.

    ``size`` is the text length in bytes plus 8 for the id. The sharding strategy (``law``) is based on row counts rather
    than document keys, so ``grown_shard``, a document's shard after adding one more shard, is unknown and left null.
    """
    doc_metadata = DOCUMENTS.read(spark, data_dir).select(
        "doc_id",
        *SHARD_DIMENSIONS,
        (octet_length(clean_text()).cast("bigint") + 8).alias("size"),
        crc32(clean_text()).alias("text_crc32"),
    )
    return assign_shards(
        stored(doc_metadata, "document-sizes"), SHARD_DIMENSIONS, NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def token_digests() -> list[Column]:
    """Return SHA-256 digest columns for an encoded row's token ids and decoded bytes."""
    return [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each text with the multilingual vocabulary, then decode the token ids."""
    encoded = encode_texts(
        DOCUMENTS.read(spark, data_dir), read_ranks(VOCABULARY), decode_again=True
    )
    return encoded.select("doc_id", "n_tokens", *token_digests())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A fifth of the ids are ``held_out``: their labels are excluded from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
    model = train_toxicity(docs, LABELS.read(spark, data_dir).filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines of 20 or more characters shared by at least three documents, except from the one with the largest id."""
    docs = DOCUMENTS.read(spark, data_dir)
    deduplicated = apply_bitmaps(docs, keep_bitmaps(docs))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2(clean_text(), 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (SELECT *, regexp_replace({_LOWERED_SQL}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS k FROM lines),
judged AS (
    SELECT *, length(k) >= 20 AND count(DISTINCT doc_id) OVER same >= 3 AND doc_id < max(doc_id) OVER same AS goes
    FROM keyed WINDOW same AS (PARTITION BY k))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY 1
"""
