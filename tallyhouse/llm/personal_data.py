"""Mask personally identifiable information (PII) and the terms that could re-identify it. Built-in functions only.

Each detected address or number is a protected *entity* c, with information content IC(c) = -log p(c).
Its pointwise mutual information with a term t is PMI(c; t) = log(p(c, t) / (p(c) p(t))). The ratio PMI / IC is the
term's *disclosure* risk: near 1 for a word that only occurs with the entity, about 0 for an unrelated one.
Probabilities are estimated from smoothed document frequencies. See Sánchez and Batet, "C-sanitized: a privacy
model for document redaction and sanitization" (2016).
"""

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_union,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    exp,
    explode,
    forall,
    isnotnull,
    lit,
    ln,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.corpus import digest, stored, temp_column_name, clean_text
from tallyhouse.llm.spans import let, find_match_spans, replace_spans
from tallyhouse.settings import get_broadcast_limit

TERM = "term"
_LETTER = r"[\p{L}\p{M}\p{N}]"
_WORD = f"{_LETTER}+"
_STEM_LENGTH = 3
# Added to each term's document frequency, so that a single co-occurrence is weaker evidence than many.
_SMOOTHING = 0.5
# Size of one entry in the hash table of a broadcast join.
_BYTES_PER_ENTRY = 64


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    return F.length(_extract_digits(value)).between(13, 19) & (
        aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    )


class _PiiKind(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic backtracking
# and stack overflows on long runs of letters or digits.
_PII_KINDS = {
    "email": _PiiKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        lower,
    ),
    "ip": _PiiKind(
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address, lower
    ),
    "card": _PiiKind(r"[0-9](?:[ -]?[0-9])++", _is_card_number, _extract_digits),
    "phone": _PiiKind(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        _extract_digits,
    ),
}
KNOWN_KINDS = tuple(_PII_KINDS)


def _make_span(
    match: Column, kind: Column, replacement: Column, *extra_fields: Column
) -> Column:
    bounds = (match[name].alias(name) for name in ("start", "end"))
    return struct(
        *bounds, kind.alias("kind"), replacement.alias("replacement"), *extra_fields
    )


def has_pii(text: Column) -> Column:
    """Return whether the text contains any PII. Much cheaper than locating the spans."""
    checks = (
        exists(regexp_extract_all(text, lit(kind.pattern), 0), kind.is_valid)
        for kind in _PII_KINDS.values()
    )
    return when(text.rlike("[0-9@]"), reduce(or_, checks)).otherwise(False)


def find_pii_mentions(text: Column) -> Column:
    """Return the PII spans sorted by start offset, each with its ``kind`` and ``entity`` hash."""

    def find_mentions_of_kind(name: str, kind: _PiiKind) -> Column:
        def make_mention(match: Column) -> Column:
            entity = xxhash64(lit(name), kind.canonical(match["value"])).alias("entity")
            return _make_span(match, lit(name), lit(f"[{name.upper()}]"), entity)

        return transform(
            F.filter(
                find_match_spans(text, kind.pattern),
                lambda match: kind.is_valid(match["value"]),
            ),
            make_mention,
        )

    mentions = sort_array(
        concat(
            *(find_mentions_of_kind(name, kind) for name, kind in _PII_KINDS.items())
        )
    )
    return when(has_pii(text), mentions).otherwise(array())


def _mask_mentions(text: Column, mentions: Column) -> Column:
    """Replace each mention with spaces, preserving character offsets."""
    return replace_spans(text, mentions, lambda span, length: repeat(lit(" "), length))


def _stem(term: Column) -> Column:
    """Generalise a term to its prefix followed by an asterisk. Short terms are returned unchanged."""
    stem = concat(substring(term, 1, _STEM_LENGTH), lit("*"))
    return when(F.length(term) > _STEM_LENGTH, stem).otherwise(term)


def _extract_terms(text: Column) -> Column:
    """Return the distinct lowercased words of a text, plus their stems."""
    words = array_distinct(regexp_extract_all(lower(text), lit(_WORD), 0))
    return let(words, lambda terms: array_union(terms, transform(terms, _stem)))


def _find_revealing_terms(
    term_counts: DataFrame,
    pii_texts: DataFrame,
    n_documents: int,
    max_disclosure: float,
) -> DataFrame:
    """Return each ``term`` whose disclosure risk for some entity exceeds ``max_disclosure``, at any distance in a text.

    Two optimisations prune entity-term pairs without changing the result. Entities that occur in exactly the same
    texts have identical risks, so only one is kept. And a pair's co-occurrence count is at most ``n_entity``, so
    terms in more than ``n_entity * (n_documents / n_entity) ** (1 - max_disclosure)`` documents cannot qualify.
    """
    information_content = ln(n_documents / col("n_entity"))
    max_n_term = ceil(col("n_entity") * exp((1 - max_disclosure) * information_content))
    entities = pii_texts.select(
        "digest", "copies", explode(array_distinct("mentions.entity")).alias("entity")
    )
    entity_counts = stored(
        entities.groupBy("entity")
        .agg(
            F.sum("copies").alias("n_entity"),
            bit_xor(xxhash64("digest")).alias("texts"),
        )
        .groupBy("texts", "n_entity")
        .agg(F.min("entity").alias("entity")),
        "entity-counts",
    )
    (global_max_n_term,) = entity_counts.agg(zeroifnull(F.max(max_n_term))).first()
    mutual_information = (
        ln(col("n_both") / (col("n_term") + _SMOOTHING)) + information_content
    )
    return (
        pii_texts.select("digest", explode(_extract_terms(col("masked"))).alias("term"))
        .join(term_counts.filter(col("n_term") <= global_max_n_term), "term")
        .join(entities.join(entity_counts, "entity"), "digest")
        .filter(col("n_term") <= max_n_term)
        .groupBy("entity", "term", "n_entity", "n_term")
        .agg(F.sum("copies").alias("n_both"))
        .filter(try_divide(mutual_information, information_content) > max_disclosure)
        .select("term")
        .distinct()
    )


def _get_frequent_safe_terms(
    term_counts: DataFrame, revealing_terms: DataFrame
) -> DataFrame:
    """Return each frequent term's ``hash``, excluding hashes of revealing terms. Always fits the broadcast limit."""
    max_entries = get_broadcast_limit(term_counts.sparkSession) // _BYTES_PER_ENTRY
    term_hash = xxhash64("term").alias("hash")
    frequent_terms = term_counts.filter(
        col("n_term") / term_counts.agg(F.sum("n_term")).scalar() * max_entries > 1
    )
    return stored(
        frequent_terms.select(term_hash).join(
            revealing_terms.select(term_hash), "hash", "left_anti"
        ),
        "harmless-terms",
    )


def _find_revealing_words(
    scanned: DataFrame, term_counts: DataFrame, revealing_terms: DataFrame
) -> DataFrame:
    """Collect the revealing ``words`` of each text that has any, with their index (``number``) and ``replacement``.

    Every word of every text is looked up. Most are frequent and safe, so a broadcast anti-join drops them without a shuffle.
    """
    revealing_stems = revealing_terms.select(
        col("term").alias("stem"), lit("").alias("removed")
    )
    replacements = (
        revealing_terms.withColumn("stem", _stem(col("term")))
        .join(revealing_stems, "stem", "left")
        .select("term", coalesce("removed", "stem").alias("replacement"))
    )
    return (
        scanned.select(
            "digest",
            posexplode(regexp_extract_all("masked", lit(_WORD), 0)).alias(
                "number", "word"
            ),
        )
        .select("digest", "number", lower("word").alias("term"))
        .join(
            broadcast(_get_frequent_safe_terms(term_counts, revealing_terms)),
            xxhash64("term") == col("hash"),
            "left_anti",
        )
        .join(stored(replacements, "term-replacements"), "term")
        .groupBy("digest")
        .agg(collect_set(struct("number", "replacement")).alias("words"))
    )


def _build_findings(text: Column, mentions: Column, words: Column) -> Column:
    """Return the spans of PII mentions and revealing words, sorted by start offset. Null arrays are treated as empty."""

    def make_term_spans(word_spans: Column) -> Column:
        return transform(
            words,
            lambda word: _make_span(
                word_spans[word["number"]], lit(TERM), word["replacement"]
            ),
        )

    mention_spans = transform(mentions, lambda mention: mention.dropFields("entity"))
    term_spans = when(
        words.isNotNull(),
        let(
            let(
                _mask_mentions(text, mentions),
                lambda masked: find_match_spans(masked, _WORD),
            ),
            make_term_spans,
        ),
    )
    return sort_array(
        concat(coalesce(mention_spans, array()), coalesce(term_spans, array()))
    )


def sanitise(docs: DataFrame, max_disclosure: float = 0.9) -> DataFrame:
    """Add the ``sanitised`` text and ``findings``: spans with a ``kind`` and ``replacement``, sorted by start offset.

    Email addresses, IPv4 addresses, card numbers and phone numbers are replaced with a tag such as ``[EMAIL]``.
    A term is *revealing* if its disclosure risk for any entity exceeds ``max_disclosure``, with no distance limit or
    minimum support. It is generalised to its stem, or removed if the stem is also revealing. This applies to
    every document, since a term can identify its entity even where the address or number does not appear.

    Null or empty text has no findings and is left unchanged; long text is not truncated. Only ``text`` is read,
    so other columns may be null or have any name; existing ``findings`` and ``sanitised`` columns are overwritten.
    Duplicate rows each count towards the probabilities. A disclosure risk equal to the threshold is allowed.
    Empty input returns an empty DataFrame.
    """
    text = col("text")
    scanned = (
        docs.select(clean_text().alias("text"))
        .withColumn("mentions", explode(array(find_pii_mentions(text))))
        .select(
            digest(text).alias("digest"),
            "mentions",
            _mask_mentions(text, col("mentions")).alias("masked"),
        )
    )
    deduplicated = (
        scanned.filter(size("mentions") > 0)
        .groupBy(*scanned.columns)
        .agg(count("*").alias("copies"))
    )
    pii_texts = stored(deduplicated, "personal-texts")
    terms = scanned.select(explode(_extract_terms(col("masked"))).alias("term"))
    term_counts = stored(
        terms.groupBy("term").agg(count("*").alias("n_term")), "term-counts"
    )
    revealing_terms = stored(
        _find_revealing_terms(term_counts, pii_texts, docs.count(), max_disclosure),
        "revealing",
    )

    join_key = temp_column_name()
    matches_col = temp_column_name()
    text_matches = pii_texts.join(
        _find_revealing_words(scanned, term_counts, revealing_terms), "digest", "full"
    )
    text_matches = stored(
        text_matches.select("digest", struct("mentions", "words")).toDF(
            join_key, matches_col
        ),
        "personal-findings",
    )
    sanitised_text = replace_spans(
        clean_text(), col("findings"), lambda span, length: span["replacement"]
    )
    return (
        docs.drop("findings", "sanitised")
        .withColumn(join_key, digest(clean_text()))
        .join(text_matches, join_key, "left")
        .withColumn(
            "findings",
            _build_findings(
                clean_text(), col(matches_col)["mentions"], col(matches_col)["words"]
            ),
        )
        .withColumn(
            "sanitised", when(isnotnull(matches_col), sanitised_text).otherwise(text)
        )
        .drop(join_key, matches_col)
    )
