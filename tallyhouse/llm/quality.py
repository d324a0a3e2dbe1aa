"""Filter out documents that are short, repetitive, or perplexity outliers for their language.

The language models are trained on the same corpus they score. Word-level models would memorise near-duplicates
and mistake them for boilerplate, so each document is tokenised in two other ways and must pass both models.

The *character* model uses every code point of every word, and gives high perplexity to gibberish and garbled text.
The *class* model keeps short words, which carry the grammar, as literal tokens and maps longer words to their
word shape, such as ``Aa,`` for "Tuesday,". Menus, all-caps text and keyword lists then have far lower perplexity than
prose. Both models treat singleton n-grams as unseen, so that they cannot improve their own document's score.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    isnull,
    lit,
    ln,
    median,
    xxhash64,
)

from tallyhouse.llm import kneser_ney
from tallyhouse.llm.batches import SliceFunction, with_computed_columns
from tallyhouse.llm.corpus import (
    DOCUMENT_KEY,
    WHITESPACE,
    select_keyed_text,
    filter_by_report,
    stored,
)
from tallyhouse.llm.words import (
    SortedHashIndex,
    Words,
    build_word_char_mask,
    all_characters,
    to_hash_list_array,
    mix64,
    counts_to_offsets,
    make_range_hasher,
    segment_sums,
)
from tallyhouse.operators.joins import join_lookup

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SCORE_COLUMNS = ("perplexity", "char_perplexity")
_SYMBOLS = "#*$%&|<>"
_REPEAT_WIDTH = 3
_METRICS_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in SIGNALS), "family bigint", "tokens array<bigint>"]
)


def _build_shape_table() -> np.ndarray:
    """Map code points to shapes: A for uppercase, a for other letters, 0 for digits, space, period, comma, otherwise #."""
    characters = all_characters()
    table = np.full(len(characters), ord("#"), np.uint8)
    for has_shape, shape in (
        (np.char.isalpha, "a"),
        (np.char.isupper, "A"),
        (np.char.isdigit, "0"),
    ):
        table[has_shape(characters)] = ord(shape)
    for members, shape in ((WHITESPACE, " "), (".", "."), (",", ",")):
        table[list(map(ord, members))] = ord(shape)
    return table


def _tokenise_words(
    words: Words, shape_table: np.ndarray, literal_length: int
) -> np.ndarray:
    shapes = shape_table.take(words.points)
    shapes = np.append(shapes[:1], shapes[1:].compress(shapes[1:] != shapes[:-1]))
    space_positions = np.flatnonzero(shapes == ord(" "))
    # Rehash so that the shape "a" does not collide with the literal word "a".
    shape_hashes = mix64(
        make_range_hasher(shapes)(space_positions[:-1] + 1, space_positions[1:])
    )
    return np.where(
        words.ends - words.starts <= literal_length, words.hashes, shape_hashes
    )


def _is_repeated(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    window_starts, hashes = words.windows(_REPEAT_WIDTH)
    hashes ^= mix64(words.owners[window_starts])
    sorted_hashes = np.sort(hashes)
    duplicate_index = SortedHashIndex(
        np.unique(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    )
    repeated_mask = np.zeros(len(words.starts), bool)
    repeated_mask[
        window_starts[duplicate_index.find(hashes) >= 0, None]
        + np.arange(_REPEAT_WIDTH)
    ] = True
    return repeated_mask


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITESPACE)]
    return len(lines) - len(set(lines))


def _make_metrics_extractor(literal_length: int) -> SliceFunction:
    is_word_char = build_word_char_mask(WHITESPACE)
    is_symbol = ~build_word_char_mask(_SYMBOLS)
    shape_table = _build_shape_table()

    def extract_metrics(batch: pa.Array) -> dict:
        texts = batch.to_pylist()
        words = Words(texts, is_word_char)
        return {
            "n_words": words.counts,
            "word_chars": segment_sums(words.ends - words.starts, words.offsets),
            "n_symbols": np.diff(
                np.searchsorted(
                    np.flatnonzero(is_symbol.take(words.points)), words.text_starts
                )
            ),
            "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
            "n_repeat_words": segment_sums(_is_repeated(words), words.offsets),
            "family": words.families().view(np.int64),
            "tokens": to_hash_list_array(
                _tokenise_words(words, shape_table, literal_length), words.offsets
            ),
        }

    return extract_metrics


def _make_char_tokeniser() -> SliceFunction:
    """Return a function that maps texts to ``tokens``: the code points of each word, followed by a single space."""
    is_word_char = build_word_char_mask(WHITESPACE)

    def tokenise(batch: pa.Array) -> dict:
        texts = batch.to_pylist()
        code_points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
        in_word = is_word_char.take(code_points)
        positions = np.flatnonzero(in_word | np.roll(in_word, 1))
        offsets = np.searchsorted(
            positions, counts_to_offsets([len(text) + 1 for text in texts])
        )
        # Add 1 because 0 hashes to 0, which is the end-of-context sentinel.
        return {
            "tokens": to_hash_list_array(
                mix64(np.where(in_word, code_points, ord(" ")).take(positions) + 1),
                offsets,
            )
        }

    return tokenise


def _with_perplexities(
    texts: DataFrame, metrics: DataFrame, duplicate_counts: DataFrame, order: int
) -> DataFrame:
    """Fit both models, and replace the ``tokens`` column of ``metrics`` with ``perplexity`` and ``char_perplexity``.

    Character tokens are computed twice from ``texts``, because materialising them would take more space than the corpus.
    Neither texts nor tokens are shuffled as long as ``duplicate_counts`` is within the broadcast limit.
    """

    def with_weights(df: DataFrame) -> DataFrame:
        joined = join_lookup(df, duplicate_counts, "text_hash", "left", small=True)
        return joined.withColumn("weight", 1 / coalesce("count", lit(1)))

    char_model = kneser_ney.fit(
        with_weights(texts), order, min_occurrences=2, tokeniser=_make_char_tokeniser
    )
    char_scores = kneser_ney.with_perplexity(
        texts.drop("doc_id"), char_model, tokeniser=_make_char_tokeniser
    )
    char_scores_by_text = char_scores.groupBy("language", "text_hash").agg(
        F.min("perplexity").alias("char_perplexity")
    )
    class_scores = kneser_ney.with_perplexity(
        metrics, kneser_ney.fit(with_weights(metrics), order, min_occurrences=2)
    )
    return stored(
        class_scores.join(
            stored(char_scores_by_text, "char-perplexities"), ["language", "text_hash"]
        ),
        "perplexities",
    )


def perplexity_bands(
    scored: DataFrame, factor: float, min_families: int, score: str = "perplexity"
) -> DataFrame:
    """Compute ``min_<score>`` and ``max_<score>`` per language by dividing and multiplying the median log score by ``factor``.

    A variance-based band would be widened by the same junk and boilerplate it is meant to catch.
    Each family of near-duplicates counts once. Log perplexities are rounded to three decimals, so that the exact
    median needs only a small histogram regardless of the number of documents.
    """
    family_scores = scored.groupBy("language", "family").agg(
        F.round(ln(F.min(score)), 3).alias("nats")
    )
    bounds = {
        f"min_{score}": exp(col("usual") / factor),
        f"max_{score}": exp(col("usual") * factor),
    }
    return (
        family_scores.groupBy("language")
        .agg(median("nats").alias("usual"), count("nats").alias("n_families"))
        .filter(col("n_families") >= min_families)
        .withColumns(bounds)
        .select("language", *bounds)
    )


def _apply_perplexity_bands(
    scored: DataFrame, band_factor: float, min_families: int
) -> DataFrame:
    """Add the lower and upper bounds of each score, and the ``kept`` flag."""
    base_passed = scored.filter(~col("base_failed"))
    keep_condition = ~col("base_failed")
    for score in _SCORE_COLUMNS:
        bands = stored(
            perplexity_bands(base_passed, band_factor, min_families, score), "bands"
        )
        scored = scored.join(bands, "language", "left")
        keep_condition &= coalesce(
            col(score).between(col(f"min_{score}"), col(f"max_{score}")), lit(True)
        )
    return scored.withColumn("kept", keep_condition)


def assess_quality(
    docs: DataFrame,
    language: str = "lang",
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    order: int = 3,
    literal_length: int = 3,
    band_factor: float = 2.0,
    min_families: int = 20,
) -> DataFrame:
    """Return each row's ``SIGNALS``, perplexities and bands, and its ``base_failed`` and ``kept`` flags.

    Words are split on ASCII whitespace. ``base_failed`` is set if a document has fewer than ``min_words`` words, or
    if more than ``max_repeat_percent`` of them are covered by repeated trigrams. Otherwise the document is kept
    if the logarithms of its ``char_perplexity`` and class-model ``perplexity`` are both within a factor of
    ``band_factor`` above or below the medians for its language. Words of up to ``literal_length`` code points
    are kept as literal tokens. Every document is used for training, but exact and near-duplicates share a total
    weight of one, so that duplication does not lower a text's perplexity.
    A language with fewer than ``min_families`` distinct passing documents has too little data for its own bands. Its
    documents fall back to models and bands pooled over all languages, which requires a second fit on the corpus.

    Null or empty text has no words and null perplexities; long text is not truncated. A null language is treated
    as a separate language. Thresholds are inclusive. Duplicate rows and rows with null ids each get an output row.
    Empty input returns an empty DataFrame; other columns are not read.
    """
    texts = select_keyed_text(
        docs, xxhash64(col(language).cast("string"), isnull(language)).alias("language")
    )
    metrics = with_computed_columns(
        texts,
        col("text"),
        _METRICS_SCHEMA,
        partial(_make_metrics_extractor, literal_length),
    )
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    metrics = metrics.withColumn(
        "base_failed", (col("n_words") < min_words) | is_repetitive
    )
    metrics = stored(metrics.drop("text"), "quality-signals")
    family_sizes = stored(
        metrics.groupBy("family").count().filter(col("count") > 1), "families"
    )
    duplicate_counts = stored(
        metrics.join(family_sizes, "family")
        .groupBy("text_hash")
        .agg(F.max("count").alias("count")),
        "copies",
    )

    report = _apply_perplexity_bands(
        _with_perplexities(texts, metrics, duplicate_counts, order),
        band_factor,
        min_families,
    )
    needs_fallback = ~col("base_failed") & isnull("min_perplexity")
    if not report.filter(needs_fallback).isEmpty():
        pooled_inputs = (
            df.withColumn("language", xxhash64(lit("all"))) for df in (texts, metrics)
        )
        pooled_report = _apply_perplexity_bands(
            _with_perplexities(*pooled_inputs, duplicate_counts, order),
            band_factor,
            min_families=1,
        )
        pooled_by_text = stored(
            pooled_report.drop("doc_id").dropDuplicates(["text_hash"]),
            "pooled-verdicts",
        )
        fallback_report = (
            report.filter(needs_fallback)
            .select(*DOCUMENT_KEY)
            .join(pooled_by_text, "text_hash")
        )
        report = report.filter(~needs_fallback).unionByName(fallback_report)
    score_cols = (
        f"{prefix}{score}"
        for score in _SCORE_COLUMNS
        for prefix in ("", "min_", "max_")
    )
    return report.select(*DOCUMENT_KEY, *SIGNALS, "base_failed", "kept", *score_cols)


def drop_rejected(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Return the rows ``assess_quality`` kept, with all columns. Rows sharing an id and text are all kept if any one is."""
    return filter_by_report(docs, report.filter("kept"))
