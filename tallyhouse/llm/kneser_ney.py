"""Per-language n-gram models with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

A *sequence* is a row with a ``language`` and an array of ``tokens``, all encoded as 64-bit hashes. If a
*tokeniser* is supplied, the row has ``text`` instead, which is tokenised in the Python worker that counts or scores it.

Let g be the back-off weight of a context h, and h' that context without its first token. Then

    log p(w | h) = log p(w | h') + log g(h) + gain(h w),

where the last two terms are 0 for an unseen context or n-gram. The model stores only these terms, keyed by
hash. A log probability is therefore a sum of lookups that can run in any order and on any worker.
The terms are fixed-point integers, so the result does not depend on summation order.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    ln,
    log2,
    monotonically_increasing_id,
    nullifzero,
    rint,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.llm.batches import SliceFunction, flat_map_slices, with_computed_columns
from tallyhouse.llm.corpus import stored
from tallyhouse.llm.words import (
    SortedHashIndex,
    to_hash_list_array,
    counts_to_offsets,
    segment_sums,
)
from tallyhouse.settings import get_broadcast_limit

# Start-of-sequence padding token; any well-mixed constant works.
_START = 0x243F6A8885A308D3
# Fallback discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
_UNITS_PER_COUNT = 2**16
_UNITS_PER_NAT = 2**20
_ENTRIES_PER_SHARD = 2**15
_ENTRY_BYTES = 12
# Each Python worker holds its own copy of a broadcast variable.
_COPIES_PER_EXECUTOR = 8
_SEARCHED = "n_tokens bigint, units bigint, missed array<bigint>"

Tokeniser = Callable[[], SliceFunction]


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model sharded by frequency tier and hash range.

    ``shards`` has one row per ``tier`` and hash range, holding the sorted ``hashes`` and their ``weights``.
    Tier t contains the n-grams and contexts whose occurrence count is in [2^t, 2^(t+1)).
    """

    shards: DataFrame
    order: int
    tier_sizes: dict[int, int]


def _ngram_hash(tokens: Sequence[Column]) -> Column:
    """XOR the language and token hashes, each rotated by its distance from the end. Contexts end in a 0 token."""
    parts = enumerate(reversed([col("language"), *tokens]))
    rotated = [
        shiftleft(part, bits).bitwiseOR(shiftrightunsigned(part, 64 - bits))
        for bits, part in parts
    ]
    return reduce(lambda left, right: left.bitwiseXOR(right), rotated)


def _context_hash(tokens: Sequence[Column]) -> Column:
    return _ngram_hash([*tokens[:-1], lit(0).cast("bigint")])


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << np.uint64(bits) | values >> np.uint64(64 - bits)


def _source(tokeniser: Tokeniser | None) -> str:
    return "text" if tokeniser else "tokens"


class _DistinctNgrams:
    """The distinct n-grams in a slice of sequences, stored as ``languages`` and ``tokens`` (last token first).

    ``codes[i]`` is the index of the n-gram ending at token i of the slice. Sequence s has ``counts[s]`` tokens
    starting at ``offsets[s]``. As in the model, n-grams are identified by their ``_ngram_hash`` value.
    """

    def __init__(
        self, sequences: pa.StructArray, order: int, tokenise: SliceFunction | None
    ):
        token_lists = (
            tokenise(sequences.field("text"))["tokens"]
            if tokenise
            else sequences.field("tokens")
        )
        languages = sequences.field("language").to_numpy().view(np.uint64)
        self.counts = pc.list_value_length(token_lists).to_numpy()
        self.offsets = counts_to_offsets(self.counts)
        tokens = [token_lists.flatten().to_numpy().view(np.uint64)]
        hashes = np.repeat(_rotate_left(languages, order), self.counts) ^ tokens[0]
        for lag in range(1, order):
            tokens.append(np.roll(tokens[-1], 1))
            tokens[lag][self.offsets[:-1][self.counts > 0]] = _START
            hashes ^= _rotate_left(tokens[lag], lag)
        encoded = pc.dictionary_encode(hashes)
        self.codes = encoded.indices.to_numpy().astype(np.int64)
        positions = np.empty(len(encoded.dictionary), np.int64)
        positions[self.codes] = np.arange(len(hashes))
        self.languages = np.repeat(languages, self.counts).take(positions)
        self.tokens = [column.take(positions) for column in tokens]


def _last_token_columns(length: int) -> list[Column]:
    """Return the columns for the last ``length`` tokens of an n-gram, where ``w0`` is the final token."""
    return [col(f"w{lag}") for lag in reversed(range(length))]


def _make_ngram_counter(order: int, tokeniser: Tokeniser | None) -> SliceFunction:
    """Build a function that emits one row per distinct n-gram in a slice, with its weighted count in ``units``."""
    tokenise = tokeniser and tokeniser()

    def count_ngrams(sequences: pa.StructArray) -> dict:
        ngrams = _DistinctNgrams(sequences, order, tokenise)
        units = np.zeros(len(ngrams.languages), np.int64)
        np.add.at(
            units,
            ngrams.codes,
            np.repeat(sequences.field("units").to_numpy(), ngrams.counts),
        )
        tokens = {
            f"w{lag}": column.view(np.int64) for lag, column in enumerate(ngrams.tokens)
        }
        return {"language": ngrams.languages.view(np.int64), "units": units, **tokens}

    return count_ngrams


def _adjusted_counts(
    sequences: DataFrame, order: int, min_occurrences: int, tokeniser: Tokeniser | None
) -> DataFrame:
    """Compute occurrence counts for the highest order and continuation counts for lower orders.

    A continuation count is the number of distinct tokens that precede an n-gram.
    """
    units = (
        greatest(floor(col("weight") * _UNITS_PER_COUNT), lit(1))
        .cast("bigint")
        .alias("units")
    )
    weighted_input = struct(_source(tokeniser), "language", units)
    schema = ", ".join(
        ["language bigint", "units bigint", *(f"w{lag} bigint" for lag in range(order))]
    )
    partial_counts = flat_map_slices(
        sequences,
        weighted_input,
        schema,
        partial(_make_ngram_counter, order, tokeniser),
    )
    occurrences = ceil(F.sum("units") / _UNITS_PER_COUNT).alias("occurrences")
    counts = stored(
        partial_counts.groupBy("language", *_last_token_columns(order)).agg(
            occurrences
        ),
        "ngrams",
    )
    counts = counts.withColumn("count", col("occurrences"))
    levels = []
    is_known = (col("occurrences") >= min_occurrences).alias("is_known")
    for length in range(order, 0, -1):
        tokens = _last_token_columns(length)
        hashes = (
            _ngram_hash(tokens).alias("hash"),
            _context_hash(tokens).alias("context"),
            _ngram_hash(tokens[1:]).alias("suffix"),
        )
        level = counts.select("language", *hashes, "count", "occurrences", is_known)
        levels.append(level.withColumn("length", lit(length)))
        by_suffix = counts.groupBy("language", *tokens[1:])
        counts = by_suffix.agg(
            F.count("*").alias("count"), F.sum("occurrences").alias("occurrences")
        )
    return stored(
        reduce(lambda left, right: left.union(right), levels), "adjusted-counts"
    )


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the three ``discounts`` per language and n-gram length from the counts of counts 1 to 4."""
    n = {count: count_if(col("count") == count) for count in range(1, 5)}
    scale = try_divide(n[1], n[1] + 2 * n[2])
    discounts = []
    for count, default in enumerate(_DEFAULT_DISCOUNTS, 1):
        estimate = count - (count + 1) * scale * try_divide(n[count + 1], n[count])
        discounts.append(
            when((estimate > 0) & (estimate < count), estimate).otherwise(default)
        )
    return counts.groupBy("language", "length").agg(
        array(*discounts).alias("discounts")
    )


def _compute_context_stats(counts: DataFrame) -> DataFrame:
    """Compute each context's ``total`` count, ``n_followers`` and ``backoff`` weight.

    The back-off weight is the probability mass freed by discounting and pruning the context's n-grams.
    """
    class_sizes = [
        count_if(col("is_known") & (least("count", lit(3)) == count))
        for count in (1, 2, 3)
    ]
    backoff_mass = col("unknown") + sum(
        col("discounts")[i] * col("classes")[i] for i in range(3)
    )
    return (
        counts.groupBy("language", "length", "context")
        .agg(
            F.sum("count").alias("total"),
            F.sum("occurrences").alias("uses"),
            F.sum(when(col("is_known"), 0).otherwise(col("count"))).alias("unknown"),
            F.count("*").alias("n_followers"),
            array(*class_sizes).alias("classes"),
        )
        .join(stored(_estimate_discounts(counts), "discounts"), ["language", "length"])
        .withColumn("backoff", backoff_mass / col("total"))
        .select(
            "length", "context", "total", "uses", "n_followers", "discounts", "backoff"
        )
    )


def fit(
    sequences: DataFrame,
    order: int = 3,
    min_occurrences: int = 1,
    tokeniser: Tokeniser | None = None,
) -> NgramModel:
    """Fit a model by counting all n-grams in the sequences and smoothing the counts.

    Each occurrence contributes its sequence's ``weight`` (0 to 1), and the totals are rounded up. N-grams below
    ``min_occurrences`` are pruned: they still affect the discounts, but their full count goes to lower orders.
    All out-of-vocabulary tokens are treated as a single extra vocabulary entry.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    counts = _adjusted_counts(sequences, order, min_occurrences, tokeniser)
    contexts = stored(_compute_context_stats(counts), "contexts")
    uniform = 1 / (col("n_followers") + 1)
    backoff = col("backoff") * when(col("length") == 1, uniform).otherwise(1)
    entries = contexts.select("context", ln(backoff), "uses").toDF(
        "hash", "weight", "occurrences"
    )

    discount = col("discounts")[least("count", lit(3)) - 1]
    backoff_probability = col("backoff") * col("shorter")
    probability = (col("count") - discount) / col("total") + backoff_probability
    level = None
    for length in range(1, order + 1):
        ngrams = counts.join(contexts, ["length", "context"]).filter(
            col("is_known") & (col("length") == length)
        )
        if level is None:
            ngrams = ngrams.withColumn("shorter", uniform)
        else:
            ngrams = ngrams.join(
                level.select("hash", "probability").toDF("suffix", "shorter"), "suffix"
            )
        gain = ln(probability / backoff_probability).alias("weight")
        level = stored(
            ngrams.select(
                "hash", gain, "occurrences", probability.alias("probability")
            ),
            "probabilities",
        )
        entries = entries.union(level.drop("probability"))
    return _build_sharded_model(entries.filter(col("weight") != 0), order)


def _build_sharded_model(entries: DataFrame, order: int) -> NgramModel:
    tiered = entries.withColumn("tier", floor(log2("occurrences")))
    tier_sizes = dict(tiered.groupBy("tier").count().collect())
    shard = shiftrightunsigned(
        "hash", 63 - (sum(tier_sizes.values()) // _ENTRIES_PER_SHARD).bit_length()
    )
    entry = struct(
        "hash", rint(col("weight") * _UNITS_PER_NAT).cast("int").alias("weight")
    )
    shards = tiered.groupBy("tier", shard.alias("shard")).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    shard_arrays = shards.selectExpr(
        "tier", "shard", "entries.hash AS hashes", "entries.weight AS weights"
    )
    return NgramModel(stored(shard_arrays, "ngram-model"), order, tier_sizes)


def _make_scorer(
    head: Broadcast, order: int, tokeniser: Tokeniser | None
) -> SliceFunction:
    """Build a scorer that looks up each distinct n-gram in a slice once. Hashing matches ``_ngram_hash``."""
    hashes, weights = head.value
    index, weights = SortedHashIndex(hashes), np.append(weights, 0)
    tokenise = tokeniser and tokeniser()

    def score_sequences(sequences: pa.StructArray) -> dict:
        ngrams = _DistinctNgrams(sequences, order, tokenise)
        history = np.zeros(len(ngrams.languages), np.uint64)
        terms = []
        for lag in range(order):
            if lag:
                history ^= _rotate_left(ngrams.tokens[lag], lag)
            context = history ^ _rotate_left(ngrams.languages, lag + 1)
            terms += [context, context ^ ngrams.tokens[0]]
        lookup_keys = np.stack(terms)
        weight_indices = index.find(lookup_keys.ravel()).reshape(lookup_keys.shape)
        is_miss = weight_indices < 0
        positions_with_misses = np.flatnonzero(is_miss.any(axis=0).take(ngrams.codes))
        row_indices, term_indices = np.nonzero(
            is_miss.T[ngrams.codes[positions_with_misses]]
        )
        miss_positions = positions_with_misses[row_indices]
        return {
            "n_tokens": ngrams.counts,
            "units": segment_sums(
                weights[weight_indices].sum(axis=0, dtype=np.int64).take(ngrams.codes),
                ngrams.offsets,
            ),
            "missed": to_hash_list_array(
                lookup_keys[term_indices, ngrams.codes[miss_positions]],
                np.searchsorted(miss_positions, ngrams.offsets),
            ),
        }

    return score_sequences


def _broadcast_head(shards: DataFrame) -> Broadcast:
    hashes, weights = (
        pc.list_flatten(column).to_numpy()
        for column in shards.select("hashes", "weights").toArrow()
    )
    sort_indices = np.argsort(hashes.view(np.uint64))
    return shards.sparkSession.sparkContext.broadcast(
        (hashes.view(np.uint64)[sort_indices], weights[sort_indices])
    )


def with_perplexity(
    sequences: DataFrame, model: NgramModel, tokeniser: Tokeniser | None = None
) -> DataFrame:
    """Replace ``tokens`` or ``text`` with ``perplexity``, which is null for empty sequences and unseen languages.

    The model's *head* (the most frequent tiers that fit within the broadcast limit) is broadcast and serves
    nearly all lookups map-side. Only the misses are joined against the remaining tiers, the *tail*. The model
    can therefore be any size, and the head/tail split does not affect the results.
    """
    max_head_entries = get_broadcast_limit(sequences.sparkSession) // (
        _ENTRY_BYTES * _COPIES_PER_EXECUTOR
    )
    tiers = sorted(model.tier_sizes, reverse=True)
    cumulative_sizes = accumulate(model.tier_sizes[tier] for tier in tiers)
    in_head = col("tier").isin(
        [
            tier
            for tier, size in zip(tiers, cumulative_sizes)
            if size <= max_head_entries
        ]
    )
    scorer_factory = partial(
        _make_scorer,
        _broadcast_head(model.shards.filter(in_head)),
        model.order,
        tokeniser,
    )
    input_column = _source(tokeniser)
    head_scores = with_computed_columns(
        sequences, struct(input_column, "language"), _SEARCHED, scorer_factory
    )
    head_scores = stored(
        head_scores.drop(input_column).withColumn(
            "sequence", monotonically_increasing_id()
        ),
        "head-scores",
    )

    tail = model.shards.filter(~in_head).select(inline(arrays_zip("hashes", "weights")))
    head_misses = head_scores.select("sequence", explode("missed").alias("hashes"))
    tail_scores = (
        head_misses.join(tail, "hashes")
        .groupBy("sequence")
        .agg(F.sum("weights").alias("tail_units"))
    )
    mean_log_prob = (
        try_divide(nullifzero(col("units") + zeroifnull("tail_units")), "n_tokens")
        / _UNITS_PER_NAT
    )
    scored = head_scores.join(tail_scores, "sequence", "left")
    return scored.select(
        *(name for name in sequences.columns if name != input_column),
        exp(-mean_log_prob).alias("perplexity"),
    )
