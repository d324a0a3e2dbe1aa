"""Detect benchmark passages in training documents, and remove either the passages or the documents.

Hashes of the benchmark's word n-grams are broadcast, so the corpus is scanned without a shuffle.
Each hash match is verified against the actual words to rule out collisions.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.llm.batches import SliceFunction, with_computed_columns
from tallyhouse.llm.corpus import ascii_lower, stored, temp_column_name, clean_text
from tallyhouse.llm.spans import let, replace_spans, prefix_scan
from tallyhouse.llm.words import (
    SortedHashIndex,
    Words,
    build_word_char_mask,
    concat_ranges,
)
from tallyhouse.settings import get_broadcast_limit

# In lowercased text, words consist of digits, a to z, and any non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = [
    chr(code_point)
    for code_point in range(128)
    if not re.match(_WORD_PATTERN, chr(code_point))
]
_WINDOW_BYTES = 24
_SCAN_SCHEMA = "n_words bigint, item_ids array<string>, passages array<struct<start:int,end:int,first_word:int,end_word:int>>"


def _build_index(items: Sequence[Row], ngram_size: int) -> dict:
    """Index the n-grams of normalised items by hash. ``bounds`` maps each of ``hashes`` to its range in ``windows``."""
    texts = [item.text for item in items]
    words = Words(texts, build_word_char_mask(_SEPARATORS))
    hashes, offsets = words.shingles(ngram_size)
    sort_order = np.argsort(hashes)
    ngram_starts = concat_ranges(words.offsets[:-1], np.diff(offsets))[sort_order]
    ngram_sizes = np.minimum(words.counts, ngram_size)
    item_indices = words.owners[ngram_starts]
    ngram_spans = np.column_stack(
        [
            words.starts[ngram_starts],
            words.ends[ngram_starts + ngram_sizes[item_indices] - 1],
            item_indices,
        ]
    )
    unique_hashes, bounds = np.unique(hashes[sort_order], return_index=True)
    return {
        "hashes": unique_hashes,
        "bounds": np.append(bounds, len(sort_order)).astype(np.int32),
        "windows": ngram_spans.astype(np.int32),
        "widths": np.unique(ngram_sizes).tolist(),
        "text": "\n".join(["", *texts]),
        "item_ids": [item.item_id for item in items],
    }


def _iter_index_chunks(benchmark_df: DataFrame, ngram_size: int) -> Iterator[dict]:
    """Yield the benchmark index in chunks that fit the broadcast limit. An oversized item gets its own chunk."""
    normalised = array_join(
        regexp_extract_all(ascii_lower(clean_text()), lit(_WORD_PATTERN), 0), " "
    )
    items_df = benchmark_df.select(
        coalesce(col("item_id").cast("string"), lit("")), normalised
    ).toDF("item_id", "text")
    max_bytes = get_broadcast_limit(benchmark_df.sparkSession)
    chunk, chunk_bytes = [], 0
    for item in items_df.filter(col("text") != "").toLocalIterator():
        item_bytes = len((item.item_id + item.text).encode()) + _WINDOW_BYTES * (
            item.text.count(" ") + 1
        )
        if chunk and chunk_bytes + item_bytes > max_bytes:
            yield _build_index(chunk, ngram_size)
            chunk, chunk_bytes = [], 0
        chunk.append(item)
        chunk_bytes += item_bytes
    yield _build_index(chunk, ngram_size)


def _make_scanner(broadcast: Broadcast) -> SliceFunction:
    index = broadcast.value
    word_char_mask = build_word_char_mask(_SEPARATORS)
    hash_index = SortedHashIndex(index["hashes"])

    def find_item_ids(ngram: str, bucket: int) -> set[str]:
        candidates = index["windows"][
            index["bounds"][bucket] : index["bounds"][bucket + 1]
        ].tolist()
        return {
            index["item_ids"][item_index]
            for start, end, item_index in candidates
            if index["text"][start:end] == ngram
        }

    def verify_candidates(
        text: str, candidates: list[tuple[int, int, int]]
    ) -> tuple[list[str], list[tuple]]:
        """Verify candidate n-grams and return the matching item ids and the merged passages that the matches cover."""
        word_matches = list(re.finditer(_WORD_PATTERN, text))
        item_ids_by_ngram, merged_spans = {}, []
        for start, end, bucket in sorted(candidates):
            ngram = " ".join([word[0] for word in word_matches[start:end]])
            if ngram not in item_ids_by_ngram:
                item_ids_by_ngram[ngram] = find_item_ids(ngram, bucket)
            if not item_ids_by_ngram[ngram]:
                continue
            if merged_spans and start <= merged_spans[-1][1]:
                merged_spans[-1][1] = max(merged_spans[-1][1], end)
            else:
                merged_spans.append([start, end])
        passages = [
            (word_matches[start].start(), word_matches[end - 1].end(), start, end)
            for start, end in merged_spans
        ]
        return sorted(set().union(*item_ids_by_ngram.values())), passages

    def scan(batch: pa.Array) -> dict:
        texts = pc.ascii_lower(batch).to_pylist()
        words = Words(texts, word_char_mask)
        candidates_by_doc = [[] for _ in texts]
        for ngram_size in index["widths"]:
            ngram_starts, ngram_hashes = words.windows(ngram_size)
            buckets = hash_index.find(ngram_hashes)
            ngram_starts = ngram_starts[buckets >= 0]
            buckets = buckets[buckets >= 0]
            doc_indices = words.owners[ngram_starts]
            for doc_index, start, bucket in zip(
                doc_indices.tolist(),
                (ngram_starts - words.offsets[doc_indices]).tolist(),
                buckets.tolist(),
            ):
                candidates_by_doc[doc_index].append((start, start + ngram_size, bucket))
        item_ids, passages = zip(
            *(
                verify_candidates(text, candidates) if candidates else ([], [])
                for text, candidates in zip(texts, candidates_by_doc)
            )
        )
        return {"n_words": words.counts, "item_ids": item_ids, "passages": passages}

    return scan


def _scan(df: DataFrame, index: dict) -> DataFrame:
    return with_computed_columns(
        df,
        clean_text(),
        _SCAN_SCHEMA,
        partial(_make_scanner, df.sparkSession.sparkContext.broadcast(index)),
    )


def _scan_next_chunk(scanned_df: DataFrame, index: dict) -> DataFrame:
    """Merge in matches from the next index chunk. The previous scan is materialised so no task holds two chunks."""
    previous_col = temp_column_name()
    df = _scan(
        stored(scanned_df, "benchmark-scan").withColumn(
            previous_col, struct("item_ids", "passages")
        ),
        index,
    )
    item_ids = sort_array(array_union("item_ids", f"{previous_col}.item_ids"))
    passages = sort_array(concat("passages", f"{previous_col}.passages"))
    return df.withColumns({"item_ids": item_ids, "passages": passages}).drop(
        previous_col
    )


def _count_covered_words(passages: Column) -> Column:
    def count_new_words(max_ends: Column) -> Column:
        return transform(
            passages,
            lambda passage, i: max_ends[i + 1]
            - greatest(passage["first_word"], max_ends[i]),
        )

    counts = let(
        prefix_scan(passages["end_word"], lambda max_end, end: greatest(max_end, end)),
        count_new_words,
    )
    return (
        when(size(passages) > 0, aggregate(counts, lit(0), lambda acc, x: acc + x))
        .otherwise(0)
        .cast("bigint")
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = 13,
    threshold_pct: int = 5,
) -> DataFrame:
    """Add ``n_words``, the matched ``item_ids`` and ``passages``, ``n_hit`` (matched word count) and ``contaminated``.

    ``benchmark_df`` must have ``item_id`` and ``text``. Matching ignores ASCII case, punctuation and whitespace.
    An n-gram is ``ngram_size`` consecutive words of an item, or the entire item if it is shorter. A document is
    contaminated if matching n-grams cover at least ``threshold_pct`` percent of its words (inclusive).

    Null or empty text has no words and is never contaminated; long text is scanned in full. Items without words
    match nothing, null item ids become empty strings, and matched ids are deduplicated. Duplicate documents are
    preserved. An empty corpus produces no rows, and an empty benchmark produces no matches. Other columns,
    including their nulls, pass through unless overwritten by an added column.
    """
    index_chunks = _iter_index_chunks(benchmark_df, ngram_size)
    scanned_df = _scan(docs_df.drop("n_hit", "contaminated"), next(index_chunks))
    for index in index_chunks:
        scanned_df = _scan_next_chunk(scanned_df, index)
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= threshold_pct * col("n_words")
    )
    return scanned_df.withColumn(
        "n_hit", _count_covered_words(col("passages"))
    ).withColumn("contaminated", is_contaminated)


def drop_contaminated(scanned_df: DataFrame) -> DataFrame:
    """Drop the documents that ``find_contamination`` flagged as contaminated."""
    return scanned_df.filter(~col("contaminated"))


def remove_contaminated_passages(scanned_df: DataFrame) -> DataFrame:
    """Remove the passages found by ``find_contamination`` from ``text``. Unmatched text, including null, is unchanged."""
    decontaminated_text = replace_spans(
        clean_text(), col("passages"), lambda span, length: lit("")
    )
    return scanned_df.withColumn(
        "text", when(col("n_hit") > 0, decontaminated_text).otherwise(col("text"))
    )
