"""Find, extract and replace text spans using only built-in functions.

A span is a struct of zero-based code point offsets, ``start`` (inclusive) and ``end`` (exclusive). Spark
finds an offset by scanning a string from the beginning, and appends to an array by copying it. These
expressions avoid doing either once per span, which would be quadratic on long texts.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_size,
    cbrt,
    concat_ws,
    element_at,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_PAGE_LENGTH = 256
_MATCHES_SCHEMA = "array<struct<start:int,end:int,value:string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a loop."""
    return transform(array(value), body)[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running aggregates of ``numbers``, with a leading 0. ``combine`` must be associative."""

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, value: array_append(acc, combine(element_at(acc, -1), value)),
        )

    def split_into_blocks(values: Column) -> Column:
        size = cbrt(F.size(values)).cast("int") + 16
        return transform(
            sequence(lit(0), F.size(values), size),
            lambda start: F.slice(values, start + 1, size),
        )

    def scan_blocks(blocks: Column) -> Column:
        prefixes = scan(
            transform(blocks, lambda block: aggregate(block, lit(0), combine)), lit(0)
        )
        scans = zip_with(
            blocks,
            prefixes,
            lambda block, prefix: F.slice(scan(block, prefix), 2, array_size(block)),
        )
        return array_prepend(flatten(array_compact(scans)), 0)

    return let(let(numbers, split_into_blocks), scan_blocks)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as spans with a ``value``. Matches must be non-empty."""

    def to_spans(matches: Column) -> Column:
        deltas = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        return let(
            prefix_scan(deltas, lambda acc, delta: acc + delta),
            lambda ends: transform(
                matches,
                lambda match, i: struct(
                    ends[i + 1] - F.length(match), ends[i + 1], match
                ),
            ),
        ).cast(_MATCHES_SCHEMA)

    all_matches = regexp_extract_all(text, lit(pattern), 0)
    return let(
        all_matches,
        lambda matches: when(F.size(matches) > 0, to_spans(matches)).otherwise(array()),
    )


def split_into_pages(text: Column) -> Column:
    """Split the text into fixed-length pages for ``cut``. The last page may be shorter."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_LENGTH}}}"), 0)


def cut(pages: Column, start: Column, end: Column) -> Column:
    """Extract code points ``start`` to ``end`` from ``split_into_pages`` output. Empty unless ``end > start``."""
    length = greatest(end - start, lit(0))
    covering_pages = F.slice(
        pages,
        (start / _PAGE_LENGTH).cast("int") + 1,
        (length / _PAGE_LENGTH).cast("int") + 2,
    )
    return substring(array_join(covering_pages, ""), start % _PAGE_LENGTH + 1, length)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span with ``replacement(span, length)``. Null ``spans`` is treated as empty.

    Spans must be sorted by start offset. When they overlap, a span replaces only the ``length``
    code points not covered by earlier spans, and is skipped if there are none.
    """

    def rebuild(spans: Column, pages: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            length = span["end"] - greatest(span["start"], max_ends[i])
            return concat_ws(
                "",
                cut(pages, max_ends[i], span["start"]),
                when(length > 0, replacement(span, length)),
            )

        return concat_ws(
            "",
            transform(spans, build_segment),
            cut(pages, element_at(max_ends, -1), F.length(text)),
        )

    def apply_replacements(spans: Column) -> Column:
        running_max = prefix_scan(spans["end"], lambda acc, end: greatest(acc, end))
        rebuilt = let(
            split_into_pages(text),
            lambda pages: let(
                running_max, lambda max_ends: rebuild(spans, pages, max_ends)
            ),
        )
        return when(F.size(spans) > 0, rebuilt).otherwise(text)

    return let(spans, apply_replacements)
