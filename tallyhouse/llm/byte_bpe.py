"""Byte-level BPE implemented as a tree reduction, producing the same token ids as tiktoken.

Encodings form a monoid: the encoding of a concatenation is a *join* of the encodings of its parts. A text is
therefore split in half, each half is encoded recursively, and the results are joined. Decoding recursively
splits and concatenates in the same way.

The join relies on this invariant: a token sequence is the encoding of its bytes if and only if every adjacent
pair is stable, meaning unchanged when re-encoded in isolation. (Until a merge crosses a token boundary, the bytes
on each side merge in the same order as they would alone, so the first merge to cross would also occur in that
pair.) All pairs within each half are already stable, so it is enough to re-encode a window around the split
point and widen it until the pairs at both edges are stable too.
"""

import base64
import os
import struct
import weakref
from collections.abc import Callable
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from tallyhouse.llm.batches import SliceFunction, with_computed_columns
from tallyhouse.llm.corpus import clean_text

# Pre-tokenisation pattern of the GPT-2 family. Tokens never span matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A match always ends where whitespace begins, so encodings split there can simply be concatenated.
_SAFE_SPLIT_PATTERN = r"(?<=\S)\s"
ID_BYTES = 4
_LEAF_LENGTH = 4096
_MAX_CACHED_LENGTH = 64

Ranks = dict[bytes, int]
Tokens = tuple[bytes, ...]


def read_ranks(filename: str, directory: str | None = None) -> Ranks:
    """Read BPE ranks from a ``.tiktoken`` file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], filename)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{filename} lacks tokens for some single bytes")
    return ranks


def merge(data: bytes, ranks: Ranks) -> Tokens:
    """Apply standard BPE: repeatedly merge the lowest-ranked adjacent pair, taking the leftmost on ties."""
    size = len(data)
    # Linked list indexed by token start: each token's end and the previous token's start.
    # An end greater than size marks a token that was merged into its predecessor.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (ranks[pair], start, start + 2)
        for start in range(size - 1)
        if (pair := data[start : start + 2]) in ranks
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if middle >= end or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, size + 1, start
        if start and (rank := ranks.get(data[prev_starts[start] : end])) is not None:
            heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := ranks.get(data[start : ends[end]])) is not None:
            heappush(heap, (rank, start, ends[end]))
    return tuple([data[start:end] for start, end in enumerate(ends) if end <= size])


def join(left: Tokens, right: Tokens, encode: Callable[[bytes], Tokens]) -> Tokens:
    """Combine two encodings into the encoding of their concatenated bytes.

    Re-encodes a window around the boundary, doubling it on whichever side is not yet stable. An unchanged edge
    token needs no check, because its pair already occurs within that half.
    """
    if not left or not right or encode(left[-1] + right[0]) == (left[-1], right[0]):
        return left + right
    left_width = right_width = 1
    while True:
        prefix = left[:-left_width]
        window = left[-left_width:] + right[:right_width]
        suffix = right[right_width:]
        reencoded = encode(b"".join(window))
        if (
            prefix
            and reencoded[0] != window[0]
            and encode(prefix[-1] + reencoded[0]) != (prefix[-1], reencoded[0])
        ):
            left_width *= 2
        elif (
            suffix
            and reencoded[-1] != window[-1]
            and encode(reencoded[-1] + suffix[0]) != (reencoded[-1], suffix[0])
        ):
            right_width *= 2
        else:
            return prefix + reencoded + suffix


class _BoundedCache(dict):
    """Memoise a function's results for short keys, holding at most ``max_entries``.

    When full, the cache evicts the newer half, since frequent keys tend to appear early.
    """

    def __init__(self, function: Callable, max_entries: int):
        self._function = function
        self._entries = max_entries

    def __missing__(self, key):
        result = self._function(key)
        if len(key) <= _MAX_CACHED_LENGTH:
            if len(self) >= self._entries:
                while len(self) > self._entries // 2:
                    self.popitem()
            self[key] = result
        return result


class TreeCodec:
    """Encode text to token ids packed as little-endian uint32, and decode packed ids to bytes."""

    def __init__(self, ranks: Ranks):
        self._ids = {token: struct.pack("<I", rank) for token, rank in ranks.items()}
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._vocabulary = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._find_cut = regex.compile(_SAFE_SPLIT_PATTERN).search
        self._merge = _BoundedCache(partial(merge, ranks=ranks), 100_000).__getitem__
        # Bound methods would create a reference cycle, letting caches from finished jobs accumulate in a worker.
        weak_self = weakref.proxy(self)
        self._subtrees = _BoundedCache(
            partial(TreeCodec._encode_bytes, weak_self), 100_000
        )
        self._matches = _BoundedCache(
            partial(TreeCodec._encode_match, weak_self), 690_000
        )

    def _encode_bytes(self, data: bytes) -> Tokens:
        middle = len(data) // 2
        if not middle:
            return (data,)
        return join(
            self._subtrees[data[:middle]], self._subtrees[data[middle:]], self._merge
        )

    def _encode_match(self, match: str) -> bytes:
        """Encode one regex match. A match in the vocabulary maps directly to that token, even if no merges produce it."""
        data = match.encode()
        return self._ids.get(data) or b"".join(
            map(self._ids.__getitem__, self._encode_bytes(data))
        )

    def encode(self, text: str) -> bytes:
        if len(text) > _LEAF_LENGTH and (
            boundary := self._find_cut(text, len(text) // 2)
        ):
            return self.encode(text[: boundary.start()]) + self.encode(
                text[boundary.start() :]
            )
        return b"".join(map(self._matches.__getitem__, self._split(text)))

    def decode(self, packed: bytes) -> bytes:
        ids = np.frombuffer(packed, "<u4")
        if len(ids) > _LEAF_LENGTH:
            middle = len(ids) // 2 * ID_BYTES
            return self.decode(packed[:middle]) + self.decode(packed[middle:])
        tokens = self._vocabulary.take(ids)
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        _, offsets, data = tokens.buffers()
        return data[: np.frombuffer(offsets, np.int32)[len(ids)]].to_pybytes()


def _broadcast_ranks(df: DataFrame, ranks: Ranks) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast({"ranks": ranks})


def _get_cached_codec(shared: Broadcast) -> TreeCodec:
    """Get or create the codec in the worker's copy of the broadcast, so its caches are reused across tasks."""
    if "codec" not in shared.value:
        shared.value["codec"] = TreeCodec(shared.value["ranks"])
    return shared.value["codec"]


def _make_encoder(shared: Broadcast, decode_again: bool) -> SliceFunction:
    codec = _get_cached_codec(shared)

    def encode(texts: pa.Array) -> dict[str, list[bytes]]:
        ids = [codec.encode(text) for text in texts.to_pylist()]
        return {
            "token_ids": ids,
            "decoded": [codec.decode(packed) for packed in ids] if decode_again else [],
        }

    return encode


def _make_decoder(shared: Broadcast) -> SliceFunction:
    codec = _get_cached_codec(shared)
    return lambda ids: {"decoded": [codec.decode(packed) for packed in ids.to_pylist()]}


def encode_texts(
    docs_df: DataFrame, ranks: Ranks, *, decode_again: bool = False
) -> DataFrame:
    """Tokenise ``text`` without a shuffle, adding ``token_ids`` (packed little-endian uint32) and ``n_tokens``.

    No special tokens are used. With ``decode_again``, the same pass adds the round-tripped bytes as ``decoded``.

    Null or empty text yields no tokens. Long text is never truncated, even if it is a single word. Merges of
    equal rank are applied leftmost first. Duplicate rows are preserved, and empty input produces empty output.
    Other columns, including their nulls, pass through unless overwritten by an added column.
    """
    make_slice_fn = partial(
        _make_encoder, _broadcast_ranks(docs_df, ranks), decode_again
    )
    schema = "token_ids binary, decoded binary" if decode_again else "token_ids binary"
    encoded_df = with_computed_columns(
        docs_df.drop("n_tokens"), clean_text(), schema, make_slice_fn
    )
    return encoded_df.withColumn(
        "n_tokens", (octet_length("token_ids") / ID_BYTES).cast("bigint")
    )


def decode_ids(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``token_ids`` into the binary column ``decoded``, overwriting it if present.

    Null decodes to empty bytes; an unknown id raises an error.
    """
    make_slice_fn = partial(_make_decoder, _broadcast_ranks(df, ranks))
    return with_computed_columns(
        df, coalesce("token_ids", lit(b"")), "decoded binary", make_slice_fn
    )
