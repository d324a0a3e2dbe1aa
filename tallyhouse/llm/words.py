"""Vectorised word tokenisation and hashing for batches of texts, using NumPy. Runs on executors."""

import sys
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa

# The 64-bit golden ratio constant, and the multipliers of the SplitMix64 finaliser.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on all input bits."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def make_range_hasher(
    values: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes a position-independent rolling hash of each ``values[start:end]`` in O(1)."""
    prefix_sums = np.full(len(values) + 1, _HASH_BASE, np.uint64).cumprod()
    prefix_sums[1:] *= values + 1
    prefix_sums.cumsum(out=prefix_sums)
    inverse_powers = np.full(
        len(prefix_sums), pow(_HASH_BASE, -1, 2**64), np.uint64
    ).cumprod()
    return lambda starts, ends: mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


def counts_to_offsets(counts: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment delimited by ``offsets``."""
    return np.diff(counts_to_offsets(values)[offsets])


def to_hash_list_array(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split the hashes at ``offsets`` into an Arrow list array matching Spark's ``array<bigint>``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))


def all_characters() -> np.ndarray:
    """Return every Unicode code point as a string, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def build_word_char_mask(separators: Iterable[str]) -> np.ndarray:
    """Build a boolean mask, indexed by code point, that is true for everything except the separators."""
    mask = np.ones(sys.maxunicode + 1, bool)
    mask[[ord(separator) for separator in separators]] = False
    return mask


class Words:
    """A tokenised batch of texts. A word is a maximal run of code points for which ``word_char_mask`` is true.

    ``points`` holds the code points of all texts, delimited by newlines, with their offsets in ``text_starts``.
    Word i is ``points[starts[i]:ends[i]]`` and belongs to text ``owners[i]``. Text t has ``counts[t]``
    words, starting at word ``offsets[t]``.
    """

    def __init__(self, texts: Sequence[str], word_char_mask: np.ndarray):
        self.points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        self.text_starts = counts_to_offsets([len(text) + 1 for text in texts]) + 1
        self.inside = word_char_mask.take(self.points)
        boundaries = np.flatnonzero(self.inside[1:] != self.inside[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = make_range_hasher(self.points)(self.starts, self.ends)
        self._hash_words = make_range_hasher(self.hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every window of ``width`` consecutive words within a text."""
        starts = concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )
        return starts, self._hash_words(starts, starts + width)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes and each text's offset into them. A text shorter than ``width`` is one shingle."""
        counts = np.maximum(self.counts - width + 1, 1)
        starts = concat_ranges(self.offsets[:-1], counts)
        widths = np.repeat(np.minimum(self.counts, width), counts)
        return self._hash_words(starts, starts + widths), counts_to_offsets(counts)

    def families(self, width: int = 8) -> np.ndarray:
        """Return each text's minimum shingle hash (MinHash), shared by exact duplicates and most near-duplicates."""
        hashes, offsets = self.shingles(width)
        return np.minimum.reduceat(hashes, offsets[:-1])


class SortedHashIndex:
    """An index over sorted, distinct hashes. They are uniformly distributed, so it buckets them by their leading bits."""

    def __init__(self, hashes: np.ndarray):
        bits = max(len(hashes).bit_length(), 16)
        self._shift = np.uint64(64 - bits)
        self._firsts = counts_to_offsets(
            np.bincount(self._cells(hashes), minlength=2**bits)
        ).astype(np.int32)
        self._hashes = np.append(hashes, np.uint64(2**64 - 1))

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the position of each query hash, or -1 if it is not found."""
        positions = self._firsts[self._cells(queries)].astype(np.int64)
        pending = np.flatnonzero(self._hashes[positions] < queries)
        while pending.size:
            positions[pending] += 1
            pending = pending[self._hashes[positions[pending]] < queries[pending]]
        return np.where(
            (self._hashes[positions] == queries) & (positions < len(self._hashes) - 1),
            positions,
            -1,
        )
