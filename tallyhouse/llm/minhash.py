"""Shingle sets, their MinHash signatures, and the tests that decide whether two of them are alike."""

import hashlib
import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    lit,
    sequence,
    transform,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.batches import SliceFunction
from tallyhouse.llm.corpus import WHITESPACE
from tallyhouse.llm.words import (
    Words,
    build_word_char_mask,
    to_hash_list_array,
    mix64,
    counts_to_offsets,
)

SIGNATURE_SCHEMA = "n_shingles bigint, set_id binary, signature array<int>"
SHINGLES_SCHEMA = "shingles array<bigint>"
_SIGNATURE_RISK = 1e-7


@dataclass(frozen=True)
class MinHash:
    """Texts are alike if the Jaccard similarity of their shingle sets is ``percent`` or more.

    A shingle is ``width`` consecutive words, split at ASCII white space, with A to Z lower-cased.
    A text of fewer words is one shingle. By default, two sets exactly at the threshold share no band
    with a chance of 5 in a million; at 80% the chance is 5 in 100 million.
    """

    width: int = 5
    percent: int = 75
    bands: int = 32
    rows: int = 4

    def __post_init__(self):
        if min(self.width, self.bands, self.rows) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "width, bands and rows must be positive, and percent from 1 to 100"
            )

    def _sets(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets = words.shingles(self.width)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_new = np.append(True, hashes[1:] != hashes[:-1])
        is_new[offsets[:-1]] = True
        return hashes[is_new], counts_to_offsets(is_new)[offsets]

    def shingler(self) -> SliceFunction:
        """A function from texts that have words to ``SHINGLED``: their sorted, distinct shingle hashes."""
        in_word = build_word_char_mask(WHITESPACE)
        return lambda texts: {
            "shingles": to_hash_list_array(
                *self._sets(Words(pc.ascii_lower(texts).to_pylist(), in_word))
            )
        }

    def signer(self) -> SliceFunction:
        """A function from texts to ``SIGNED``. The hash functions multiply by odd numbers, modulo 2^64."""
        in_word = build_word_char_mask(WHITESPACE)
        multipliers = mix64(np.arange(1, self.bands * self.rows + 1)) | np.uint64(1)

        def sign(texts: pa.Array) -> dict:
            words = Words(pc.ascii_lower(texts).to_pylist(), in_word)
            hashes, offsets = self._sets(words)
            minima = np.column_stack(
                [
                    np.minimum.reduceat(hashes * each, offsets[:-1])
                    for each in multipliers
                ]
            )
            return {
                "n_shingles": np.diff(offsets) * (words.counts > 0),
                "set_id": [
                    hashlib.sha256(hashes[start:end]).digest()[:16]
                    for start, end in pairwise(offsets)
                ],
                "signature": pa.FixedSizeListArray.from_arrays(
                    minima.astype(np.int32).ravel(), len(multipliers)
                ),
            }

        return sign

    def buckets(self, signature: Column) -> Column:
        """The hash of each band of a signature."""
        firsts = sequence(lit(0), lit(self.bands * self.rows - 1), lit(self.rows))
        return transform(
            firsts,
            lambda first: xxhash64(
                first, *(signature[first + i] for i in range(self.rows))
            ),
        )

    def may_be_alike(self, signature: Column, other: Column) -> Column:
        """False if so few minima agree that alike sets would fare as badly only once in ten million times."""
        n, p = self.bands * self.rows, self.percent / 100
        at_most = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        agreements = array_remove(
            zip_with(signature, other, lambda a, b: a == b), False
        )
        return F.size(agreements) >= sum(
            chance <= _SIGNATURE_RISK for chance in at_most
        )

    def are_alike(self, common, size, other_size):
        """The exact test, on columns or NumPy arrays, given the sizes of two sets and of their intersection."""
        return 100 * common >= self.percent * (size + other_size - common)

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        """Hold the ``shingles`` of each row that ``is_probe`` against all rows of another ``root``.

        A link is returned only if it joins two roots that are still apart, so there are fewer links than rows.
        """
        sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
        offsets = counts_to_offsets(sizes)
        codes = pc.dictionary_encode(
            pc.list_flatten(tile["shingles"]).combine_chunks()
        ).indices.to_numpy()
        roots, links = tile["root"].to_numpy().copy(), []
        for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
            apart = roots != roots[probe]
            if not apart.any():
                break
            in_probe = np.zeros(len(codes), bool)
            in_probe[codes[offsets[probe] : offsets[probe + 1]]] = True
            common = np.add.reduceat(in_probe.take(codes), offsets[:-1], dtype=np.int64)
            reached = np.unique(
                roots[apart & self.are_alike(common, sizes, sizes[probe])]
            )
            links += [(roots[probe], root) for root in reached]
            roots[np.isin(roots, reached)] = roots[probe]
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"node": ends[:, 0], "root": ends[:, 1]})
