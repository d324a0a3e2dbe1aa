"""Test the tree encoder against tiktoken and verify the monoid law it relies on."""

import random
import struct
import sys
import unicodedata
import weakref
from functools import partial

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import byte_bpe, queries
from tallyhouse.llm.byte_bpe import (
    SPLIT_PATTERN,
    TreeCodec,
    decode_ids,
    encode_texts,
    join,
    merge,
    read_ranks,
)
from tallyhouse.llm.corpus import DOCUMENTS
from tests.helpers import collect_rows
from tests.llm.corpora import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    same_rows,
    read_sample_rows,
    sha256,
    with_conflicting_columns,
)

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def _make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: b"".join(
        struct.pack("<I", rank) for rank in encoding.encode_ordinary(text or "")
    )


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(queries.VOCABULARY)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("ab", max_size=40),
    st.data(),
)
def test_joining_encoded_halves_matches_full_encoding_for_any_ranks(tokens, text, data):
    generated_ranks = SINGLE_BYTES | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    encode = partial(merge, ranks=generated_ranks)
    split_at = data.draw(st.integers(0, len(text)))
    assert join(
        encode(text[:split_at].encode()), encode(text[split_at:].encode()), encode
    ) == encode(text.encode())
    assert TreeCodec(generated_ranks).encode(text) == _make_reference_encoder(
        generated_ranks
    )(text)


def test_join_expands_window_for_cascading_merges():
    encode = partial(merge, ranks=SINGLE_BYTES | {b"aa": 256})
    assert join((b"a",), (b"aa",) * 50, encode) == (b"aa",) * 50 + (b"a",)


def test_join_reencodes_only_boundary_pair_when_stable():
    windows = []

    def encode(data):
        windows.append(data)
        return merge(data, SINGLE_BYTES)

    assert join((b"a", b"b"), (b"c", b"d"), encode) == (b"a", b"b", b"c", b"d")
    assert windows == [b"bc"]


def test_full_cache_stays_bounded_and_keeps_earliest_entries():
    cache = byte_bpe._BoundedCache(str.upper, 10)
    for word in (f"w{i}" for i in range(100)):
        assert cache[word] == word.upper() and len(cache) <= 10
    assert list(cache)[:5] == ["w0", "w1", "w2", "w3", "w4"] and "w99" in cache


def test_codec_is_freed_without_cyclic_gc():
    codec_ref = weakref.ref(TreeCodec(SINGLE_BYTES))
    assert codec_ref() is None


def test_codec_matches_tiktoken_on_edge_cases(ranks):
    rng = random.Random(4)
    codec = TreeCodec(ranks)
    reference_encode = _make_reference_encoder(ranks)
    fragments = [*" \n\t\xa0\x1c\x85'aé中1²!\U0001f600", "  ", "'s", "'ll", "The"]
    characters = map(chr, range(sys.maxunicode + 1))
    assigned_chars = [
        char
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        "".join(rng.choices(fragments, k=size)) for size in (1, 5, 50, 5000, 50_000)
    ]
    texts += [
        "".join(
            f"a{char}1 {char}"
            for char in assigned_chars[:13_000] + assigned_chars[13_000::50]
        ),
        "<|endoftext|>",
    ]
    texts += ["".join(rng.choices("etaoinshr", k=30_000)), " " * 10_001, "=" * 9_999]
    for text in texts:
        assert codec.encode(text) == reference_encode(text)
        assert codec.decode(reference_encode(text)) == text.encode()


def test_round_trip_query_matches_tiktoken(spark, sample_dir, tmp_path, ranks):
    rows = read_sample_rows(sample_dir) + make_edge_case_rows()
    reference_encode = _make_reference_encoder(ranks)
    documents(spark, rows).write.parquet(DOCUMENTS.location(tmp_path))
    encoded = [(row[0], reference_encode(row[1]), row[1] or "") for row in rows]
    expected = [
        (doc_id, len(ids) // 4, sha256(ids), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert same_rows(
        collect_rows(queries.byte_bpe_round_trip(spark, str(tmp_path))), expected
    )


def test_token_ids_decode_to_original_text(spark, ranks):
    docs_df = with_conflicting_columns(
        documents(spark, make_document_rows(["Grüße, 世界!", "", None])),
        "token_ids",
        "n_tokens",
        "decoded",
    )
    decoded_df = decode_ids(encode_texts(docs_df, ranks), ranks)
    assert sorted(decoded_df.columns) == sorted(docs_df.columns)
    assert dict(collect_rows(decoded_df.select("doc_id", "decoded"))) == {
        0: "Grüße, 世界!".encode(),
        1: b"",
        2: b"",
    }
    assert encode_texts(documents(spark, []), ranks).count() == 0


def test_decode_raises_on_unknown_token_id(ranks):
    with pytest.raises(IndexError):
        TreeCodec(ranks).decode(struct.pack("<I", 10**6))
