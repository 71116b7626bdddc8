"""Tests for chunked byte-level BPE."""

import hashlib
import sys
from collections import Counter
from itertools import batched

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from scorelab.llm.batches import sizes_to_offsets
from scorelab.llm.byte_bpe import ByteBpe, ChunkSettings
from scorelab.llm.jobs import BYTE_VOCABULARY, encode_and_decode
from scorelab.llm.pre_tokens import PreTokenizer
from scorelab.session import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.support import read_rows

# The reference pre-tokenization regex published with the vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def splitter():
    return PreTokenizer()


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.load(BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def encode_whole(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=1_500, deadline=None)
@given(st.text("'relsv  \n1é.𝐀𝟘😀", max_size=60), st.integers(1, 12), st.integers(0, 8))
def test_stitched_chunks_match_full_text_pre_tokenization(
    splitter, text, stride, overlap
):
    starts = range(0, len(text), stride)
    boundaries = [
        i + sizes_to_offsets(splitter.certain_lengths(text[i : i + stride + overlap]))
        for i in starts
    ]
    assert list(splitter.stitch(text, boundaries)) == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize("chunking", [ChunkSettings(), ChunkSettings(16, 4)])
def test_chunked_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, encode_whole, chunking
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 15_000),
        "y" * 70_000 + " " * 300 + "end",
        *[random_text(2, 7_000)] * 3,
        random_text(3, 7_000),
    ]
    doc_ids = [*range(len(texts) - 4), 99, 99, None, 99]
    encoded_df = vocabulary.encode(documents(spark, texts, doc_ids), chunking)
    rows = encoded_df.select("doc_id", "ids", vocabulary.decode()).collect()
    actual = Counter(
        (doc_id, tuple(token_ids), bytes(decoded))
        for doc_id, token_ids, decoded in rows
    )
    texts = [text or "" for text in texts]
    assert actual == Counter(
        zip(
            doc_ids,
            map(tuple, map(encode_whole, texts)),
            map(str.encode, texts),
            strict=True,
        )
    )


def test_splitting_matches_tiktoken_for_every_code_point(
    spark, vocabulary, encode_whole
):
    # Synthetic texts: an apostrophe merges with a preceding symbol, but starts a contraction after a letter or digit.
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in block)
        for block in batched(code_points, 20_000)
    ]
    encoded = (
        vocabulary.encode(documents(spark, texts)).toArrow().sort_by("doc_id")["ids"]
    )
    assert len(encoded) == len(texts)
    assert [
        i
        for i, text in enumerate(texts)
        if not np.array_equal(encoded[i].values, encode_whole(text))
    ] == []


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(
    spark, vocabulary, encode_whole
):
    ids_df = create_small_df(
        spark, [[encode_whole("😀")[:1]], [None]], "ids array<int>"
    )
    prefix, decoded_null = (
        bytes(row[0]) for row in ids_df.select(vocabulary.decode()).collect()
    )
    assert (
        "😀".encode().startswith(prefix) and 0 < len(prefix) < 4 and decoded_null == b""
    )
    with pytest.raises(Exception, match="out of bounds"):
        create_small_df(spark, [[[60_000]]], "ids array<int>").select(
            vocabulary.decode()
        ).collect()


def test_job_returns_token_count_and_hashes_per_document(
    spark, small_data, encode_whole
):
    def compute_count_and_hashes(text):
        token_ids = np.array(encode_whole(text), "<u4")
        return (
            len(token_ids),
            hashlib.sha256(token_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc["doc_id"], *compute_count_and_hashes(doc["text"]))
        for doc in read_rows(small_data, "documents")
    ]
    assert sorted(map(tuple, encode_and_decode(spark, small_data).collect())) == sorted(
        expected
    )
