"""Tests for word tokenisation, Stream VByte encoding and token files."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scorelab.llm import stream_vbyte, token_files
from scorelab.llm.jobs import WORD_VOCABULARY, write_token_files
from scorelab.llm.tables import read_vocabulary_file
from scorelab.llm.token_files import TokenFiles
from scorelab.llm.word_tokenizer import WordTokenizer
from scorelab.session import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, evaluate_column, random_text
from tests.support import read_rows

SEQUENCES_SCHEMA = "doc_id bigint, ids array<int>"


@pytest.fixture(scope="module")
def encode_whole():
    tokenizer = Tokenizer.from_str(read_vocabulary_file(WORD_VOCABULARY))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_stream_vbyte_layout_matches_spec():
    control, data = stream_vbyte.encode(np.array([1, 256, 65_536, 2**24, 255]))
    assert control == bytes([0b11_10_01_00, 0]) and data == bytes(
        [1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255]
    )
    with pytest.raises(ValueError):
        stream_vbyte.decode(control, data[:-1], 5)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
def test_stream_vbyte_round_trips(values):
    assert (
        stream_vbyte.decode(
            *stream_vbyte.encode(np.array(values, np.int64)), len(values)
        ).tolist()
        == values
    )


def test_per_word_encoding_matches_full_text_encoding(spark, encode_whole):
    fuzzed_texts = [
        random_text(seed, 30, "aIs't'll.<=\u0338\u0301\u00a0\x0b\x1c1Σ")
        for seed in range(200)
    ]
    texts = [*EDGE_CASE_TEXTS, *fuzzed_texts, random_text(1, 30_000)]
    assert evaluate_column(
        spark, texts, WordTokenizer.load(WORD_VOCABULARY, 2).ids()
    ) == list(map(encode_whole, texts))


def test_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError):
        WordTokenizer('{"model": {"end_of_word_suffix": null}}', 2)


def test_write_token_files_round_trips_all_documents_in_order(
    spark, small_data, encode_whole
):
    expected, offset = [], 0
    for doc in sorted(
        read_rows(small_data, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array(encode_whole(doc["text"]), "<u4")
        expected.append((doc["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        sorted(map(tuple, write_token_files(spark, small_data).collect())) == expected
    )


def test_edge_case_sequences_round_trip_across_shards_and_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "TOKENS_PER_BLOCK", 100)
    rows = [
        (-5, []),
        *((n, [70_000] * n + list(range(n * 20, n * 21))) for n in range(40)),
        *[(40, [7])] * 2,
    ]
    files = TokenFiles(spark, str(tmp_path))
    files.write(
        create_small_df(
            spark, [(None, [1]), (41, None), *reversed(rows)], SEQUENCES_SCHEMA
        ),
        tokens_per_shard=400,
    )
    expected = [*rows, (41, []), (None, [1])]
    offsets = np.cumsum([0, *(len(ids) for _, ids in expected)])
    actual = files.read().collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        (
            (doc_id, int(offset), ids)
            for (doc_id, ids), offset in zip(expected, offsets)
        ),
        key=repr,
    )
    shards = [
        pq.read_table(path) for path in sorted((tmp_path / "blocks").glob("*.parquet"))
    ]
    stored_doc_ids = [
        doc_id
        for shard in shards
        for block in shard["doc_ids"].to_pylist()
        for doc_id in block
    ]
    assert len(shards) > 2 and stored_doc_ids == [doc_id for doc_id, _ in expected]


def test_most_frequent_token_id_is_encoded_in_one_byte(spark, tmp_path):
    TokenFiles(spark, str(tmp_path)).write(
        create_small_df(spark, [(1, [9, 70_000, 70_000, 8])], SEQUENCES_SCHEMA)
    )
    assert pq.read_table(tmp_path / "blocks")["data"].to_pylist() == [
        bytes([2, 0, 0, 1])
    ]


def test_empty_table_round_trips_and_incomplete_reads_and_overwrites_fail(
    spark, tmp_path
):
    files = TokenFiles(spark, str(tmp_path))
    with pytest.raises(Exception, match="token ids must lie"):
        files.write(create_small_df(spark, [(1, [-1])], SEQUENCES_SCHEMA))
    with pytest.raises(FileNotFoundError):
        files.read()
    files.write(create_small_df(spark, [], SEQUENCES_SCHEMA))
    assert files.read().collect() == []
    with pytest.raises(Exception, match="already exists"):
        files.write(create_small_df(spark, [(1, [1])], SEQUENCES_SCHEMA))


def test_alphabetic_words_use_fast_path_with_identical_ids(encode_whole, monkeypatch):
    tokenizer = WordTokenizer.load(WORD_VOCABULARY, 2)
    slow_path_words = []
    original_encode = tokenizer._encode_any
    monkeypatch.setattr(
        tokenizer,
        "_encode_any",
        lambda words: slow_path_words.extend(words) or original_encode(words),
    )
    texts = [
        "Plain ÉTÉ ΟΔΟΣ Слово it's",
        *(f"{c} A{c} {c}e{c}{c}" for c in map(chr, range(0x600))),
    ]
    assert tokenizer._encode_texts(pa.array(texts)).to_pylist() == list(
        map(encode_whole, texts)
    )
    assert "'s" in slow_path_words and not {"Plain", "ÉTÉ", "ΟΔΟΣ", "Слово"} & set(
        slow_path_words
    )
