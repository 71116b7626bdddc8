"""Tests for the array helpers shared by the operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from scorelab.llm import batches
from scorelab.llm.batches import IS_BLANK, EncodingCache, slice_by_size, split_words


@settings(deadline=None)
@given(st.lists(st.text("aé \n\t.")), st.integers(0, 2))
def test_split_words_matches_per_text_split(texts, n_skipped):
    words, offsets = split_words(pa.array(texts, pa.string())[n_skipped:], IS_BLANK)
    actual = [
        words[start:stop].to_pylist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [text.encode().split() for text in texts[n_skipped:]]


@settings(deadline=None)
@given(st.lists(st.integers(0, 50)))
def test_slices_cover_all_rows_within_size_limit(sizes):
    chunks = [
        sizes[row_slice] for row_slice in slice_by_size(np.array(sizes, np.int64), 20)
    ]
    assert sum(chunks, []) == sizes and all(
        chunk and sum(chunk[:-1]) <= 20 for chunk in chunks
    )


def test_cache_reencodes_only_after_overflow(monkeypatch):
    cache_misses = []

    def encode(pieces):
        cache_misses.extend(pieces)
        return pa.array(
            [list(piece.encode()) for piece in pieces], pa.list_(pa.int32())
        )

    cache = EncodingCache(encode)
    assert cache.sequences(pa.array(["ab", "c", "ab"]), [0, 2, 2, 3]).to_pylist() == [
        [97, 98, 99],
        [],
        [97, 98],
    ]
    assert cache.sequences(pa.array(["d", "c"]), [0, 2]).to_pylist() == [[100, 99]]
    monkeypatch.setattr(batches, "MAX_CACHE_BYTES", 1)
    assert cache.sequences(pa.array(["c"]), [0, 1]).to_pylist() == [[99]]
    assert cache_misses == ["ab", "c", "d", "c"]
