"""Utilities for processing Arrow batches of text on executors, in slices of bounded size."""

from __future__ import annotations

import string
from collections.abc import Callable
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_SIZE = 1 << 20
MAX_CACHE_BYTES = 1 << 26
CACHE_ENTRY_BYTES = 100
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Boolean lookup tables, indexed by byte value, for each ASCII character class.
IS_BLANK, IS_DIGIT, IS_LETTER, IS_PUNCTUATION = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (
        string.whitespace,
        string.digits,
        string.ascii_letters,
        string.punctuation,
    )
)

ArrayFunction = Callable[[pa.Array], pa.Array]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to :data:`SLICE_SIZE` bytes, unless the session already sets a limit.

    Spark's default suits narrow rows. With text data, every Python worker and its JVM buffers grow to several
    times that size and never release the memory. The setting does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_SIZE)


def map_slices(func: ArrayFunction, result_type: str, values: Column | str) -> Column:
    """Apply ``func`` to a string, binary or array column, slice by slice. Each task has its own copy of ``func``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(get_value_sizes(batch)):
                yield func(batch[row_slice])

    return arrow_udf(apply, result_type)(values)


def map_texts(func: ArrayFunction, result_type: str, text: Column | str) -> Column:
    """Like :func:`map_slices`, but apply :func:`sanitize_text` to the column first."""
    return map_slices(func, result_type, sanitize_text(text))


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Iterate over the first column of each batch, split by :func:`slice_by_size`."""
    return (
        batch[0][row_slice]
        for batch in batches
        for row_slice in slice_by_size(get_value_sizes(batch[0]))
    )


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_SIZE) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size is at most ``limit`` plus one row."""
    slice_ids = sizes_to_offsets(sizes + 1)[:-1] // limit
    slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*slice_starts, len(sizes)]))


def get_value_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary, or the element count of each list; 0 for null."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to Arrow-style offsets: the start of each item, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of range indices and values."""
    counts = stops - starts
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - sizes_to_offsets(counts)[:-1])[range_idx],
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Avoids ``np.unique``, which uses a slower hash-based path for integers."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and their ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from a ``data`` buffer and its byte ``offsets``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def little_endian(sequences: pa.ListArray) -> pa.BinaryArray:
    """Pack each list of integers into a binary of little-endian unsigned 32-bit values."""
    return to_binary_array(
        sequences.flatten().to_numpy().astype("<u4"),
        4 * sizes_to_offsets(get_value_sizes(sequences)),
    )


def get_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array without nulls, along with its offsets."""
    _, offsets, data = (large_array := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_array.offset : large_array.offset + len(large_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lookup_byte_mask(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Look up each byte in the boolean ``table``. Unlike NumPy indexing, this avoids upcasting the bytes to int64."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), bool)


def split_words(
    texts: pa.Array,
    separators: np.ndarray,
    is_boundary: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into words, returning a flat array of words and each text's offsets into it.

    A word is a run of bytes that are not set in the ``separators`` lookup table. Words are also split between
    any two adjacent bytes for which ``is_boundary(before, after)`` is true.
    """
    data, offsets = get_byte_buffers(texts)
    in_word = ~lookup_byte_mask(separators, data)
    is_word_start = np.ones(len(data) + 1, bool)
    is_word_start[1:-1] = (
        ~in_word[:-1]
        if is_boundary is None
        else ~in_word[:-1] | is_boundary(data[:-1], data[1:])
    )
    is_word_start[offsets] = True
    is_word_start = is_word_start[:-1] & in_word
    word_bytes = data[in_word]
    words = to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class EncodingCache:
    """Caches the token ids of each distinct piece of text. Cleared when it exceeds :data:`MAX_CACHE_BYTES`."""

    def __init__(self, encode: Callable[[list[str]], pa.ListArray]) -> None:
        self._encode = encode
        self._clear()

    def _clear(self) -> None:
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def sequences(self, pieces: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Encode the pieces and concatenate their token ids into one sequence per pair of consecutive offsets."""
        if len(self._pieces) * CACHE_ENTRY_BYTES + self._ids.nbytes > MAX_CACHE_BYTES:
            self._clear()
        dict_array = pieces.dictionary_encode()
        distinct_pieces = dict_array.dictionary.cast(pa.string())
        # Probing the few incoming pieces with a cache scan is faster than random access into a hash table of the cache.
        matches = pc.index_in(self._pieces, distinct_pieces)
        cache_idx = np.full(len(distinct_pieces), -1)
        cache_idx[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        if len(misses := distinct_pieces.filter(cache_idx < 0)):
            cache_idx[cache_idx < 0] = len(self._ids) + np.arange(len(misses))
            self._pieces = pa.concat_arrays([self._pieces, misses])
            self._ids = pa.concat_arrays(
                [
                    self._ids,
                    self._encode(misses.to_numpy(zero_copy_only=False).tolist()),
                ]
            )
        ids = self._ids.take(cache_idx).take(dict_array.indices)
        return to_list_array(ids.values, ids.offsets.to_numpy()[offsets])
