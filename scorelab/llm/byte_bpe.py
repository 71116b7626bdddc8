"""Byte-level BPE encoding and decoding, with chunked encoding for long texts.

A long text is split into overlapping chunks, which are pre-tokenised in parallel. A chunk may start in the middle of a
pre-token, but the split pattern has no lookbehind: once a chunk shares a boundary with the preceding text, all its
later boundaries are correct. The chunks are stitched at that boundary, and the resulting pre-tokens are encoded.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    length,
    posexplode,
    sha2,
    sort_array,
    struct,
    substring,
)

from scorelab.llm.batches import (
    EncodingCache,
    to_binary_array,
    get_byte_buffers,
    little_endian,
    map_slices,
    sizes_to_offsets,
    sanitize_text,
    get_value_sizes,
    slice_by_size,
)
from scorelab.llm.pre_tokens import PreTokenizer
from scorelab.llm.tables import read_vocabulary_file

PIECES_PER_STEP = 1 << 18

# Builds the output columns from the token ids of a batch of texts.
_ColumnsFunction = Callable[[pa.ListArray], dict[str, pa.Array]]


@dataclass(frozen=True)
class ChunkSettings:
    """A chunk starts every ``stride`` characters and overlaps the next one by ``overlap`` characters."""

    stride: int = 32_768
    overlap: int = 256

    def __post_init__(self) -> None:
        if self.stride < 1 or self.overlap < 0:
            raise ValueError(
                "the stride must be positive, and the overlap must not be negative"
            )


class ByteBpe:
    """A byte-level BPE tokenizer in which a token's id is also its merge rank."""

    def __init__(self, tokens: Iterable[bytes]) -> None:
        self.tokens = pa.array(tokens, pa.binary())
        if np.count_nonzero(get_value_sizes(self.tokens) == 1) != 256:
            raise ValueError(
                "a byte-level vocabulary has one token for each of the 256 bytes"
            )
        self._splitter = PreTokenizer()

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> ByteBpe:
        """Load a vocabulary from a rank file with one Base64 token and its rank per line."""
        lines = (
            line.split()
            for line in read_vocabulary_file(name, directory).splitlines()
            if line
        )
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(tokens_by_rank[rank] for rank in range(len(tokens_by_rank)))

    def encode(
        self, docs: DataFrame, chunking: ChunkSettings = ChunkSettings()
    ) -> DataFrame:
        """Return one row per input row, with its ``doc_id`` and the token ``ids`` of its full ``text``.

        A null or empty text has no tokens, and there are no special tokens. Null and duplicate ``doc_id`` values are
        preserved, and other columns are ignored. The result does not depend on ``chunking``. A text that fits in one
        chunk needs no stitching and is encoded in its input partition, so only long texts are shuffled.
        """
        return self._encode(docs, chunking, "ids array<int>", lambda ids: {"ids": ids})

    def round_trip(
        self, docs: DataFrame, chunking: ChunkSettings = ChunkSettings()
    ) -> DataFrame:
        """Like :meth:`encode`, but return the ids as little-endian 32-bit ``id_bytes``, plus the ``decoded`` bytes.

        Both steps run in one Python worker, which uses half the memory of chaining :meth:`encode` and :meth:`decode`.
        """

        def build_columns(ids: pa.ListArray) -> dict[str, pa.Array]:
            return {"id_bytes": little_endian(ids), "decoded": self._concatenate(ids)}

        return self._encode(
            docs, chunking, "id_bytes binary, decoded binary", build_columns
        )

    def decode(self, ids: Column | str = "ids") -> Column:
        """Decode token ids to their concatenated bytes; empty for null. An out-of-vocabulary id fails the job."""
        return map_slices(self._concatenate, "binary", ids)

    def _encode(
        self,
        docs: DataFrame,
        chunking: ChunkSettings,
        columns_ddl: str,
        build_columns: _ColumnsFunction,
    ) -> DataFrame:
        texts = docs.select("doc_id", sanitize_text("text").alias("text"))
        fits_one_chunk = length("text") <= chunking.stride + chunking.overlap
        schema = (
            f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {columns_ddl}"
        )
        encoded_short_df = texts.filter(fits_one_chunk).mapInArrow(
            partial(self._encode_single_chunks, build_columns), schema
        )
        chunked_df = _build_pretokenised_chunks(
            texts.filter(~fits_one_chunk), chunking, self._splitter
        )
        return encoded_short_df.union(
            chunked_df.mapInArrow(partial(self._encode_stitched, build_columns), schema)
        )

    @cached_property
    def _cache(self) -> EncodingCache:
        ranks = {token: rank for rank, token in enumerate(self.tokens.to_pylist())}
        encode_piece = tiktoken.Encoding(
            "piece", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        return EncodingCache(
            lambda pieces: pa.array(map(encode_piece, pieces), pa.list_(pa.int32()))
        )

    def _encode_pieces(self, texts: Sequence[Sequence[str]]) -> pa.ListArray:
        pieces = pa.array(list(chain.from_iterable(texts)), pa.string())
        return self._cache.sequences(
            pieces, sizes_to_offsets([len(text) for text in texts])
        )

    def _encode_single_chunks(
        self, build_columns: _ColumnsFunction, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(get_value_sizes(batch["text"])):
                pieces = [
                    self._splitter.split(text)
                    for text in batch["text"][row_slice].to_pylist()
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        **build_columns(self._encode_pieces(pieces)),
                    }
                )

    def _encode_stitched(
        self, build_columns: _ColumnsFunction, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, (chunks, n_copies) in enumerate(
                zip(batch["chunks"], batch["copies"].to_pylist(), strict=True)
            ):
                text = "".join(chunk["own_text"].as_py() for chunk in chunks)
                boundaries = (
                    chunk["start"].as_py()
                    + sizes_to_offsets(chunk["lengths"].values.to_numpy())
                    for chunk in chunks
                )
                piece_batches = batched(
                    self._splitter.stitch(text, boundaries), PIECES_PER_STEP
                )
                ids = np.concatenate(
                    [
                        self._encode_pieces([pieces]).flatten()
                        for pieces in piece_batches
                    ]
                )
                encoded = pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_idx : row_idx + 1],
                        **build_columns(pa.array([ids])),
                    }
                )
                yield from (encoded for _ in range(n_copies))

    def _concatenate(self, sequences: pa.ListArray) -> pa.BinaryArray:
        data, token_offsets = get_byte_buffers(self.tokens.take(sequences.flatten()))
        return to_binary_array(
            data, token_offsets[sizes_to_offsets(get_value_sizes(sequences))]
        )


def _build_pretokenised_chunks(
    texts: DataFrame, chunking: ChunkSettings, splitter: PreTokenizer
) -> DataFrame:
    """Return each distinct row's ``doc_id``, number of ``copies``, and ordered ``chunks`` with their pre-token lengths.

    The aggregation that counts each chunk's copies also distributes the chunks across tasks and prevents skew from
    heavily duplicated rows. As a result, a group never contains more than one text.
    """
    chunks_df = texts.select(
        "doc_id",
        sha2("text", 256).alias("digest"),
        posexplode(
            map_slices(partial(_split_into_chunks, chunking), "array<string>", "text")
        ).alias("number", "chunk"),
    )
    chunk_struct = struct(
        (col("number") * chunking.stride).alias("start"),
        substring("chunk", 1, chunking.stride).alias("own_text"),
        map_slices(partial(_pretokenise, splitter), "array<int>", "chunk").alias(
            "lengths"
        ),
    )
    return (
        chunks_df.groupBy("doc_id", "digest", "number", "chunk")
        .agg(count("*").alias("copies"))
        .select("doc_id", "digest", "copies", chunk_struct.alias("chunk"))
        .groupBy("doc_id", "digest", "copies")
        .agg(sort_array(collect_list("chunk")).alias("chunks"))
    )


def _split_into_chunks(chunking: ChunkSettings, texts: pa.Array) -> pa.Array:
    chunk_size = chunking.stride + chunking.overlap
    chunks = (
        [
            text[start : start + chunk_size]
            for start in range(0, len(text), chunking.stride)
        ]
        for text in texts.to_pylist()
    )
    return pa.array(chunks, pa.list_(pa.string()))


def _pretokenise(splitter: PreTokenizer, chunks: pa.Array) -> pa.Array:
    return pa.array(
        map(splitter.certain_lengths, chunks.to_pylist()), pa.list_(pa.int32())
    )
