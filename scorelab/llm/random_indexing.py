"""Random-indexing word vectors (Kanerva, Kristoferson and Holst, 2000) and per-document pooling.

Each word has a sparse random index vector with entries of +1 and -1. Its context vector is the sum of its neighbours'
index vectors across the corpus. The sums are integers, so they are independent of row order and partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorelab.defaults import SEED
from scorelab.llm.batches import (
    IS_BLANK,
    IS_PUNCTUATION,
    sanitize_text,
    split_words,
    iter_text_slices,
)
from scorelab.llm.hashing import MULTIPLIER, mix64, xxh64

WORDS_PER_STEP = 1 << 12


@dataclass(frozen=True)
class RandomIndex:
    """Random indexing with words hashed into ``n_slots`` slots, which bounds the model size for any vocabulary.

    Case is preserved and each ASCII punctuation mark counts as a word, since both are strong quality signals. An index
    vector has ``n_entries`` sparse entries in ``n_dimensions`` dimensions. The context is ``window`` words on each side.
    """

    n_slots: int = 1 << 15
    n_dimensions: int = 64
    n_entries: int = 4
    window: int = 1
    seed: int = SEED

    def learn(self, docs: DataFrame) -> WordVectors:
        """Learn word vectors from the ``text`` column by combining each word's context vector and index vector."""
        schema = ", ".join(f"{name} bigint" for name in self._sum_columns)
        sums = (
            docs.select(sanitize_text("text"))
            .mapInArrow(self._sum_contexts, schema)
            .groupBy("slot")
            .sum()
            .toArrow()
        )
        context_vectors, index_vectors = np.zeros(
            (2, self.n_slots, self.n_dimensions), np.float32
        )
        context_vectors[sums["slot"].to_numpy()] = np.column_stack(
            sums.columns[-self.n_dimensions :]
        )
        dimensions, signs = self._entries
        np.add.at(index_vectors, (np.arange(self.n_slots), dimensions), signs)
        return WordVectors(
            self,
            _normalise_rows(
                _normalise_rows(context_vectors) + _normalise_rows(index_vectors)
            ),
        )

    def slots(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash slot of every word and the offsets that delimit each text's words."""
        words, offsets = split_words(
            texts,
            IS_BLANK,
            lambda left, right: IS_PUNCTUATION[left] | IS_PUNCTUATION[right],
        )
        encoded = words.dictionary_encode()
        slots = (
            xxh64(encoded.dictionary.to_pylist(), self.seed) % self.n_slots
        ).astype(np.intp)
        return slots[encoded.indices.to_numpy()], offsets

    @property
    def _sum_columns(self) -> list[str]:
        return ["slot", *(f"d{dimension}" for dimension in range(self.n_dimensions))]

    @cached_property
    def _entries(self) -> tuple[np.ndarray, np.ndarray]:
        """The dimensions and signs of the sparse index vector entries, with one column per slot."""
        entry_ids = np.arange(self.n_entries * self.n_slots, dtype=np.uint64).reshape(
            self.n_entries, -1
        )
        hashes = (mix64(entry_ids * MULTIPLIER + np.uint64(self.seed)) >> 1).astype(
            np.int64
        )
        return (hashes >> 1) % self.n_dimensions, 2 * (hashes & 1) - 1

    def _sum_contexts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((self.n_slots, self.n_dimensions), np.int64)
        for texts in iter_text_slices(batches):
            slots, offsets = self.slots(texts)
            text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
            for distance in range(1, self.window + 1):
                same_text = text_ids[distance:] == text_ids[:-distance]
                left = slots[:-distance][same_text]
                right = slots[distance:][same_text]
                row_offsets = np.append(left, right) * self.n_dimensions
                neighbours = np.append(right, left)
                for dimensions, signs in zip(*self._entries, strict=True):
                    np.add.at(
                        sums.reshape(-1),
                        row_offsets + dimensions[neighbours],
                        signs[neighbours],
                    )
        nonzero_slots = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_slots, *np.ascontiguousarray(sums[nonzero_slots].T)],
            names=self._sum_columns,
        )


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one unit vector per slot of ``index``."""

    index: RandomIndex
    vectors: np.ndarray

    @property
    def n_features(self) -> int:
        return 2 * self.index.n_dimensions + 3

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's word vectors into one feature row. Texts without words get all zeros.

        The features are the mean and standard deviation of the vectors, the norm of the mean, the mean cosine
        similarity of adjacent words (a repetition signal), and 1 / sqrt(word count) (the expected noise in the mean).
        """
        slots, offsets = self.index.slots(texts)
        features = np.zeros((len(texts), self.n_features), np.float32)
        for row, (start, stop) in enumerate(pairwise(offsets)):
            if stop > start:
                features[row] = self._pool_words(slots[start:stop])
        return features

    def _pool_words(self, slots: np.ndarray) -> np.ndarray:
        vector_sum, square_sum, cosine_sum = 0.0, 0.0, 0.0
        for start in range(0, len(slots), WORDS_PER_STEP):
            with_overlap = self.vectors.take(
                slots[start : start + WORDS_PER_STEP + 1], axis=0
            )
            vectors = with_overlap[:WORDS_PER_STEP]
            vector_sum += vectors.sum(axis=0).astype(float)
            square_sum += np.einsum("ij,ij->j", vectors, vectors).astype(float)
            cosine_sum += float(
                np.einsum("ij,ij->", with_overlap[:-1], with_overlap[1:])
            )
        mean = vector_sum / len(slots)
        std = np.sqrt(np.maximum(square_sum / len(slots) - mean**2, 0))
        return np.concatenate(
            [
                mean,
                std,
                [np.linalg.norm(mean), cosine_sum / len(slots), len(slots) ** -0.5],
            ]
        )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
