"""Order MinHash, a locality-sensitive hash for edit distance (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Standard MinHash treats a text as a set. Order MinHash tags each k-mer with its occurrence number so that repeats
count, and each hash function selects several k-mers whose relative order becomes part of the signature. Reordering
passages therefore lowers the similarity of two texts, just as it increases their edit distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, sequence, substring

from scorelab.defaults import SEED
from scorelab.llm.batches import to_code_points, map_texts
from scorelab.llm.hashing import MULTIPLIER, mix64

ENTRY_BYTES = 4

# Hash functions are applied in blocks of about this many values so that each block fits in the CPU cache.
BLOCK_VALUES = 1 << 17

# Sentinel that pads both ends of every text; it is outside the Unicode range.
_PADDING = 0x110000
_LOW_HALF = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class OrderMinHash:
    """Computes fingerprints of ``n_entries`` hashes, each covering ``tuple_size`` k-mers of ``k`` characters."""

    k: int = 8
    tuple_size: int = 2
    n_entries: int = 64
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.n_entries < 1 or not 1 <= self.tuple_size < self.k:
            raise ValueError(
                "n_entries must be positive, and tuple_size positive and below k"
            )

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Compute the binary fingerprint of the full text, which depends only on the text and these settings.

        Null is treated as an empty string. Texts are padded at both ends so that even the shortest has enough k-mers.
        """
        return map_texts(self._fingerprints, "binary", text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the similarity of two fingerprints as the fraction of matching entries, or null if either is null."""
        n_matches = aggregate(
            sequence(lit(1), lit(self.n_entries * ENTRY_BYTES), lit(ENTRY_BYTES)),
            lit(0),
            lambda acc, pos: acc
            + (
                substring(left, pos, ENTRY_BYTES) == substring(right, pos, ENTRY_BYTES)
            ).cast("int"),
        )
        return n_matches / self.n_entries

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._signature, texts.to_pylist()), pa.binary())

    def _signature(self, text: str) -> bytes:
        kmers = self._kmer_hashes(text)
        entries = np.zeros(self.n_entries, np.uint64)
        for positions in np.sort(
            self._minimal_places(_hash_kmer_occurrences(kmers)), axis=0
        ):
            entries = mix64(entries + kmers[positions])
        return entries.astype(f">u{ENTRY_BYTES}").tobytes()

    def _kmer_hashes(self, text: str) -> np.ndarray:
        padding = np.full(self.k - 1, _PADDING, np.uint64)
        code_points = np.concatenate([padding, to_code_points(text), padding])
        hashes = np.zeros(len(code_points) - self.k + 1, np.uint64)
        for offset in range(self.k):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= MULTIPLIER
        return hashes

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """One multiplier per entry. Each is odd, so multiplying by it permutes the 32-bit integers."""
        seeds = mix64(np.array([self.seed], np.uint64)) + np.arange(
            1, self.n_entries + 1, dtype=np.uint64
        )
        return mix64(seeds).astype(np.uint32) | 1

    def _minimal_places(self, values: np.ndarray) -> np.ndarray:
        """Return the positions of the ``tuple_size`` smallest permuted values, with one column per permutation."""
        positions = np.empty((self.tuple_size, self.n_entries), np.intp)
        block_size = max(1, BLOCK_VALUES // len(values))
        for start in range(0, self.n_entries, block_size):
            permuted = self._multipliers[start : start + block_size, None] * values
            for min_positions in positions[:, start : start + block_size]:
                min_positions[:] = permuted.argmin(axis=1)
                permuted[np.arange(len(min_positions)), min_positions] = _LOW_HALF
        return positions


def _hash_kmer_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of the (k-mer, occurrence number) pair at each position in the text."""
    index = np.arange(len(kmers), dtype=np.uint64)
    sorted_keys = np.sort(kmers & ~_LOW_HALF | index)
    sorted_kmers = sorted_keys & ~_LOW_HALF
    is_run_start = np.concatenate([[True], sorted_kmers[1:] != sorted_kmers[:-1]])
    occurrence = index - np.maximum.accumulate(index * is_run_start)
    hashes = np.empty(len(kmers), np.uint32)
    hashes[(sorted_keys & _LOW_HALF).view(np.int64)] = mix64(
        sorted_kmers | occurrence
    ).astype(np.uint32)
    return hashes
