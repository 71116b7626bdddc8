"""Array hash functions that are deterministic across platforms."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import repeat

import numpy as np
import xxhash

# SplitMix64 constants: the golden-ratio increment, and the shifts and multipliers of the finalizer.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_LAST_SHIFT = 31


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    for shift, multiplier in _ROUNDS:
        values = (values ^ (values >> shift)) * np.uint64(multiplier)
    return values ^ (values >> _LAST_SHIFT)


def xxh64(items: Iterable[bytes], seed: int) -> np.ndarray:
    """Return the unsigned XXH64 hash of each item."""
    return np.fromiter(map(xxhash.xxh64_intdigest, items, repeat(seed)), np.uint64)
