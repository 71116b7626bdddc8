"""Tests for Order MinHash fingerprints."""

from collections import Counter

import numpy as np
import pytest

from scorelab.llm import order_minhash
from scorelab.llm.hashing import mix64
from scorelab.llm.order_minhash import OrderMinHash
from scorelab.session import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, evaluate_column, random_text


def likeness(spark, sketch, pairs):
    pairs_df = create_small_df(spark, pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        sketch.fingerprint("a").alias("a"), sketch.fingerprint("b").alias("b")
    )
    return [
        row[0] for row in fingerprints_df.select(sketch.likeness("a", "b")).collect()
    ]


def reference_signature(sketch, text):
    """Compute the signature naively: number each k-mer's occurrences, then fully sort under each permutation."""
    kmers = sketch._kmer_hashes(text)
    counts = Counter()
    numbered_kmers = []
    for kmer in (kmers >> 32 << 32).tolist():
        numbered_kmers.append(kmer | counts[kmer])
        counts[kmer] += 1
    hashes = mix64(np.array(numbered_kmers, np.uint64)).tolist()
    signature = b""
    for multiplier in sketch._multipliers.tolist():
        min_positions = sorted(
            range(len(hashes)), key=lambda i: hashes[i] * multiplier % 2**32
        )[: sketch.tuple_size]
        entry = np.zeros(1, np.uint64)
        for pos in sorted(min_positions):
            entry = mix64(entry + kmers[pos])
        signature += (int(entry[0]) % 2**32).to_bytes(4)
    return signature


def test_fingerprints_match_reference_implementation(spark, monkeypatch):
    monkeypatch.setattr(order_minhash, "BLOCK_VALUES", 1_000)
    sketch = OrderMinHash(k=4, tuple_size=3, n_entries=10)
    texts = [*EDGE_CASE_TEXTS, random_text(1, 60, "ab")]
    assert evaluate_column(spark, texts, sketch.fingerprint()) == [
        reference_signature(sketch, text or "") for text in texts
    ]
    assert evaluate_column(spark, [], sketch.fingerprint()) == []


def test_similarity_decreases_with_edit_size(spark):
    text = random_text(1, 800)
    other = random_text(2, 800)
    edited = [
        text[: len(text) - n_chars] + other[:n_chars]
        for n_chars in (0, 100, 800, 2_000)
    ]
    pairs = [(text, variant) for variant in (*edited, other)]
    scores = likeness(spark, OrderMinHash(n_entries=512), [*pairs, (None, "")])
    assert (
        scores[0] == 1 > scores[1] > scores[2] > scores[3] > scores[4] == 0
        and scores[5] == 1
    )


def test_similarity_reflects_order_repetition_and_long_text_suffix(spark):
    first = random_text(1, 400)
    second = random_text(2, 400)
    long_text = random_text(3, 40_000)
    pairs = [
        (first + second, second + first),
        (first, first * 4),
        (long_text, long_text + random_text(4, 40_000)),
    ]
    swapped, repeated, extended = likeness(spark, OrderMinHash(n_entries=512), pairs)
    assert (swapped, repeated, extended) == pytest.approx(
        (1 / 2, 1 / 16, 1 / 4), abs=0.07
    )


def test_rejects_tuple_size_too_large_for_shortest_text():
    with pytest.raises(ValueError):
        OrderMinHash(k=2, tuple_size=2)
