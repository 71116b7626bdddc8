"""Tests for random indexing, the MLP and the quality classifier."""

import numpy as np
import pyarrow as pa
import pytest

from scorelab.llm import random_indexing
from scorelab.llm.jobs import score_quality
from scorelab.llm.network import MlpClassifier, fit_temperature
from scorelab.llm.quality import QualityClassifier
from scorelab.llm.random_indexing import RandomIndex
from scorelab.session import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, evaluate_column, documents, random_text
from tests.support import read_rows, to_records, reference_roc_auc, sigmoid

LABELS_SCHEMA = "doc_id bigint, label int"
SMALL_INDEX = RandomIndex(n_slots=512, n_dimensions=16, window=2)


def test_score_quality_predicts_held_out_labels(spark, medium_data):
    labels_by_id = {
        row["doc_id"]: row["quality"] for row in read_rows(medium_data, "labels")
    }
    rows = to_records(score_quality(spark, medium_data))
    assert len(rows) == len(read_rows(medium_data, "documents"))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    holdout_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in labels_by_id
    ]
    labels, scores = np.array(
        [(labels_by_id[row["doc_id"]], row["score"]) for row in holdout_rows]
    ).T
    assert (
        reference_roc_auc(labels, scores) > 0.95
        and np.mean((scores >= 0.5) == labels) > 0.94
    )


def test_word_vectors_sum_index_vectors_in_context_window(spark, monkeypatch):
    texts = ["a b, c a", "", "c  d!", random_text(1, 50, "ab")]
    index_vectors, context_vectors = np.zeros(
        (2, SMALL_INDEX.n_slots, SMALL_INDEX.n_dimensions)
    )
    for dimensions, signs in zip(*SMALL_INDEX._entries, strict=True):
        index_vectors[np.arange(len(index_vectors)), dimensions] += signs
    for text in texts:
        slots, _ = SMALL_INDEX.slots(pa.array([text]))
        for pos, slot in enumerate(slots):
            context_vectors[slot] += (
                index_vectors[slots[max(pos - 2, 0) : pos + 3]].sum(axis=0)
                - index_vectors[slot]
            )
    normalise = random_indexing._normalise_rows
    embeddings = SMALL_INDEX.learn(documents(spark, texts).repartition(2))
    assert embeddings.vectors == pytest.approx(
        normalise(normalise(context_vectors) + normalise(index_vectors)), abs=1e-6
    )

    unchunked = embeddings.pool(pa.array(texts))
    assert unchunked[-1, : SMALL_INDEX.n_dimensions] == pytest.approx(
        embeddings.vectors[slots].mean(axis=0), abs=1e-6
    )
    monkeypatch.setattr(random_indexing, "WORDS_PER_STEP", 3)
    assert embeddings.pool(pa.array(texts)) == pytest.approx(unchunked, abs=1e-3)


def test_mlp_learns_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(6_000, 2))
    true_probs = sigmoid(3 * features.prod(axis=1))
    network = MlpClassifier.fit(
        features[:4_000], (rng.random(6_000) < true_probs)[:4_000].astype(int)
    )
    assert (
        np.abs(network.probabilities(features[4_000:]) - true_probs[4_000:]).mean()
        < 0.05
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(20_000) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.07)


def test_ignores_invalid_and_duplicate_labels_and_scores_every_text(spark):
    texts = [random_text(n, 40) + " $$$" * 30 * (n % 2) for n in range(24)]
    docs = documents(spark, texts)
    labels = [(n, 1 - n % 2) for n in range(24)]
    dirty_labels = [*labels, labels[0], (None, 0), (1, None), (2, 7), (500, 0)]
    clean_model = QualityClassifier.fit(
        docs, create_small_df(spark, labels, LABELS_SCHEMA), index=SMALL_INDEX
    )
    dirty_model = QualityClassifier.fit(
        docs, create_small_df(spark, dirty_labels, LABELS_SCHEMA), index=SMALL_INDEX
    )
    assert np.array_equal(
        clean_model.network.hidden_weights, dirty_model.network.hidden_weights
    )
    scores = evaluate_column(
        spark,
        [*EDGE_CASE_TEXTS, random_text(77, 40), random_text(78, 40) + " $$$" * 200_000],
        dirty_model.score(),
    )
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[:3] == [0, 0, 0]
        and scores[-2] > 0.5 > scores[-1]
    )


@pytest.mark.parametrize("n_docs, expected", [(0, 1 / 2), (3, 4 / 5)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, n_docs, expected):
    labels = create_small_df(spark, [(n, 1) for n in range(n_docs)], LABELS_SCHEMA)
    classifier = QualityClassifier.fit(
        documents(spark, list("abc"[:n_docs])), labels, index=SMALL_INDEX
    )
    assert evaluate_column(spark, ["any text"], classifier.score()) == pytest.approx(
        [expected]
    )
