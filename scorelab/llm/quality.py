"""A quality classifier that pools random-indexing word vectors per document and scores them with a small MLP."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from scorelab.llm.batches import to_list_array, map_texts
from scorelab.llm.network import MlpClassifier, TrainingSettings
from scorelab.llm.random_indexing import RandomIndex, WordVectors

SAMPLE_ROWS = 20_000


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality using only features of the text."""

    vectors: WordVectors
    network: MlpClassifier

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        index: RandomIndex = RandomIndex(),
        training: TrainingSettings = TrainingSettings(),
    ) -> QualityClassifier:
        """Learn word vectors from all ``docs`` and train the MLP on a hash sample of at most ``sample_rows`` labels.

        ``labels`` has columns ``doc_id`` and ``label``. Labels other than 0 and 1, or with no matching document, are
        ignored. Training examples are deduplicated on (label, text). If there are no valid labels, every text that
        contains words scores 0.5.
        """
        vectors = index.learn(docs)
        examples = docs.select("doc_id", "text").join(
            broadcast(_sample_labels(labels, sample_rows)), "doc_id"
        )
        distinct_examples = examples.select("label", "text").distinct()
        features = map_texts(
            partial(_extract_features, vectors), "array<float>", "text"
        )
        features_df = distinct_examples.select(
            xxhash64("text").alias("draw"), "label", features.alias("features")
        )
        sample = features_df.orderBy("draw", "label").limit(sample_rows).toArrow()
        inputs = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, vectors.n_features)
        )
        return cls(
            vectors, MlpClassifier.fit(inputs, sample["label"].to_numpy(), training)
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the calibrated probability of label 1 for the full text, or 0 if it is null or has no words."""
        return map_texts(self._score_all, "double", text)

    def _score_all(self, texts: pa.Array) -> pa.Array:
        features = self.vectors.pool(texts)
        return pa.array(
            np.where(features.any(axis=1), self.network.probabilities(features), 0.0)
        )


def _sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` valid labels, pre-filtering by hash so that few rows need to be sorted."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").select(
        "doc_id", col("label").cast("int")
    )
    hash_bucket = pmod(xxhash64("doc_id"), lit(max(valid_labels.count(), 1)))
    return (
        valid_labels.filter(hash_bucket < limit)
        .distinct()
        .orderBy(hash_bucket, "doc_id", "label")
        .limit(limit)
    )


def _extract_features(vectors: WordVectors, texts: pa.Array) -> pa.Array:
    return to_list_array(
        vectors.pool(texts).ravel(), np.arange(len(texts) + 1) * vectors.n_features
    )
