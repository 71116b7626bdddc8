"""Persistence for models and for the champion, a model bundled with its threshold and provenance.

Everything is stored as JSON, so loading a model never executes code from the file.
"""

from __future__ import annotations

import datetime
import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from scorelab.defaults import SEED
from scorelab.functions.probability import is_flagged, require_unit_interval
from scorelab.models.additive import AdditiveModel
from scorelab.models.calibrated import CalibratedTrees
from scorelab.models.classifier import Classifier, score
from scorelab.models.logistic import LogisticModel
from scorelab.models.trees import TreeEnsemble
from scorelab.sources.files import StoragePath

MODEL_KINDS = {
    "logistic": LogisticModel,
    "trees": TreeEnsemble,
    "additive": AdditiveModel,
    "calibrated": CalibratedTrees,
}


def _serialize_model(model: Classifier) -> dict[str, Any]:
    kind = next(
        name
        for name, model_type in MODEL_KINDS.items()
        if isinstance(model, model_type)
    )
    return {"kind": kind, "content": model.to_document()}


def _deserialize_model(document: Mapping[str, Any]) -> Classifier:
    return MODEL_KINDS[document["kind"]].from_document(document["content"])


def _load(
    location: StoragePath, allowed_kinds: Mapping[str, type], artifact_name: str
) -> dict[str, Any]:
    if not location.exists():
        raise FileNotFoundError(f"no {artifact_name} has been saved at {location}")
    try:
        document = location.load_document()
    except (json.JSONDecodeError, UnicodeDecodeError):
        document = None
    if not isinstance(document, dict) or document.get("kind") not in allowed_kinds:
        raise TypeError(f"{location} holds something other than a {artifact_name}")
    return document


def save_model(model: Classifier, location: StoragePath) -> None:
    """Save a model with its preprocessing, overwriting any existing model at ``location``."""
    location.save_document(_serialize_model(model))


def load_model(location: StoragePath) -> Classifier:
    """Load a model saved by :func:`save_model`."""
    return _deserialize_model(_load(location, MODEL_KINDS, "model"))


def _utc_now_iso() -> str:
    return datetime.datetime.now(datetime.UTC).isoformat()


@dataclass(frozen=True)
class Champion:
    """The model selected for deployment, with the metadata needed for scoring and auditing."""

    model: Classifier
    model_name: str
    cohort: str
    threshold: float
    seed: int = SEED
    selection: Mapping[str, Any] = field(default_factory=dict)
    val_metrics: Mapping[str, float] = field(default_factory=dict)
    test_metrics: Mapping[str, float] = field(default_factory=dict)
    run_id: str | None = None
    settings: Mapping[str, Any] = field(default_factory=dict)
    origin: Mapping[str, str] = field(default_factory=dict)
    feature_set_version: str | None = None
    created_at: str = field(default_factory=_utc_now_iso)

    def __post_init__(self) -> None:
        require_unit_interval("threshold", self.threshold)

    def decide(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the exit probability as ``output_col`` and the threshold decision as ``flagged``."""
        return score(self.model, df, output_col).withColumn(
            "flagged", is_flagged(output_col, self.threshold)
        )

    def save(self, location: StoragePath) -> None:
        """Save the champion, overwriting any existing one and creating missing directories."""
        content = {**vars(self), "model": _serialize_model(self.model)}
        location.save_document(
            {"kind": "champion", "features": self.model.features, "content": content}
        )

    @classmethod
    def load(cls, location: StoragePath) -> Champion:
        """Load a saved champion. Raises ``FileNotFoundError`` for a missing path, ``TypeError`` for other content."""
        content = _load(location, {"champion": cls}, "champion")["content"]
        return cls(**{**content, "model": _deserialize_model(content["model"])})
