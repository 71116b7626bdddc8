"""Common interface and scoring helpers for fitted attrition models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from scorelab.errors import NotFittedError
from scorelab.functions.numeric import sigmoid
from scorelab.models.preparation import ArrowColumns
from scorelab.sources.catalog import require_columns


class Classifier(ABC):
    """A fitted model that applies its own preprocessing to score raw mart features."""

    @property
    @abstractmethod
    def features(self) -> list[str]:
        """Return the names of the model's input columns."""

    @abstractmethod
    def log_odds(self, **overrides: Column) -> Column:
        """Return the log-odds of attrition. Keyword arguments override feature values for what-if analysis."""

    @abstractmethod
    def to_document(self) -> dict[str, Any]:
        """Serialize the model to a JSON-compatible dict."""

    @classmethod
    @abstractmethod
    def from_document(cls, document: Mapping[str, Any]) -> Classifier:
        """Deserialize a model from the output of :meth:`to_document`."""

    def probability(self, **overrides: Column) -> Column:
        """Return the predicted probability of attrition."""
        return sigmoid(self.log_odds(**overrides))


def require_fitted(model: object, df: DataFrame) -> None:
    """Raise an error unless ``model`` is a fitted model and ``df`` contains its feature columns."""
    if not isinstance(model, Classifier):
        raise NotFittedError(f"{model!r} is not a fitted model; fit it before scoring")
    require_columns(df, model.features)


def score(
    model: Classifier, df: DataFrame, output_col: str = "probability"
) -> DataFrame:
    """Add the predicted attrition probability as column ``output_col``."""
    require_fitted(model, df)
    return df.withColumn(output_col, model.probability())


def vectorized_column(
    batch_fn: Callable[[ArrowColumns, int], np.ndarray],
    features: Sequence[str],
    overrides: Mapping[str, Column],
) -> Column:
    """Build a double column with an Arrow UDF that calls ``batch_fn`` on each batch's features and row count."""

    def evaluate_batch(placeholder: pa.Array, *arrays: pa.Array) -> pa.Array:
        return pa.array(
            batch_fn(dict(zip(features, arrays, strict=True)), len(placeholder))
        )

    # The literal column provides the batch size even when the model uses no features.
    return arrow_udf(evaluate_batch, "double")(
        lit(True), *(overrides.get(name, col(name)) for name in features)
    )
