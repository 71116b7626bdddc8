"""Boosting under an equalized-odds constraint.

The constraint keeps each group's true and false positive rates close to the overall rates. As in the reductions
approach of Agarwal et al. (2018), its Lagrange multipliers become sample weights, updated by exponentiated gradient.
They are updated after each tree rather than after each full model, so the constrained fit needs no more passes
over the data than an unconstrained one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, count_if, lit, when

from scorelab.defaults import FLAG_THRESHOLD, LABEL_COL
from scorelab.functions.probability import is_flagged
from scorelab.functions.text import texts
from scorelab.models.classifier import Classifier
from scorelab.operators.fairness import MIN_EVALUATED_GROUP_SIZE
from scorelab.session import collect_bounded

MAX_GROUPS = 20_000
MAX_LOG_WEIGHT = 1.5
RATE_TOLERANCE = 0.01

# As in an augmented Lagrangian, a violation both updates its multiplier and adds a penalty, which damps oscillation.
MULTIPLIER_STEP = 0.2
VIOLATION_PENALTY = 5.0


class EqualizedOdds:
    """A boosting constraint with two strata per group: negatives (stayed), then positives (left).

    Groups too small to evaluate are pooled into the first two strata and are not reweighted. A rate may deviate
    from the overall rate by ``tolerance`` before its stratum is reweighted. Raises :class:`SizeLimitError` if there
    are more than ``max_groups`` groups.
    """

    def __init__(
        self,
        train: DataFrame,
        group_col: str,
        threshold: float = FLAG_THRESHOLD,
        tolerance: float = RATE_TOLERANCE,
        max_groups: int = MAX_GROUPS,
    ) -> None:
        counts_df = train.groupBy(group_col).agg(
            count_if(~col(LABEL_COL)).alias("stayed"), count_if(LABEL_COL).alias("left")
        )
        group_key = when(
            col("stayed") + col("left") >= MIN_EVALUATED_GROUP_SIZE, col(group_col)
        )
        counts_df = counts_df.groupBy(group_key).agg(F.sum("stayed"), F.sum("left"))
        counts_by_group = {
            row[0]: row[1:]
            for row in collect_bounded(counts_df, max_groups, "protected groups")
        }
        self.group = group_col
        self.threshold = threshold
        self.tolerance = tolerance
        self.names = sorted(name for name in counts_by_group if name is not None)
        self._sizes = np.array(
            [counts_by_group.get(name, (0, 0)) for name in (None, *self.names)],
            dtype=float,
        )
        self._multipliers = self._log_weights = np.zeros_like(self._sizes)

    @property
    def weights(self) -> np.ndarray:
        return np.exp(self._log_weights).ravel().astype(np.float32)

    def stratum(self) -> Column:
        """Return each row's index into :attr:`weights`."""
        group_idx = array_position(texts(self.names), col(self.group))
        return (2 * coalesce(group_idx, lit(0)) + col(LABEL_COL).cast("int")).cast(
            "int"
        )

    def update(self, n_flagged: np.ndarray) -> None:
        """Upweight negatives in groups with a high false positive rate and positives in groups with low recall."""
        gap = self._gaps(n_flagged)
        violation = (
            np.sign(gap) * np.maximum(np.abs(gap) - self.tolerance, 0.0) * [1.0, -1.0]
        )
        violation[0] = 0.0
        self._multipliers = np.clip(
            self._multipliers + MULTIPLIER_STEP * violation,
            -MAX_LOG_WEIGHT,
            MAX_LOG_WEIGHT,
        )
        self._log_weights = np.clip(
            self._multipliers + VIOLATION_PENALTY * violation,
            -MAX_LOG_WEIGHT,
            MAX_LOG_WEIGHT,
        )

    def largest_violation(self, model: Classifier, train: DataFrame) -> float:
        """Return the largest gap between an evaluated group's true or false positive rate and the overall rate."""
        n_flagged = np.zeros(self._sizes.size)
        flagged_df = train.filter(is_flagged(model.probability(), self.threshold))
        for stratum, n in flagged_df.groupBy(self.stratum()).count().collect():
            n_flagged[stratum] = n
        return float(np.abs(self._gaps(n_flagged)[1:]).max(initial=0.0))

    def _gaps(self, n_flagged: np.ndarray) -> np.ndarray:
        n_flagged = n_flagged.reshape(-1, 2)
        sizes = np.maximum(self._sizes, 1.0)
        overall_rates = n_flagged.sum(axis=0) / self._sizes.sum(axis=0)
        return (n_flagged / sizes - overall_rates) * (self._sizes > 0)
