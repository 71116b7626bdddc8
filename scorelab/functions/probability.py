"""Convert raw model output to probabilities, bins, flags and intervention tiers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    greatest,
    least,
    lit,
    log,
    try_element_at,
    when,
)

from scorelab.functions.numeric import ColumnOrNumber, column, equal_width_bin

TIERS = ("immediate", "quarterly", "passive", "none")


def require_unit_interval(name: str, value: float) -> None:
    """Raise :class:`ValueError` unless the value is within [0, 1]."""
    if not 0.0 <= value <= 1.0:
        raise ValueError(f"{name} must lie within [0, 1], got {value}")


def is_probability(value: ColumnOrNumber) -> Column:
    """Return whether the value is within [0, 1]. False for NaN, which Spark orders above all numbers."""
    return column(value).between(0.0, 1.0)


def has_probability_shape(model_output: ColumnOrNumber) -> Column:
    """Return whether the model output has the shape ``[exit]`` or ``[stay, exit]``; never null."""
    return coalesce(array_size(column(model_output)).between(1, 2), lit(False))


def exit_probability(model_output: ColumnOrNumber) -> Column:
    """Extract the exit probability from model output of either shape; null if the output is malformed."""
    last_element = try_element_at(column(model_output), lit(-1))
    return when(
        has_probability_shape(model_output) & is_probability(last_element), last_element
    )


def is_flagged(probability: ColumnOrNumber, threshold: float) -> Column:
    """Return whether the probability is at or above the decision threshold."""
    require_unit_interval("threshold", threshold)
    return column(probability) >= threshold


def probability_bin(probability: ColumnOrNumber, n_bins: int = 10) -> Column:
    """Return the index of the probability's equal-width bin; edges are the doubles ``i * (1 / n_bins)``."""
    if n_bins < 2:
        raise ValueError(f"n_bins must be at least 2, got {n_bins}")
    return equal_width_bin(probability, 0.0, 1.0, n_bins)


def clipped_log_odds(
    probability: ColumnOrNumber, low: float = 0.000001, high: float = 0.999999
) -> Column:
    """Return the log-odds, clipping the probability to ``[low, high]`` so that the result is finite at 0 and 1."""
    clipped = least(greatest(column(probability), lit(low)), lit(high))
    return log(clipped / (1.0 - clipped))


@dataclass(frozen=True)
class TierThresholds:
    """The minimum probability for each intervention tier."""

    immediate: float = 0.5
    quarterly: float = 0.3
    passive: float = 0.2

    def __post_init__(self) -> None:
        if not 0.0 <= self.passive <= self.quarterly <= self.immediate <= 1.0:
            raise ValueError(
                f"tier cuts must ascend from passive to immediate within [0, 1], got {self}"
            )

    def tier(self, probability: ColumnOrNumber) -> Column:
        """Return the name of the most urgent tier whose threshold the probability meets."""
        probability = column(probability)
        return (
            when(probability >= self.immediate, "immediate")
            .when(probability >= self.quarterly, "quarterly")
            .when(probability >= self.passive, "passive")
            .otherwise("none")
        )
