"""Limits on how far an employer may change each mutable feature, such as one rating step or eight pay scale steps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scorelab.session import collect_bounded


@dataclass(frozen=True)
class ActionLimit:
    """Lets a feature move up to ``max_steps`` through ``allowed_values``: upward, or also downward if ``may_fall``."""

    allowed_values: Sequence[float]
    max_steps: int
    may_fall: bool = False

    def __post_init__(self) -> None:
        allowed = np.array(self.allowed_values or [], float)
        is_ascending = (
            allowed.size and np.isfinite(allowed).all() and (np.diff(allowed) > 0).all()
        )
        if not is_ascending or (self.max_steps or 0) < 1:
            raise ValueError(
                f"a limit needs ascending values and at least one step, got {self}"
            )

    def nearest(self, current: np.ndarray, starts: Sequence[float]) -> np.ndarray:
        """Return the nearest reachable value for each current value and each interval in ``starts``, or NaN if none."""
        allowed = np.array(self.allowed_values, float)
        positions = np.arange(len(self.allowed_values))
        steps_up = positions + 1 - np.searchsorted(allowed, current, "right")[:, None]
        steps_down = np.searchsorted(allowed, current, "left")[:, None] - positions
        steps = np.maximum(steps_up, steps_down) if self.may_fall else steps_up
        distances = np.where(
            (1 <= steps) & (steps <= self.max_steps),
            np.abs(allowed - current[:, None]),
            np.inf,
        )

        interval_ids = np.searchsorted(starts, allowed, "right") - 1
        targets = np.full((len(current), len(starts)), np.nan)
        for interval in np.unique(interval_ids[interval_ids >= 0]):
            masked = np.where(interval_ids == interval, distances, np.inf)
            targets[:, interval] = np.where(
                masked.min(axis=1) < np.inf, allowed[masked.argmin(axis=1)], np.nan
            )
        return targets


def load_action_limits(
    table: DataFrame, features: Sequence[str]
) -> dict[str, ActionLimit]:
    """Load the limits for ``features`` from an ``action_limits`` table. Raises if a feature has conflicting limits."""
    rows = collect_bounded(
        table.filter(col("column_name").isin(*features)).distinct(),
        len(features),
        "action limits",
    )
    limits = {
        row.column_name: ActionLimit(
            row.allowed_values, row.max_steps, bool(row.may_fall)
        )
        for row in rows
    }
    if len(limits) < len(rows):
        raise ValueError("a feature has several different limits")
    return limits
