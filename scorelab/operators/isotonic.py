"""Isotonic calibration using a distributed pool adjacent violators algorithm (PAVA).

Fits the non-decreasing step function that best matches the labels. Scores pooled within a contiguous range stay
pooled in the global solution, so each range is pooled in its own task. Only the resulting blocks, O(m^(2/3)) for
m rows, are then merged with those of adjacent ranges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    floor,
    lead,
    row_number,
    struct,
    when,
)

from scorelab.defaults import MODEL_COHORT_COLS
from scorelab.functions.probability import is_probability
from scorelab.operators.ordering import KeyRanges
from scorelab.operators.ranking import count_by_score
from scorelab.operators.relational import null_safe_join
from scorelab.session import materialize_with_count

MERGE_FAN_IN = 32
LOOKUP_SLOTS = 1024


def _pool_falling_runs(n_rows: np.ndarray, n_positives: np.ndarray) -> list[list[int]]:
    """Pool runs of decreasing rates in vectorized passes; return each block's start index, row count and positives.

    Passes repeat while each removes at least a quarter of the blocks. Rounding can make two rates compare equal
    but never reverses their order, so equal rates are pooled only when they are exactly 0 or 1.
    """
    starts = np.arange(len(n_rows))
    prev_n_blocks = math.inf
    while len(starts) <= 0.75 * prev_n_blocks:
        rate = n_positives / n_rows
        prev_n_blocks = len(starts)
        merge_mask = (
            (rate[1:] < rate[:-1])
            | (n_positives[1:] == 0)
            | (n_positives[:-1] == n_rows[:-1])
        )
        run_starts = np.flatnonzero(np.concatenate([[True], ~merge_mask]))
        starts = starts[run_starts]
        n_rows = np.add.reduceat(n_rows, run_starts)
        n_positives = np.add.reduceat(n_positives, run_starts)
    return np.column_stack([starts, n_rows, n_positives]).tolist()


def _pool_adjacent_violators(blocks: pa.Table) -> pa.Table:
    """Merge adjacent blocks until their exit rates are strictly increasing, using exact integer comparisons."""
    blocks = blocks.sort_by("low_probability")
    pooled: list[tuple[int, int, int]] = []
    for start, n, pos in _pool_falling_runs(
        blocks["n_rows"].to_numpy(), blocks["n_positives"].to_numpy()
    ):
        while pooled and pooled[-1][2] * n >= pos * pooled[-1][1]:
            start, prev_n, prev_pos = pooled.pop()
            n, pos = n + prev_n, pos + prev_pos
        pooled.append((start, n, pos))
    starts, n_rows, n_positives = map(list, zip(*pooled))
    ends = [start - 1 for start in [*starts[1:], blocks.num_rows]]
    merged = {
        "high_probability": blocks["high_probability"].take(ends),
        "n_rows": n_rows,
        "n_positives": n_positives,
    }
    return pa.table(
        {
            name: merged.get(name, blocks[name].take(starts))
            for name in blocks.column_names
        }
    )


def fit_isotonic(
    scored_df: DataFrame, by: Sequence[str] = MODEL_COHORT_COLS
) -> DataFrame:
    """Fit each group's blocks, numbered in ascending order, with their score range, counts and ``calibrated`` value."""
    counts_df, n_counts = materialize_with_count(count_by_score(scored_df, by))
    ranges = KeyRanges(counts_df, [*by, "probability"], n_counts)
    blocks = ranges.place(counts_df, "stretch").selectExpr(
        *by,
        "stretch",
        "probability AS low_probability",
        "probability AS high_probability",
        "n AS n_rows",
        "pos AS n_positives",
    )
    n_ranges = ranges.count
    while True:
        blocks = blocks.groupBy(*by, "stretch").applyInArrow(
            _pool_adjacent_violators, blocks.schema
        )
        if n_ranges == 1:
            break
        blocks = blocks.withColumn("stretch", expr(f"int(stretch DIV {MERGE_FAN_IN})"))
        n_ranges = math.ceil(n_ranges / MERGE_FAN_IN)
    block_window = Window.partitionBy(*by).orderBy("low_probability")
    return blocks.select(
        *by,
        row_number().over(block_window).cast("bigint").alias("block_no"),
        "low_probability",
        "high_probability",
        "n_rows",
        "n_positives",
        expr("n_positives / n_rows AS calibrated"),
    )


def apply_isotonic(
    scores_df: DataFrame, blocks: DataFrame, by: Sequence[str] = MODEL_COHORT_COLS
) -> DataFrame:
    """Add ``calibrated`` to new scores: the value of the last step that starts at or below the score.

    Steps are indexed by every fixed-width bucket of [0, 1] that they overlap, which turns the range lookup into
    an equi-join. Invalid scores and unknown groups get null.
    """
    block_window = Window.partitionBy(*by).orderBy("block_no")
    steps_df = blocks.select(
        *by,
        "calibrated",
        expr("IF(block_no = 1, 0D, low_probability) AS step_from"),
        lead("low_probability", default=1.0).over(block_window).alias("step_to"),
    )
    step_buckets = expr(
        f"explode(sequence(floor(step_from * {LOOKUP_SLOTS}), floor(step_to * {LOOKUP_SLOTS})))"
    )
    lookup = steps_df.withColumn("_slot", step_buckets).groupBy(*by, "_slot")
    lookup = lookup.agg(collect_list(struct("step_from", "calibrated")).alias("_steps"))
    score_bucket = when(
        is_probability("probability"), floor(col("probability") * LOOKUP_SLOTS)
    )
    return null_safe_join(
        scores_df.withColumn("_slot", score_bucket), lookup, [*by, "_slot"], "left"
    ).select(
        *scores_df.columns,
        expr(
            "array_max(filter(_steps, step -> step.step_from <= probability)).calibrated AS calibrated"
        ),
    )
