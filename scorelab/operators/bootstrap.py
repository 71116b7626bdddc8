"""Paired Poisson bootstrap of average precision.

A sampling unit's weight in each resample is derived from its hash, so every model/cohort pair sees the same
resamples without coordination. Rows are never replicated per resample. Instead, each pair's ranking is split
into segments: a first pass aggregates each segment for every resample, cumulative sums give the counts ranked
above each segment, and a second pass scans the segment's rows starting from those offsets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    lit,
    percentile,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from scorelab.defaults import MODEL_COHORT_COLS, SEED, SNAPSHOT_KEY_COLS
from scorelab.functions.numeric import round_for_comparison, share
from scorelab.operators.ordering import KeyRanges
from scorelab.operators.relational import top_n_per_group, null_safe_join
from scorelab.operators.scores import to_label_counts, label_count_aggregates
from scorelab.operators.selection import complexity_order
from scorelab.session import materialize, materialize_with_count

N_RESAMPLES = 5_000
ROWS_PER_SEGMENT = 500_000
UNITS_PER_DRAW = 12

# Inverse CDF sampling: the number of thresholds that a random 16-bit integer meets or exceeds is Poisson(1).
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(8)])
POISSON_THRESHOLDS = np.rint(_POISSON_CDF * 2**16).astype(np.uint16)


def draw_poisson_weights(
    unit_hashes: np.ndarray, n_resamples: int
) -> Iterator[np.ndarray]:
    """Yield Poisson weights in small batches, as matrices with one row per unit and one column per resample.

    Each unit's hash seeds a SplitMix64 sequence, and each 64-bit output supplies four resamples.
    """
    increments = np.arange(
        1, math.ceil(n_resamples / 4) + 1, dtype=np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    for start in range(0, len(unit_hashes), UNITS_PER_DRAW):
        bits = (
            unit_hashes[start : start + UNITS_PER_DRAW, None].view(np.uint64)
            + increments
        )
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            bits ^= bits >> np.uint64(shift)
            bits *= np.uint64(multiplier)
        bits ^= bits >> np.uint64(31)
        random_ints = bits.view(np.uint16)
        weights = np.zeros(random_ints.shape, np.uint8)
        for threshold in POISSON_THRESHOLDS:
            weights += (random_ints >= threshold).view(np.uint8)
        yield weights[:, :n_resamples]


def _build_resample_table(
    table: pa.Table, keys: Sequence[str], **values: np.ndarray
) -> pa.Table:
    """Build a table with one row per resample, repeating the grouping keys of ``table``."""
    n_resamples = len(next(iter(values.values())))
    key_arrays = {key: pa.repeat(table[key][0], n_resamples) for key in keys}
    return pa.table(
        {
            **key_arrays,
            "resample_no": np.arange(1, n_resamples + 1, dtype=np.int32),
            **values,
        }
    )


def _count_segment_totals(
    table: pa.Table, keys: Sequence[str], n_resamples: int
) -> pa.Table:
    """Compute the segment's weighted row and positive counts for each resample."""
    counts = np.stack([table["n"].to_numpy(), table["pos"].to_numpy()])
    sums = np.zeros((2, n_resamples), np.int64)
    unique_pairs, pair_indices = np.unique(counts, axis=1, return_inverse=True)
    for index, count_pair in enumerate(unique_pairs.T):
        total_weights = np.zeros(n_resamples, np.int64)
        for weights in draw_poisson_weights(
            table["unit"].to_numpy()[pair_indices == index], n_resamples
        ):
            total_weights += weights.sum(axis=0, dtype=np.uint8)
        sums += np.outer(count_pair, total_weights)
    return _build_resample_table(table, keys, n=sums[0], pos=sums[1])


def _sum_segment_precision(
    table: pa.Table, offsets: pa.Table, keys: Sequence[str]
) -> pa.Table:
    """Sum the precision at each positive in the segment, vectorized across resamples."""
    # Tied probabilities share a threshold, so precision is evaluated after the last positive of each tie.
    table = table.sort_by([("probability", "descending"), ("pos", "ascending")])
    is_tie_end = np.append(np.diff(table["probability"].to_numpy()) != 0, True)
    offsets = offsets.sort_by("resample_no")
    cum_n, cum_pos = (
        offsets[name].to_numpy().astype(np.float64) for name in ("n_above", "pos_above")
    )
    tie_pos, sums = np.zeros((2, offsets.num_rows))
    draws = chain.from_iterable(
        draw_poisson_weights(table["unit"].to_numpy(), offsets.num_rows)
    )
    for weights, n, pos, is_last in zip(
        draws, table["n"].to_pylist(), table["pos"].to_pylist(), is_tie_end, strict=True
    ):
        cum_n += weights if n == 1 else float(n) * weights
        if pos:
            tie_pos += weights if pos == 1 else float(pos) * weights
        if pos and is_last:
            cum_pos += tie_pos
            sums += tie_pos * cum_pos / np.maximum(cum_n, 1.0)
            tie_pos[:] = 0.0
    return _build_resample_table(table, keys, precision_sum=sums)


def _split_into_segments(
    scored: DataFrame, by: Sequence[str], unit_cols: Sequence[str], seed: int
) -> tuple[DataFrame, int]:
    """Split each group's ranking into bounded segments, and return them with the number of tasks to use.

    Even-numbered segments hold a single probability, which any number of rows may share. Row order within
    them is irrelevant, so they are split further by ``part`` and skip the second pass.
    """
    units = to_label_counts(scored).groupBy(
        *by, "probability", xxhash64(lit(seed), *unit_cols).alias("unit")
    )
    units, n_units = materialize_with_count(units.agg(*label_count_aggregates()))
    ranges = KeyRanges(units, [*by, "probability"], n_units, ROWS_PER_SEGMENT)
    segment = 2 * col("range_no") + (~ranges.is_start("range_no")).cast("int")
    units = ranges.place(units, "range_no").withColumn("segment", segment)
    n_tasks = max(
        scored.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_units / ROWS_PER_SEGMENT),
    )
    # Safe to broadcast: with two segments per range, the row count is at most twice the range limit.
    part_counts = units.groupBy("segment").agg(
        ceil(count("*") * n_tasks / max(n_units, 1)).alias("n_parts")
    )
    part = expr("int(IF(segment % 2 = 0, pmod(unit, n_parts), 0))")
    units = (
        units.join(broadcast(part_counts), "segment")
        .withColumn("part", part)
        .drop("range_no", "n_parts")
    )
    return units, n_tasks


def resampled_average_precision(
    scored: DataFrame,
    by: Sequence[str] = MODEL_COHORT_COLS,
    unit_cols: Sequence[str] = SNAPSHOT_KEY_COLS,
    n_resamples: int = N_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute ``auc_pr`` per group and ``resample_no``, resampling the units identified by ``unit_cols``."""
    if n_resamples < 1:
        raise ValueError(f"at least one resample is needed, got {n_resamples}")
    units, n_tasks = _split_into_segments(scored, by, unit_cols, seed)
    keys = [*by, "segment"]

    def build_schema(value_ddl: str) -> StructType:
        return StructType(
            [
                *units.select(*keys).schema,
                *StructType.fromDDL(f"resample_no int, {value_ddl}"),
            ]
        )

    def partition_segments(df: DataFrame, part_expr: str = "0") -> GroupedData:
        """Assign segments to partitions round-robin. Rows are too expensive to risk hash partitioning skew."""
        df = df.withColumn("task", expr(f"int(segment DIV 2 + {part_expr})"))
        return df.repartitionById(n_tasks, "task").groupBy("task", *keys)

    segment_window = Window.partitionBy(*by, "resample_no").orderBy(desc("segment"))
    totals = materialize(
        partition_segments(units, "part")
        .applyInArrow(
            lambda table: _count_segment_totals(table, keys, n_resamples),
            build_schema("n bigint, pos bigint"),
        )
        .groupBy(*keys, "resample_no")
        .agg(*label_count_aggregates())
        .withColumns(
            {
                f"{name}_above": F.sum(name).over(segment_window) - col(name)
                for name in ("n", "pos")
            }
        )
    )
    needs_scan = col("segment") % 2 == 1
    scanned_sums = (
        partition_segments(units.filter(needs_scan))
        .cogroup(partition_segments(totals.filter(needs_scan)))
        .applyInArrow(
            lambda table, offsets: _sum_segment_precision(table, offsets, keys),
            build_schema("precision_sum double"),
        )
    )
    tied_sum = when(
        ~needs_scan, expr("pos * ((pos_above + pos) / greatest(n_above + n, 1))")
    )
    partial_sums = totals.withColumn("precision_sum", tied_sum).unionByName(
        scanned_sums, allowMissingColumns=True
    )
    return partial_sums.groupBy(*by, "resample_no").agg(
        expr("coalesce(try_divide(sum(precision_sum), sum(pos)), 0D) AS auc_pr")
    )


def percentile_interval(value_col: str, level: float = 0.95) -> list[Column]:
    """Return the ``n_resamples``, ``ci_low`` and ``ci_high`` aggregates for input with one row per resample."""
    if not 0.0 < level < 1.0:
        raise ValueError(f"the confidence level must lie within (0, 1), got {level}")
    return [
        count("*").cast("int").alias("n_resamples"),
        percentile(value_col, (1 - level) / 2).alias("ci_low"),
        percentile(value_col, (1 + level) / 2).alias("ci_high"),
    ]


def compute_win_rates(resamples: DataFrame) -> DataFrame:
    """Compute the fraction of resamples won by each model/cohort pair (``cell``), cohort and model family."""
    order = [round_for_comparison("auc_pr").desc(), *complexity_order()]
    wins = (
        top_n_per_group(resamples, ["resample_no"], order)
        .groupBy(*MODEL_COHORT_COLS)
        .agg(count("*").alias("n_wins"))
    )
    resample_counts = resamples.groupBy(*MODEL_COHORT_COLS).agg(
        count("*").cast("int").alias("n_resamples")
    )
    candidates = null_safe_join(
        resample_counts, wins, MODEL_COHORT_COLS, "left"
    ).selectExpr(
        "stack(3, 'cell', model_name || '_' || cohort, 'cohort', cohort, 'model', model_name) AS (grain, contender)",
        "n_resamples",
        "coalesce(n_wins, 0) AS n_wins",
    )
    return candidates.groupBy("grain", "contender", "n_resamples").agg(
        expr("sum(n_wins) / n_resamples AS win_share")
    )


def cohort_lifts(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``lift``, the hybrid ``auc_pr`` minus the hris_only ``auc_pr``, for groups with both cohorts."""
    paired = (
        metrics.groupBy(*by)
        .pivot("cohort", ["hris_only", "hybrid"])
        .agg(F.max("auc_pr"))
    )
    return paired.selectExpr(*by, "hybrid - hris_only AS lift").filter(
        "lift IS NOT NULL"
    )


def lift_uncertainty(resamples: DataFrame, level: float = 0.95) -> DataFrame:
    """Compute each model's paired lift confidence interval and the fraction of resamples with positive lift."""
    lifts = cohort_lifts(resamples, ["model_name", "resample_no"]).groupBy("model_name")
    return lifts.agg(
        share(round_for_comparison("lift") > 0).alias("positive_share"),
        *percentile_interval("lift", level),
    )
