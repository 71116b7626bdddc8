"""Exact ranks and running totals over groups of any size.

A window function processes a whole group in one task. Here the rows are range-partitioned by sort key into
ranges of similar size, each range is windowed separately, and the totals of the preceding ranges are added as
an offset. The boundaries are sampled, but they only affect load balancing: results do not depend on them.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    expr,
    from_json,
    get,
    lit,
    row_number,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, StructType

from scorelab.defaults import SEED
from scorelab.operators.relational import null_safe_join, single_partition_key
from scorelab.session import materialize_with_count

# Up to this many rows, sorting in a single task is faster than sampling and counting ranges.
SINGLE_RANGE_ROWS = 200_000

MIN_ROWS_PER_RANGE = 2_500
ROWS_PER_RANGE = 1_000_000
RANGES_PER_CORE = 4
SAMPLES_PER_RANGE = 24
MAX_RANGES = 20_000

_EXACT_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class KeyRanges:
    """Range partitioner that splits a composite key into at most :data:`MAX_RANGES` ascending ranges of similar size.

    The boundaries are literals in the query plan, so they are identical across passes and task retries.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        n_rows: int,
        rows_per_range: int = ROWS_PER_RANGE,
    ) -> None:
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        ranges_for_parallelism = min(
            RANGES_PER_CORE * n_cores, n_rows // MIN_ROWS_PER_RANGE
        )
        target_ranges = min(
            MAX_RANGES,
            max(2, ranges_for_parallelism, math.ceil(n_rows / rows_per_range)),
        )
        n_samples = target_ranges * SAMPLES_PER_RANGE
        self._key = struct(*key)
        sample = (
            rows.select(*key)
            .sample(min(1.0, n_samples / max(n_rows, 1)), SEED)
            .orderBy(*key)
            .limit(2 * n_samples)
            .select(to_json(self._key, _EXACT_JSON))
            .collect()
        )
        stride = max(1, math.ceil(len(sample) / target_ranges))
        boundaries = list(dict.fromkeys(row[0] for row in sample[stride::stride]))
        boundaries_type = ArrayType(StructType([rows.schema[name] for name in key]))
        self._starts = from_json(
            lit(f"[{','.join(boundaries)}]"), boundaries_type, _EXACT_JSON
        )
        self.count = len(boundaries) + 1

    def place(self, rows: DataFrame, name: str) -> DataFrame:
        """Add column ``name`` with the zero-based index of the range that contains the row's key.

        The binary search is unrolled so that it benefits from code generation. Its result passes through a
        generator to block predicate pushdown: a pushed-down filter would double in size with every search step.
        """
        n_steps = (self.count - 1).bit_length()
        search_exprs = [
            f"_at{bit + 1} + IF(_key >= get(_starts, _at{bit + 1} + {2**bit - 1}), {2**bit}, 0) AS _at{bit}"
            for bit in reversed(range(n_steps))
        ]
        search_df = rows.withColumns(
            {"_key": self._key, "_starts": self._starts, f"_at{n_steps}": lit(0)}
        )
        return search_df.selectExpr("*", *search_exprs).select(
            *rows.columns, expr("explode(array(_at0))").alias(name)
        )

    def is_start(self, name: str) -> Column:
        """Return whether the key is the lower bound of the range in column ``name``, as heavily skewed keys are."""
        return self._key.eqNullSafe(get(self._starts, col(name) - 1))


def with_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
    *,
    descending: bool = False,
    n_rows: int | None = None,
) -> DataFrame:
    """Add the inclusive running sum ``cum_<col>`` and the group total ``total_<col>`` for each value column.

    ``order`` must be unique within a group, so aggregate duplicate keys first. The input is counted and read
    up to three times, so it is checkpointed unless ``n_rows`` is passed to indicate that it already is.
    """
    if n_rows is None:
        rows, n_rows = materialize_with_count(rows)
    direction = desc if descending else asc

    def add_range_totals(partitioned_df: DataFrame) -> DataFrame:
        range_window = Window.partitionBy(*by, "_range").orderBy(*map(direction, order))
        running_window = range_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = range_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return partitioned_df.select(
            "*",
            *(
                F.sum(name).over(running_window).alias(f"cum_{name}")
                for name in value_cols
            ),
            *(
                F.sum(name).over(full_window).alias(f"total_{name}")
                for name in value_cols
            ),
        )

    if n_rows <= SINGLE_RANGE_ROWS:
        return add_range_totals(
            rows.withColumn("_range", single_partition_key(order[0]))
        ).drop("_range")
    partitioned_df = KeyRanges(rows, [*by, *order], n_rows).place(rows, "_range")
    offsets_df = _range_offsets(partitioned_df, by, value_cols, direction("_range"))
    return null_safe_join(
        add_range_totals(partitioned_df), broadcast(offsets_df), [*by, "_range"], "left"
    ).selectExpr(
        *(f"`{name}`" for name in rows.columns),
        *(
            f"cum_{name} + coalesce(_before_{name}, 0) AS cum_{name}"
            for name in value_cols
        ),
        *(
            f"coalesce(_total_{name}, total_{name}) AS total_{name}"
            for name in value_cols
        ),
    )


def _range_offsets(
    partitioned_df: DataFrame,
    by: Sequence[str],
    value_cols: Sequence[str],
    order: Column,
) -> DataFrame:
    """Compute the sum of the preceding ranges and the group total, for groups that span multiple ranges.

    Only one group can cross each boundary, so the result has fewer than ``2 * MAX_RANGES`` rows regardless
    of the number of groups, and can be broadcast.
    """
    range_sums_df = partitioned_df.groupBy(*by, "_range").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    group_window = Window.partitionBy(*by or [single_partition_key("_range")]).orderBy(
        order
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return range_sums_df.select(
        *by,
        "_range",
        count("*").over(full_window).alias("_n_ranges"),
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in value_cols
        ),
        *(F.sum(name).over(full_window).alias(f"_total_{name}") for name in value_cols),
    ).filter("_n_ranges > 1")


def with_row_number(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    name: str,
    *,
    descending: bool = False,
    n_rows: int | None = None,
) -> DataFrame:
    """Add column ``name`` with the one-based row number within each group, as a bigint."""
    totals_df = with_running_totals(
        rows.withColumn("_one", lit(1)),
        by,
        order,
        ["_one"],
        descending=descending,
        n_rows=n_rows,
    )
    return totals_df.select(*rows.columns, col("cum__one").alias(name))


def get_keys_at_positions(
    rows: DataFrame, order: Sequence[str], positions: Sequence[int], n_rows: int
) -> list[Row]:
    """Return the sort keys at a few one-based positions of a materialized DataFrame with ``n_rows`` rows.

    Per-range row counts identify the range containing each position, so only those ranges are shuffled and sorted.
    """
    if not all(1 <= position <= n_rows for position in positions):
        raise ValueError(
            f"positions must lie between 1 and {n_rows}, got {list(positions)}"
        )
    ranges = KeyRanges(rows, order, n_rows)
    partitioned_df = ranges.place(rows, "range_no").select(
        struct(*order).alias("key"), "range_no"
    )
    range_sizes = dict(partitioned_df.groupBy("range_no").count().collect())
    rows_before = [
        0,
        *accumulate(range_sizes.get(range_id, 0) for range_id in range(ranges.count)),
    ]
    range_ids = [bisect_left(rows_before, position) - 1 for position in positions]
    offsets = [
        position - rows_before[range_id]
        for position, range_id in zip(positions, range_ids, strict=True)
    ]
    candidates_df = (
        partitioned_df.filter(col("range_no").isin(range_ids))
        .withColumn(
            "offset", row_number().over(Window.partitionBy("range_no").orderBy("key"))
        )
        .filter(col("offset").isin(offsets))
    )
    keys_by_location = {
        (row.range_no, row.offset): row.key for row in candidates_df.collect()
    }
    return [
        keys_by_location[location] for location in zip(range_ids, offsets, strict=True)
    ]
