"""Time-based train/validation/test splits and stratified folds for the mart.

A *unit* is one employee snapshot, identified by ``SNAPSHOT_KEY_COLS``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    element_at,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from scorelab.defaults import (
    EMPLOYEE_COL,
    LABEL_COL,
    SEED,
    SNAPSHOT_COL,
    SNAPSHOT_KEY_COLS,
)
from scorelab.errors import NoTrainingRowsError, QualityGateError
from scorelab.functions.numeric import share
from scorelab.operators.ordering import get_keys_at_positions, with_row_number
from scorelab.operators.relational import (
    materialize_lookup,
    filter_latest_date,
    broadcast_if_small,
    salted_left_join,
)
from scorelab.session import materialize
from scorelab.sources.catalog import require_columns

SPLIT_NAMES = ("train", "val", "test")


@dataclass(frozen=True)
class DatasetSplit:
    """Checkpointed mart rows, one per unit, with their ``split_name`` and the size of each split.

    ``conflicts`` holds the keys of units excluded for having conflicting rows; it is broadcast if small.
    """

    rows: DataFrame
    sizes: dict[str, int]
    conflicts: DataFrame

    def part(self, *split_names: str) -> DataFrame:
        """Return the rows of the given splits. Test rows are only read when explicitly requested here."""
        return self.rows.filter(col("split_name").isin(*split_names))

    def size(self, *split_names: str) -> int:
        return sum(self.sizes[name] for name in split_names or SPLIT_NAMES)


def _has_key_and_label() -> Column:
    return isnotnull(EMPLOYEE_COL) & isnotnull(SNAPSHOT_COL) & isnotnull(LABEL_COL)


def _deduplicate_units(mart_df: DataFrame) -> DataFrame:
    """Deduplicate to one row per labelled unit, with ``_agrees`` set if all of its rows are identical.

    A unit's rows are identical exactly when their min equals their max. This needs only one
    shuffle, and skewed keys are reduced map-side.
    """
    require_columns(mart_df, [*SNAPSHOT_KEY_COLS, LABEL_COL])
    value_struct = struct(
        *(col_name for col_name in mart_df.columns if col_name not in SNAPSHOT_KEY_COLS)
    )
    min_max_df = (
        mart_df.filter(_has_key_and_label())
        .groupBy(*SNAPSHOT_KEY_COLS)
        .agg(F.min(value_struct).alias("a"), F.max(value_struct).alias("z"))
    )
    return min_max_df.selectExpr(*SNAPSHOT_KEY_COLS, "a.*", "a = z AS _agrees")


def _filter_consistent_units(units_df: DataFrame) -> DataFrame:
    return units_df.filter("_agrees").drop("_agrees")


def _get_conflicting_keys(units_df: DataFrame, n_conflicts: int) -> DataFrame:
    return broadcast_if_small(
        units_df.filter("NOT _agrees").select(*SNAPSHOT_KEY_COLS), n_conflicts
    )


def get_consistent_units(mart_df: DataFrame) -> DataFrame:
    """Return one row per labelled unit, excluding units with conflicting rows."""
    return _filter_consistent_units(_deduplicate_units(mart_df))


def set_aside_rows(mart_df: DataFrame, split: DatasetSplit) -> DataFrame:
    """Return the distinct mart rows excluded from every split, with the rejection ``reason``."""
    incomplete_reason = (
        when(isnull(EMPLOYEE_COL), "no_employee_id")
        .when(isnull(SNAPSHOT_COL), "no_snapshot_date")
        .otherwise("no_label")
    )
    incomplete_df = mart_df.filter(~_has_key_and_label()).withColumn(
        "reason", incomplete_reason
    )
    conflicting_df = mart_df.filter(_has_key_and_label()).join(
        split.conflicts, list(SNAPSHOT_KEY_COLS), "semi"
    )
    return incomplete_df.unionByName(
        conflicting_df.withColumn("reason", lit("conflicting_rows"))
    ).distinct()


def get_current_employees(mart_df: DataFrame) -> DataFrame:
    """Return the distinct rows of the latest snapshot, with a rejection ``reason`` for any that cannot be scored."""
    latest_df = materialize(filter_latest_date(mart_df, SNAPSHOT_COL).distinct())
    conflicts_df = (
        latest_df.groupBy(EMPLOYEE_COL)
        .agg(count("*").alias("_n_versions"))
        .filter("_n_versions > 1")
    )
    reason = when(isnull(EMPLOYEE_COL), "no_employee_id").when(
        isnotnull("_n_versions"), "conflicting_rows"
    )
    return salted_left_join(
        latest_df, materialize_lookup(conflicts_df), EMPLOYEE_COL
    ).select(*latest_df.columns, reason.alias("reason"))


def split_by_time(
    mart_df: DataFrame, val_share: float = 0.15, test_share: float = 0.15
) -> DatasetSplit:
    """Split units chronologically into train (oldest), val and test (newest).

    Units are ordered by snapshot date, then employee ID, and split sizes are rounded half to even. Only the two
    boundary keys are looked up; each row is then assigned to a split by comparing its key with them.
    """
    if min(val_share, test_share) < 0 or val_share + test_share >= 1:
        raise ValueError(
            f"val and test shares must leave room for train, got {val_share} and {test_share}"
        )
    deduped_df = materialize(_deduplicate_units(mart_df))
    n_units, n_conflicts = deduped_df.selectExpr(
        "count_if(_agrees)", "count_if(NOT _agrees)"
    ).first()
    n_val = round(n_units * val_share)
    n_test = round(n_units * test_share)
    n_train = n_units - n_val - n_test
    if n_train < 1:
        raise NoTrainingRowsError(f"no train row remains of the {n_units} usable rows")

    units_df = _filter_consistent_units(deduped_df)
    order_cols = [SNAPSHOT_COL, EMPLOYEE_COL]
    train_end, val_end = (
        struct(
            *(lit(boundary_key[col_name]).alias(col_name) for col_name in order_cols)
        )
        for boundary_key in get_keys_at_positions(
            units_df, order_cols, [n_train, n_train + n_val], n_units
        )
    )
    sort_key = struct(*order_cols)
    split_name = (
        when(sort_key <= train_end, "train")
        .when(sort_key <= val_end, "val")
        .otherwise("test")
    )
    sizes = {"train": n_train, "val": n_val, "test": n_test}
    return DatasetSplit(
        units_df.withColumn("split_name", split_name),
        sizes,
        _get_conflicting_keys(deduped_df, n_conflicts),
    )


def apply_split_assignment(
    mart_df: DataFrame, assignment_df: DataFrame
) -> DatasetSplit:
    """Split the mart using a saved assignment. Raise if a usable unit is unassigned or assigned more than once."""
    grouped_assignments = assignment_df.filter(
        col("split_name").isin(*SPLIT_NAMES)
    ).groupBy(*SNAPSHOT_KEY_COLS)
    split_lookup_df = grouped_assignments.agg(
        F.min("split_name").alias("split_name"), (count("*") > 1).alias("is_repeated")
    )
    joined_df = materialize(
        _deduplicate_units(mart_df).join(
            split_lookup_df, list(SNAPSHOT_KEY_COLS), "left"
        )
    )
    error_reason = when(~col("_agrees"), "conflict").when(col("is_repeated"), "twice")
    status = coalesce(error_reason, "split_name", lit("missed"))
    counts = Counter(dict(joined_df.groupBy(status).count().collect()))
    if counts["missed"] or counts["twice"]:
        raise QualityGateError(
            f"the split misses {counts['missed']} units and assigns {counts['twice']} twice"
        )
    if not counts["train"]:
        raise NoTrainingRowsError("the split assigns no usable row to train")
    sizes = {name: counts[name] for name in SPLIT_NAMES}
    return DatasetSplit(
        _filter_consistent_units(joined_df).drop("is_repeated"),
        sizes,
        _get_conflicting_keys(joined_df, counts["conflict"]),
    )


def require_time_order(assigned_df: DataFrame) -> None:
    """Raise if a split contains a date after the first date of a later split. Sharing a boundary date is allowed."""
    date_ranges = assigned_df.filter(col("split_name").isin(*SPLIT_NAMES)).groupBy(
        "split_name"
    )
    date_ranges = date_ranges.agg(
        F.min(SNAPSHOT_COL).alias("first"), F.max(SNAPSHOT_COL).alias("last")
    ).collect()
    for earlier, later in pairwise(
        sorted(date_ranges, key=lambda row: SPLIT_NAMES.index(row.split_name))
    ):
        if earlier.last > later.first:
            raise QualityGateError(
                f"{earlier.split_name} reaches {earlier.last}, but {later.split_name} starts on {later.first}"
            )


def describe_splits(split: DatasetSplit) -> DataFrame:
    """Summarize each split's size, exit rate, date range and employee overlap with earlier splits."""
    split_stats_df = split.rows.groupBy("split_name").agg(
        count("*").alias("n_rows"),
        (count("*") / split.size()).alias("row_share"),
        share(LABEL_COL).alias("exit_rate"),
        count_distinct(SNAPSHOT_COL).alias("n_dates"),
        F.min(SNAPSHOT_COL).alias("first_date"),
        F.max(SNAPSHOT_COL).alias("last_date"),
    )
    split_names = lit(list(SPLIT_NAMES))
    employee_splits_df = split.rows.groupBy(EMPLOYEE_COL).agg(
        collect_set(array_position(split_names, col("split_name"))).alias("positions")
    )
    employee_counts_df = (
        employee_splits_df.selectExpr(
            "explode(positions) AS position", "array_min(positions) AS earliest"
        )
        .groupBy(
            element_at(split_names, col("position").cast("int")).alias("split_name")
        )
        .agg(
            count("*").alias("n_employees"),
            expr("count_if(position > earliest) AS n_seen_earlier"),
        )
    )
    return split_stats_df.join(employee_counts_df, "split_name")


def with_folds(
    df: DataFrame,
    n_folds: int = 5,
    seed: int = SEED,
    *,
    by: Sequence[str] = (),
    name: str = "fold_no",
    n_rows: int | None = None,
) -> DataFrame:
    """Assign each group's units to stratified folds whose sizes differ by at most one within each class.

    Assignment is round-robin over a seeded hash of the unit key, so it is independent of row order and partitioning.
    """
    if n_folds < 2:
        raise ValueError(f"at least two folds are needed, got {n_folds}")
    hashed_df = df.withColumn(
        "_shuffle", xxhash64(lit("folds"), lit(seed), *by, *SNAPSHOT_KEY_COLS)
    )
    numbered_df = with_row_number(
        hashed_df,
        [*by, LABEL_COL],
        ["_shuffle", *SNAPSHOT_KEY_COLS],
        "_turn",
        n_rows=n_rows,
    )
    return numbered_df.select(
        *df.columns, ((col("_turn") - 1) % n_folds).cast("int").alias(name)
    )
