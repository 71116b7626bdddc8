"""Training sample weights. Class imbalance is always handled by weighting, never by resampling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from scorelab.defaults import LABEL_COL
from scorelab.operators.relational import materialize_lookup, null_safe_join


@dataclass(frozen=True)
class ClassCounts:
    """Row counts of the positive (exited) and negative (stayed) classes."""

    positives: int
    negatives: int

    @classmethod
    def of(cls, df: DataFrame, label_col: str = LABEL_COL) -> ClassCounts:
        """Count the rows in each class of a boolean or 0/1 label column."""
        is_positive = col(label_col).cast("boolean")
        return cls(*df.agg(count_if(is_positive), count_if(~is_positive)).first())

    @property
    def n_rows(self) -> int:
        return self.positives + self.negatives

    @property
    def has_both(self) -> bool:
        return self.positives > 0 and self.negatives > 0

    @property
    def pos_weight(self) -> float:
        """The positive class weight that balances the classes: the ratio of negatives to positives."""
        if not self.positives:
            raise ValueError("the training rows hold no positive")
        return self.negatives / self.positives

    def require_both(self) -> None:
        if not self.has_both:
            raise ValueError(f"training needs rows of both classes, got {self}")

    def balanced_weights(self) -> tuple[float, float]:
        """Return the (negative, positive) weights that give each class a total weight of ``n_rows / 2``."""
        return self.n_rows / (2 * max(self.negatives, 1)), self.n_rows / (
            2 * max(self.positives, 1)
        )


def value_by_class(
    negative_value: float, positive_value: float, label_col: str = LABEL_COL
) -> Column:
    """Return ``positive_value`` for rows with a positive label and ``negative_value`` otherwise."""
    return when(col(label_col).cast("boolean"), float(positive_value)).otherwise(
        float(negative_value)
    )


def with_class_weights(train_df: DataFrame, label_col: str = LABEL_COL) -> DataFrame:
    """Add two class weight columns: ``balanced_weight``, and ``pos_weight``, which is 1 for negatives."""
    counts = ClassCounts.of(train_df, label_col)
    return train_df.withColumns(
        {
            "balanced_weight": value_by_class(*counts.balanced_weights(), label_col),
            "pos_weight": value_by_class(1.0, counts.pos_weight, label_col),
        }
    )


def with_reweighing_weights(
    train_df: DataFrame, group_col: str, label_col: str = LABEL_COL
) -> DataFrame:
    """Add a ``sample_weight`` column that makes label and group independent (Kamiran and Calders, 2012)."""
    counts = ClassCounts.of(train_df, label_col)
    joint_counts_df = train_df.groupBy(group_col, label_col).agg(count("*").alias("n"))
    class_prior = (
        value_by_class(counts.negatives, counts.positives, label_col) / counts.n_rows
    )
    weight = class_prior * F.sum("n").over(Window.partitionBy(group_col)) / col("n")
    return null_safe_join(
        train_df,
        materialize_lookup(
            joint_counts_df.select(group_col, label_col, weight.alias("sample_weight"))
        ),
        [group_col, label_col],
    )
