"""Feature cohorts: projections of the same rows with and without the survey columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from scorelab.defaults import LABEL_COL, SNAPSHOT_KEY_COLS
from scorelab.errors import QualityGateError
from scorelab.sources.catalog import MART, Catalog, require_columns


def select_cohort_features(
    mart: DataFrame, cohort: str, catalog: Catalog = MART
) -> DataFrame:
    """Select the snapshot key, the cohort's features in catalog order, and the label as integer column ``y``."""
    features = catalog.features(cohort)
    require_columns(mart, [*SNAPSHOT_KEY_COLS, *features, LABEL_COL])
    return mart.select(
        *SNAPSHOT_KEY_COLS, *features, col(LABEL_COL).cast("int").alias("y")
    )


def require_same_rows(
    left_df: DataFrame,
    right_df: DataFrame,
    columns: Sequence[str] = (*SNAPSHOT_KEY_COLS, "y"),
) -> None:
    """Raise :class:`QualityGateError` unless both DataFrames have the same row count per combination of ``columns``."""
    combined_df = left_df.select(*columns, lit(1).alias("surplus")).union(
        right_df.select(*columns, lit(-1))
    )
    mismatch = (
        combined_df.groupBy(*columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
        .first()
    )
    if mismatch is not None:
        raise QualityGateError(
            f"the cohorts hold different rows, for example {mismatch.asDict()}"
        )
