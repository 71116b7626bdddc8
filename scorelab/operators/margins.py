"""Marginal counts: a compact summary of a table for univariate statistics.

Operators that weight rows by :func:`copies` return the same results on the marginal counts as on the source
table, so many of them can share one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping, lit, when

from scorelab.session import materialize

ROW_COUNT_COL = "_copies"
_IS_TOTAL_COL = "_is_total"


def marginal_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each value of each non-grouping column per ``by`` group, and add a total row per group.

    Non-grouping columns other than the one being counted are null.
    """
    value_cols = [name for name in df.columns if name not in by]
    counts_df = df.groupingSets(
        [list(by), *([*by, name] for name in value_cols)], *by, *value_cols
    ).agg(
        count("*").alias(ROW_COUNT_COL),
        (sum(map(grouping, value_cols)) == len(value_cols)).alias(_IS_TOTAL_COL),
    )
    return materialize(counts_df).withMetadata(_IS_TOTAL_COL, {"by": list(by)})


def copies(df: DataFrame, *, of_whole_rows: bool = False) -> Column:
    """Return each row's frequency weight, which is 1 unless ``df`` comes from :func:`marginal_counts`.

    The weight counts source values by default, or source rows if ``of_whole_rows`` is set.
    """
    if ROW_COUNT_COL not in df.columns:
        return lit(1).cast("bigint")
    return (
        col(ROW_COUNT_COL) * col(_IS_TOTAL_COL).cast("int")
        if of_whole_rows
        else col(ROW_COUNT_COL)
    )


def marginal_weight(df: DataFrame, col_name: str) -> Column:
    """Return the :func:`copies` weight for one column. Grouping columns are counted on total rows only."""
    is_grouping_col = (
        _IS_TOTAL_COL in df.columns
        and col_name in df.schema[_IS_TOTAL_COL].metadata["by"]
    )
    return copies(df, of_whole_rows=is_grouping_col)


def weighted_count_if(weight: Column, condition: Column | bool = True) -> Column:
    """Like ``count_if``, but count each row ``weight`` times."""
    return coalesce(F.sum(when(lit(condition), weight)), lit(0))
