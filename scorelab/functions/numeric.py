"""Arithmetic that is safe for nulls, NaN, infinities and zero denominators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    rint,
    try_divide,
    when,
)

ColumnOrNumber = Column | str | float

# The last digits of a floating-point sum depend on the order in which partitions are merged.
COMPARABLE_DIGITS = 12


def column(value: ColumnOrNumber) -> Column:
    """Convert a value to a Column, treating a string as a column name and a number as a literal."""
    if isinstance(value, Column):
        return value
    return col(value) if isinstance(value, str) else lit(value)


def double_array_lit(values: Iterable[float]) -> Column:
    """A literal ``array<double>`` of finite numbers, exact to the last bit."""
    return expr(
        f"CAST(array({', '.join(f'{float(value)!r}D' for value in values)}) AS array<double>)"
    )


def finite_or_null(value: ColumnOrNumber) -> Column:
    """Cast the value to double, replacing NaN and infinities with null."""
    if isinstance(value, str):
        return expr(
            f"IF(abs(double(`{value}`)) < double('inf'), double(`{value}`), NULL)"
        )
    number = column(value).cast("double")
    return when(F.abs(number) < math.inf, number)


def ratio(
    numerator: ColumnOrNumber,
    denominator: ColumnOrNumber,
    undefined: float | None = None,
) -> Column:
    """Divide safely, returning ``undefined`` when the denominator is zero or either operand is null."""
    quotient = try_divide(column(numerator), column(denominator))
    return quotient if undefined is None else coalesce(quotient, lit(undefined))


def share(condition: ColumnOrNumber) -> Column:
    """Aggregate function: return the fraction of non-null values that are true."""
    return avg(column(condition).cast("int"))


def round_for_comparison(value: ColumnOrNumber) -> Column:
    """Round off floating-point summation error, so that equal metrics tie when ranked."""
    return F.round(column(value), COMPARABLE_DIGITS)


def sigmoid(log_odds: ColumnOrNumber) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-column(log_odds)))


def floor_edge_index(
    value: Column,
    start: ColumnOrNumber,
    step: ColumnOrNumber,
    n_edges: ColumnOrNumber,
    edge_at: Callable[[Column], Column],
) -> Column:
    """Return the index of the last evenly spaced edge that is at most ``value``, or -1 if there is none.

    Floating-point division can misplace values that fall exactly on an edge, so it is only used to find the
    nearest edge. A direct comparison with ``edge_at(index)`` then determines which side the value is on.
    """
    fractional_index = ratio(value - column(start), step, undefined=0.0)
    nearest_index = rint(
        least(greatest(fractional_index, lit(0.0)), column(n_edges) - 1.0)
    ).cast("int")
    return nearest_index - (value < edge_at(nearest_index)).cast("int")


def equal_width_bin(
    value: ColumnOrNumber,
    low: ColumnOrNumber,
    high: ColumnOrNumber,
    n_bins: ColumnOrNumber,
) -> Column:
    """Return the zero-based index of the equal-width bin of ``[low, high]`` that contains the value.

    Each bin includes its lower edge, and the last one also includes ``high``.
    """
    low = column(low)
    width = (column(high) - low) / column(n_bins)
    return floor_edge_index(
        column(value), low, width, n_bins, lambda index: low + index * width
    )


def count_edges_below(col_name: str, edges: Iterable[float]) -> Column:
    """Count the edges strictly below a column's value; null if it is not finite. Intended for short edge lists."""
    count_sql = " + ".join(
        ["0", *(f"int(`{col_name}` > {float(edge)!r}D)" for edge in edges)]
    )
    return when(finite_or_null(col_name).isNotNull(), expr(count_sql))
