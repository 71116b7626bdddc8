"""Cost-benefit analysis of retention interventions for flagged employees.

Each flagged employee incurs one intervention cost. A fraction of the true positives (the intervention's
*effectiveness*) is retained, which saves their replacement cost. False negatives cost the same with or
without the programme, so they are excluded from the calculation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    lead,
    lit,
    raise_error,
    rint,
    when,
)

from scorelab.defaults import MODEL_COHORT_COLS, EMPLOYEE_COL
from scorelab.functions.numeric import ColumnOrNumber, column, double_array_lit, ratio
from scorelab.functions.probability import is_flagged, require_unit_interval
from scorelab.operators.relational import top_n_per_group, union_all

DEFAULT_EFFECTIVENESS = 0.30
EFFECTIVENESS_GRID = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)

# Replacement cost as a multiple of annual salary.
REPLACEMENT_SALARY_MULTIPLE = 1.5


@dataclass(frozen=True)
class CostModel:
    """Per-employee replacement and intervention costs in dollars. Methods read the ``tp`` and ``fp`` columns."""

    replacement: float = 90_000.0
    intervention: float = 2_000.0

    def __post_init__(self) -> None:
        if not (self.replacement > 0 and self.intervention >= 0):
            raise ValueError(
                f"replacement must cost something and no cost may be negative, got {self}"
            )

    def expected_value(
        self, effectiveness: ColumnOrNumber = DEFAULT_EFFECTIVENESS
    ) -> Column:
        """Return replacement savings minus intervention costs, rounded to whole dollars."""
        if isinstance(effectiveness, (int, float)):
            require_unit_interval("effectiveness", effectiveness)
        savings = column(effectiveness) * self.replacement * col("tp")
        return rint(savings - self._spent()).cast("bigint")

    def breakeven(self) -> Column:
        """Return the effectiveness at which savings equal costs, or infinity if there are no true positives."""
        return ratio(self._spent(), col("tp") * self.replacement, undefined=math.inf)

    def marginal_bar(
        self, effectiveness: ColumnOrNumber = DEFAULT_EFFECTIVENESS
    ) -> Column:
        """Return the exit rate above which flagging additional employees is profitable."""
        return ratio(
            self.intervention,
            column(effectiveness) * self.replacement,
            undefined=math.inf,
        )

    def _spent(self) -> Column:
        return expr("tp + fp") * self.intervention


def replacement_cost(
    salary: ColumnOrNumber, multiple: float = REPLACEMENT_SALARY_MULTIPLE
) -> Column:
    """Return the replacement cost for an annual salary. A negative salary fails the query."""
    if multiple < 0:
        raise ValueError(f"the salary multiple must not be negative, got {multiple}")
    salary = column(salary).cast("double")
    return when(salary < 0, raise_error("a salary is negative")).otherwise(
        salary * multiple
    )


def _expand_effectiveness_grid(
    points_df: DataFrame, costs: CostModel, grid: Sequence[float]
) -> DataFrame:
    if not grid:
        raise ValueError("the effectiveness grid is empty")
    for effectiveness in grid:
        require_unit_interval("effectiveness", effectiveness)
    return points_df.withColumn("p_eff", explode(double_array_lit(grid))).withColumns(
        {
            "p_eff_pct": expr("int(rint(p_eff * 100))"),
            "expected_value": costs.expected_value("p_eff"),
        }
    )


def effectiveness_sweep(
    points_df: DataFrame,
    costs: CostModel = CostModel(),
    grid: Sequence[float] = EFFECTIVENESS_GRID,
) -> DataFrame:
    """Compute each operating point's expected value at every effectiveness in ``grid``.

    ``breakeven_zone`` indicates whether the breakeven is below, within or above the grid's range.
    """
    breakeven = col("breakeven")
    zone = when(breakeven < min(grid, default=0), "below").when(
        breakeven > max(grid, default=1), "above"
    )
    return (
        _expand_effectiveness_grid(points_df, costs, grid)
        .withColumns(
            {"is_profitable": col("expected_value") > 0, "breakeven": costs.breakeven()}
        )
        .withColumn("breakeven_zone", zone.otherwise("within"))
    )


def select_max_value_thresholds(
    sweep_df: DataFrame,
    by: Sequence[str] = MODEL_COHORT_COLS,
    costs: CostModel = CostModel(),
    grid: Sequence[float] = EFFECTIVENESS_GRID,
) -> DataFrame:
    """Select the row with the highest expected value per group and effectiveness, breaking ties by lowest threshold."""
    expected_value_df = _expand_effectiveness_grid(sweep_df, costs, grid)
    best_df = top_n_per_group(
        expected_value_df, [*by, "p_eff"], [desc("expected_value"), "threshold"]
    )
    return best_df.withColumn("marginal_bar", costs.marginal_bar("p_eff"))


def compute_decision_ranges(
    points_df: DataFrame,
    by: Sequence[str] = MODEL_COHORT_COLS,
    costs: CostModel = CostModel(),
    effectiveness: float = DEFAULT_EFFECTIVENESS,
) -> DataFrame:
    """Compute an effectiveness range for each operating point and a no-intervention baseline.

    Each range runs from the option's own breakeven to the next breakeven in its group.
    """
    arms_df = points_df.select(
        *by,
        col("criterion").alias("arm"),
        "threshold",
        costs.breakeven().alias("p_eff_from"),
        costs.expected_value(effectiveness).alias("expected_value"),
        (col("prec") > costs.marginal_bar(effectiveness)).alias("clears_bar"),
    )
    baseline_df = (
        points_df.select(*by)
        .distinct()
        .selectExpr(
            "*",
            "'none' AS arm",
            "0D AS p_eff_from",
            "0L AS expected_value",
            "false AS clears_bar",
        )
    )
    next_breakeven = lead("p_eff_from").over(
        Window.partitionBy(*by).orderBy("p_eff_from", "arm")
    )
    return union_all([arms_df, baseline_df]).select(
        *by,
        "arm",
        "threshold",
        "p_eff_from",
        next_breakeven.alias("p_eff_to"),
        "expected_value",
        "clears_bar",
    )


def compute_salary_weighted_value(
    scored: DataFrame,
    employees_df: DataFrame,
    by: Sequence[str],
    threshold: float,
    costs: CostModel = CostModel(),
    effectiveness: float = DEFAULT_EFFECTIVENESS,
) -> DataFrame:
    """Compute the expected value per group using salary-based replacement costs.

    Null salaries fall back to the flat replacement cost. Rows with a negative salary are counted in
    ``n_rejected`` and otherwise excluded.
    """
    require_unit_interval("effectiveness", effectiveness)
    is_rejected = expr("coalesce(annual_salary < 0, false)")
    is_valid_flag = ~is_rejected & is_flagged("probability", threshold)
    is_true_positive = is_valid_flag & col("exit_label")
    totals_df = (
        scored.join(
            employees_df.select(EMPLOYEE_COL, "annual_salary"), EMPLOYEE_COL, "left"
        )
        .groupBy(*by)
        .agg(
            count_if(is_rejected).alias("n_rejected"),
            count_if(is_valid_flag).alias("n_flagged"),
            count_if(is_true_positive).alias("tp"),
            count_if(is_true_positive & isnull("annual_salary")).alias("n_unpriced"),
            coalesce(F.sum(when(is_true_positive, col("annual_salary"))), lit(0)).alias(
                "salaries"
            ),
        )
    )
    total_replacement_cost = (
        replacement_cost("salaries") + col("n_unpriced") * costs.replacement
    )
    total_intervention_cost = col("n_flagged") * costs.intervention
    return totals_df.select(
        *by,
        "n_rejected",
        "n_flagged",
        "tp",
        total_replacement_cost.alias("cost_at_stake"),
        (total_replacement_cost * effectiveness - total_intervention_cost).alias(
            "expected_value"
        ),
        ratio(
            total_intervention_cost, total_replacement_cost, undefined=math.inf
        ).alias("breakeven"),
    )
