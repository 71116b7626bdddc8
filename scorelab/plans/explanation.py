"""Explainability jobs for the serving model, plus a causal estimate of the effect of pay changes."""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    corr,
    exists,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from scorelab.defaults import (
    EMPLOYEE_COL,
    FLAG_THRESHOLD,
    LABEL_COL,
    SEED,
    SNAPSHOT_COL,
    SNAPSHOT_KEY_COLS,
)
from scorelab.functions.probability import is_flagged
from scorelab.models.action_limits import load_action_limits
from scorelab.models.additive import AdditiveSettings, fit_additive
from scorelab.models.classifier import score
from scorelab.models.counterfactuals import (
    MAX_GRID_CELLS,
    generate_counterfactuals,
    build_actionable_features,
    apply_action_limits,
)
from scorelab.models.explanation import (
    expected_log_odds,
    feature_importance,
    importance_ranks,
    local_effects,
    with_shapley_values,
)
from scorelab.models.preparation import TrainingSets
from scorelab.operators.causal import WithinTeamRegression, one_hot_encode
from scorelab.operators.quality import require_no_failures
from scorelab.operators.relational import (
    filter_latest_date,
    latest,
    single_partition_key,
)
from scorelab.operators.splits import get_consistent_units
from scorelab.plans.common import read_serving_model, read_split
from scorelab.session import materialize, create_small_df
from scorelab.sources.catalog import FEATURES, NUMERIC_FEATURES
from scorelab.sources.inputs import read_catalog, read_input, read_mart
from scorelab.sources.outputs import JobOutput

ADDITIVITY_TOLERANCE = 1e-9
PAY_CHANGE_WINDOW_MONTHS = 12
TEAM = ("dept_id", "manager_id")

# Rank correlation thresholds for agreement (exclusive) and partial agreement (inclusive) between two explanations.
AGREEMENT = 0.7
PARTIAL_AGREEMENT = 0.4


def accumulated_local_effects(
    spark: SparkSession, data_dir: str, *, n_bins: int = 10
) -> DataFrame:
    """Compute the accumulated local effects (ALE) of each numeric feature on exit probability over the full mart."""
    return local_effects(
        read_mart(spark, data_dir),
        read_serving_model(spark, data_dir),
        NUMERIC_FEATURES,
        n_bins,
    )


def champion_attributions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write exact Shapley values for every row of the latest snapshot and return the feature importance ranking."""
    model = read_serving_model(spark, data_dir)
    table = JobOutput(spark, output_dir).table("contributions")
    base_value = expected_log_odds(model)

    def check_additivity(staged_df: DataFrame) -> None:
        total = sum((col("contributions")[name] for name in FEATURES), lit(base_value))
        is_additive = F.abs(total - col("log_odds")) <= ADDITIVITY_TOLERANCE
        require_no_failures(
            staged_df.filter(~is_additive),
            col(EMPLOYEE_COL),
            "contributions do not add up to the log-odds",
        )

    snapshot_df = filter_latest_date(read_mart(spark, data_dir), SNAPSHOT_COL)
    table.write(
        with_shapley_values(snapshot_df, model, FEATURES), check=check_additivity
    )
    return feature_importance(table.read()).withColumn("base_value", lit(base_value))


def attribution_agreement(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: AdditiveSettings = AdditiveSettings(),
) -> DataFrame:
    """Compare the champion's Shapley feature ranking with the ranking from a newly fitted additive model.

    Both rank by mean absolute log-odds contribution on the training set. Post-hoc explanations can be misleading,
    so a high ``rank_correlation`` with an inherently interpretable model makes the Shapley ranking more credible.
    """
    train_df = read_split(spark, data_dir).part("train")
    additive_model = fit_additive(
        TrainingSets.learn(train_df), "hybrid", replace(settings, one_hot=False)
    )
    importances = [
        (term.axes[0].feature, term.importance) for term in additive_model.main_effects
    ]
    additive_df = importance_ranks(
        create_small_df(
            spark, importances, "feature string, mean_abs_contribution double"
        )
    )
    shapley_df = feature_importance(
        with_shapley_values(train_df, read_serving_model(spark, data_dir), FEATURES)
    )
    shapley_ranks_df, additive_ranks_df = (
        ranks_df.selectExpr(
            "feature",
            f"mean_abs_contribution AS {name}_importance",
            f"importance_rank AS {name}_rank",
        )
        for name, ranks_df in (("shapley", shapley_df), ("additive", additive_df))
    )
    correlation = corr("shapley_rank", "additive_rank").over(
        Window.partitionBy(single_partition_key("feature"))
    )
    verdict = when(correlation > AGREEMENT, "agree").when(
        correlation >= PARTIAL_AGREEMENT, "partial"
    )
    return shapley_ranks_df.join(additive_ranks_df, "feature").withColumns(
        {"rank_correlation": correlation, "verdict": verdict.otherwise("disagree")}
    )


def counterfactual_actions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = FLAG_THRESHOLD,
    n_actions: int = 3,
    may_fall: bool = False,
    max_grid_cells: int = MAX_GRID_CELLS,
) -> DataFrame:
    """Find the ``n_actions`` smallest changes that would bring each flagged employee below the threshold.

    Only features marked mutable in the catalog can change, and features such as pay and ratings can only increase
    unless ``may_fall`` is set. Each output row holds the feature values for one counterfactual. The latest snapshot
    is deduplicated to the highest-risk row per employee; rows with a null employee ID are counted and dropped.
    """
    output = JobOutput(spark, output_dir)
    actions_df = _generate_counterfactual_actions(
        data_dir, output, threshold, n_actions, max_grid_cells, may_fall=may_fall
    )
    return output.write("counterfactual_actions", actions_df)


def permitted_actions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = FLAG_THRESHOLD,
    n_actions: int = 3,
    max_grid_cells: int = MAX_GRID_CELLS,
) -> DataFrame:
    """Find the smallest changes within the employer's limits that bring each flagged employee below the threshold.

    The output schema matches ``counterfactual_actions``, but new values are restricted to the allowed values and
    step limits in ``action_limits``. Employees with no feasible action get a single row with a null ``action_no``
    and are counted in the job report.
    """
    output = JobOutput(spark, output_dir)
    limits = read_input(spark, data_dir, "action_limits")
    counterfactuals_df = _generate_counterfactual_actions(
        data_dir, output, threshold, n_actions, max_grid_cells, limits=limits
    )
    actions_df = output.write("permitted_actions", counterfactuals_df)
    counts_df = actions_df.selectExpr(
        "count_if(action_no = 1) AS n_helped",
        "count_if(action_no IS NULL) AS n_beyond_limits",
    )
    output.report("reach", **counts_df.first().asDict())
    return actions_df


def pay_change_effect(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the effect of a pay change in the past year on voluntary exits, at the latest labelled snapshot.

    The regression controls for tenure and performance within each manager and department, and is causal only if
    there are no unobserved confounders. The job report adds the confidence interval and two refutation tests:
    a placebo treatment should show no effect, and a random covariate should leave the estimate unchanged.
    """
    snapshot_df = filter_latest_date(
        materialize(get_consistent_units(read_mart(spark, data_dir))), SNAPSHOT_COL
    )
    employees_df = read_input(spark, data_dir, "employees").select(
        EMPLOYEE_COL, *TEAM, "pay_change_dates"
    )
    window_start = add_months(SNAPSHOT_COL, -PAY_CHANGE_WINDOW_MONTHS)
    window_end = col(SNAPSHOT_COL)
    is_treated = coalesce(
        exists(
            "pay_change_dates", lambda day: (day > window_start) & (day <= window_end)
        ),
        lit(False),
    )
    df = (
        snapshot_df.filter("tenure_months IS NOT NULL")
        .join(employees_df, EMPLOYEE_COL)
        .withColumn("treated", is_treated)
    )
    df, tier_cols = one_hot_encode(
        materialize(df.drop("pay_change_dates")), "performance_tier"
    )
    snapshot_date, n_rows, n_treated, raw_difference = df.selectExpr(
        f"max({SNAPSHOT_COL})",
        "count(*)",
        "count_if(treated)",
        f"avg(IF(treated, int({LABEL_COL}), NULL)) - avg(IF(treated, NULL, int({LABEL_COL})))",
    ).first()

    placebo, noise = (
        xxhash64(lit(seed), lit(salt), EMPLOYEE_COL) / 2.0**64 + 0.5
        for salt in ("placebo", "noise")
    )
    df = df.withColumns({"placebo": placebo * n_rows < n_treated, "noise": noise})
    control_cols = ["tenure_months", *tier_cols]
    regression = WithinTeamRegression(
        df, [LABEL_COL, "treated", "placebo", "noise", *control_cols], TEAM
    )
    effect = regression.effect(LABEL_COL, "treated", control_cols)
    JobOutput(spark, output_dir).report(
        "pay_change_effect",
        **asdict(effect),
        placebo_treatment=asdict(regression.effect(LABEL_COL, "placebo", control_cols)),
        random_control=asdict(
            regression.effect(LABEL_COL, "treated", [*control_cols, "noise"])
        ),
    )
    return create_small_df(
        spark,
        [(snapshot_date, n_rows, n_treated, raw_difference, effect.estimate)],
        "snapshot_date date, n_rows bigint, n_treated bigint, raw_difference double, adjusted_effect double",
    )


def _generate_counterfactual_actions(
    data_dir: str,
    output: JobOutput,
    threshold: float,
    n_actions: int,
    max_grid_cells: int,
    may_fall: bool = False,
    limits: DataFrame | None = None,
) -> DataFrame:
    spark = output.spark
    catalog = read_catalog(spark, data_dir)
    model = read_serving_model(spark, data_dir)
    snapshot_df = filter_latest_date(read_mart(spark, data_dir, catalog), SNAPSHOT_COL)
    output.report(
        "left_out", no_employee_id=snapshot_df.filter(isnull(EMPLOYEE_COL)).count()
    )
    snapshot_df = snapshot_df.filter(isnotnull(EMPLOYEE_COL))
    mutable_cols = catalog.features(is_mutable=True, is_protected=False)
    highest_risk_df = latest(
        score(model, snapshot_df, "exit_probability"),
        [EMPLOYEE_COL],
        ["exit_probability"],
    )
    flagged_df = highest_risk_df.filter(is_flagged("exit_probability", threshold))
    actionable_features = build_actionable_features(
        model, snapshot_df, mutable_cols, may_fall
    )
    if limits is not None:
        actionable_features = apply_action_limits(
            actionable_features, load_action_limits(limits, mutable_cols)
        )
    return generate_counterfactuals(
        flagged_df, model, actionable_features, threshold, n_actions, max_grid_cells
    ).select(
        *SNAPSHOT_KEY_COLS,
        "exit_probability",
        "action_no",
        "n_changes",
        "changed_features",
        *mutable_cols,
        "effort",
        "new_probability",
    )
