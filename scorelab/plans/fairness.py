"""Fairness audit and bias mitigation jobs that measure and reduce the serving model's protected group disparities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat_ws, floor, row_number

from scorelab.defaults import EMPLOYEE_COL, FLAG_THRESHOLD, LABEL_COL, SNAPSHOT_KEY_COLS
from scorelab.functions.numeric import round_for_comparison
from scorelab.functions.probability import TierThresholds
from scorelab.models.boosting import BoostedFit, BoostingSettings, fit_boosted
from scorelab.models.cells import score_cells
from scorelab.models.champion import save_model
from scorelab.models.classifier import Classifier
from scorelab.models.equalized_odds import MAX_GROUPS, RATE_TOLERANCE, EqualizedOdds
from scorelab.models.preparation import TrainingSets
from scorelab.operators.calibration import reliability_table
from scorelab.operators.correlation import discretize, mutual_information
from scorelab.operators.fairness import (
    GROUP,
    MIN_EVALUATED_GROUP_SIZE,
    suppress_small_groups,
    unpivot_attributes,
    decision_bins,
    compute_disparities,
    group_measures,
    to_group_name,
    group_sizes,
    odds_gaps,
    protected_groups,
    tier_impact,
    top_share_impact,
    with_protected_groups,
)
from scorelab.operators.quality import require_no_failures
from scorelab.operators.ranking import ranking_metrics
from scorelab.operators.weights import with_reweighing_weights
from scorelab.plans.common import read_serving_validation_scores, read_split
from scorelab.session import materialize, create_small_df
from scorelab.sources.catalog import FEATURES, MART, NUMERIC_FEATURES
from scorelab.sources.inputs import read_input
from scorelab.sources.outputs import JobOutput


def _read_audit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_protected_groups(
        read_serving_validation_scores(spark, data_dir),
        read_input(spark, data_dir, "employees"),
    )


def compound_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by gender, age band, tenure band and their intersection, and flag groups too small to evaluate."""
    return group_sizes(_read_audit_scores(spark, data_dir))


def fairness_group_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = FLAG_THRESHOLD,
) -> DataFrame:
    """Compute selection rate, error rates and calibration per protected group, and write reliability tables."""
    bins_df = materialize(
        decision_bins(
            unpivot_attributes(_read_audit_scores(spark, data_dir)), GROUP, threshold
        )
    )
    group_metrics_df = suppress_small_groups(group_measures(bins_df, GROUP))
    eligible_bins_df = bins_df.join(
        group_metrics_df.filter("is_sufficient"), list(GROUP), "semi"
    )
    JobOutput(spark, output_dir).write(
        "group_reliability", reliability_table(eligible_bins_df, GROUP)
    )
    return group_metrics_df


def fairness_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = FLAG_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Compute disparities between protected groups and check them against fixed limits.

    If ``strict`` is set, any violation fails the job.
    """
    bins_df = decision_bins(
        unpivot_attributes(_read_audit_scores(spark, data_dir)), GROUP, threshold
    )
    disparities_df = compute_disparities(
        suppress_small_groups(group_measures(bins_df, GROUP))
    )
    if strict:
        require_no_failures(
            disparities_df.filter("NOT passed"),
            concat_ws(" ", "attribute_name", "metric"),
            "limits are broken",
        )
    return disparities_df


def four_fifths_top_k(
    spark: SparkSession, data_dir: str, *, top_share: float = 0.1
) -> DataFrame:
    """Apply the four-fifths rule to each protected group's selection rate in the highest-risk ``top_share`` of rows."""
    return top_share_impact(_read_audit_scores(spark, data_dir), top_share)


def intervention_tier_audit(
    spark: SparkSession, data_dir: str, *, cuts: TierThresholds = TierThresholds()
) -> DataFrame:
    """Apply the four-fifths rule to each protected group's assignment rate for each intervention tier."""
    return tier_impact(_read_audit_scores(spark, data_dir), cuts)


def proxy_feature_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features and ``dept_id`` by their mutual information with each protected column."""
    departments_df = read_input(spark, data_dir, "employees").select(
        EMPLOYEE_COL, "dept_id"
    )
    train = discretize(
        read_split(spark, data_dir).part("train").select(EMPLOYEE_COL, *FEATURES),
        NUMERIC_FEATURES,
    )
    categorical_df = train.join(departments_df, EMPLOYEE_COL, "left").select(
        *FEATURES, col("dept_id").cast("string")
    )
    mutual_info_df = mutual_information(
        categorical_df, MART.features(is_protected=True)
    )
    rank_window = Window.partitionBy("target").orderBy(
        round_for_comparison("mutual_information").desc(), "feature"
    )
    return mutual_info_df.withColumn(
        "proxy_rank", row_number().over(rank_window)
    ).selectExpr(
        "target AS protected_column",
        "feature",
        "mutual_information",
        "proxy_rank",
        "proxy_rank <= 5 AS is_top_five",
    )


def reweighing_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training sample weights that make the exit label independent of gender."""
    train = (
        read_split(spark, data_dir)
        .part("train")
        .withColumn("group_name", to_group_name("gender"))
    )
    weighted_df = with_reweighing_weights(train, "group_name")
    return weighted_df.select(
        *SNAPSHOT_KEY_COLS,
        "group_name",
        col(LABEL_COL).alias("actual_exit"),
        "sample_weight",
    )


def reweighed_model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = FLAG_THRESHOLD,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit boosted trees with and without reweighing, and audit both by gender on the validation set."""
    rows = read_split(spark, data_dir).rows.withColumn(
        "group_name", to_group_name("gender")
    )
    output = JobOutput(spark, output_dir)
    scores_df = _write_validation_scores(
        _fit_variants(rows.filter("split_name = 'train'"), output, settings),
        rows,
        output,
    )
    overall_df = ranking_metrics(scores_df, ["variant"]).selectExpr(
        "variant", "auc_pr AS overall_auc_pr"
    )
    return _compute_eligible_group_metrics(scores_df, threshold).join(
        overall_df, "variant"
    )


def equalized_odds_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = FLAG_THRESHOLD,
    tolerance: float = RATE_TOLERANCE,
    max_groups: int = MAX_GROUPS,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit baseline, reweighed and equalized-odds boosted trees, and compare their accuracy and fairness.

    Groups are intersections of gender, age band and tenure band. Returns one row per variant with its validation
    metrics and group disparities, and saves the models and per-group metrics. Sample weights cannot guarantee
    the constraint, so each row also reports the largest group error rate deviation on the training set
    (``train_violation``) and whether it is within the tolerance (``constraint_met``).
    """
    output = JobOutput(spark, output_dir)
    group_exprs = protected_groups(
        col("gender"), col("age_at_window_close"), floor(col("tenure_months") / 12)
    )
    rows = read_split(spark, data_dir).rows.withColumn(
        "group_name", group_exprs["compound"]
    )
    train = rows.filter("split_name = 'train'")
    constraint = EqualizedOdds(train, "group_name", threshold, tolerance, max_groups)
    models = _fit_variants(train, output, settings, constraint)
    scores_df = _write_validation_scores(models, rows, output)
    group_metrics_df = output.write(
        "group_measures", _compute_eligible_group_metrics(scores_df, threshold)
    )
    overall_df = group_measures(
        decision_bins(scores_df, ["variant"], threshold), ["variant"]
    )
    ranking_df = ranking_metrics(scores_df, ["variant"]).select(
        "variant", "auc_pr", "auc_roc", "brier"
    )
    violations = [
        (variant, constraint.largest_violation(model, train))
        for variant, model in models.items()
    ]
    violations_df = create_small_df(
        spark, violations, "variant string, train_violation double"
    )
    violations_df = violations_df.withColumn(
        "constraint_met", col("train_violation") <= tolerance
    )
    return (
        ranking_df.join(overall_df, "variant")
        .join(odds_gaps(group_metrics_df, ["variant"]), "variant")
        .join(violations_df, "variant")
    )


def _fit_variants(
    train: DataFrame,
    output: JobOutput,
    settings: BoostingSettings,
    constraint: EqualizedOdds | None = None,
) -> dict[str, Classifier]:
    """Fit the model variants in shared passes over the data and save them. Reweighing uses ``group_name``."""
    training_sets = TrainingSets.learn(with_reweighing_weights(train, "group_name"))
    fit_specs = {
        "baseline": BoostedFit(settings=settings, weighted=False),
        "reweighed": BoostedFit(settings=settings),
    }
    if constraint:
        fit_specs["equalized_odds"] = BoostedFit(
            settings=settings, constraint=constraint, weighted=False
        )
    stratum = constraint.stratum() if constraint else None
    models = dict(
        zip(
            fit_specs,
            fit_boosted(
                training_sets, list(fit_specs.values()), col("sample_weight"), stratum
            ),
            strict=True,
        )
    )
    for variant, model in models.items():
        save_model(model, output.location / f"GBM_{variant}")
    return models


def _write_validation_scores(
    models: dict[str, Classifier], rows: DataFrame, output: JobOutput
) -> DataFrame:
    models_by_key = {(variant,): model for variant, model in models.items()}
    val_df = rows.filter("split_name = 'val'")
    return output.write(
        "val_scores",
        score_cells(
            models_by_key, val_df, ["variant"], [*SNAPSHOT_KEY_COLS, "group_name"]
        ),
    )


def _compute_eligible_group_metrics(
    scores_df: DataFrame,
    threshold: float,
    by: Sequence[str] = ("variant", "group_name"),
) -> DataFrame:
    return group_measures(decision_bins(scores_df, by, threshold), by).filter(
        col("n_rows") >= MIN_EVALUATED_GROUP_SIZE
    )
