"""Jobs that fit exit models on the train split."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, when

from scorelab.defaults import (
    COHORTS,
    FLAG_THRESHOLD,
    LABEL_COL,
    SERVING_COHORT,
    SERVING_MODEL,
    SNAPSHOT_KEY_COLS,
)
from scorelab.functions.numeric import share
from scorelab.models.additive import AdditiveSettings, fit_additive
from scorelab.models.boosting import BoostedFit, BoostingSettings, fit_boosted
from scorelab.models.cells import fit_cells, score_cells
from scorelab.models.champion import Champion, save_model
from scorelab.models.classifier import score
from scorelab.models.logistic import LogisticSettings, fit_logistic
from scorelab.models.preparation import TrainingSets
from scorelab.models.validation import learning_curves, staged_log_loss
from scorelab.operators.ordering import with_row_number
from scorelab.operators.ranking import (
    compute_comparison_metrics,
    precision_recall_points,
    ranking_metrics,
    with_skill_ratio,
)
from scorelab.operators.scores import require_sane_scores
from scorelab.plans.common import read_split
from scorelab.session import run_concurrently, materialize, create_small_df
from scorelab.sources.marts import MartSource
from scorelab.sources.outputs import JobOutput

# Thresholds on the absolute difference in average precision between encodings, used to assign the verdict.
NEGLIGIBLE_GAP = 0.010
CAVEAT_GAP = 0.020


def baseline_risk_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: MartSource = MartSource(),
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit boosted trees on all features and rank the mart's rows by exit risk.

    Also writes the validation learning curve and, for the test split, the precision-recall curve, the ten
    highest-risk rows and a report comparing the model with a random baseline.
    """
    split = read_split(spark, data_dir, source, output_dir)
    output = JobOutput(spark, output_dir)
    (model,) = fit_boosted(
        TrainingSets.learn(split.part("train")), [BoostedFit(settings=settings)]
    )
    scored_df = materialize(
        score_cells(
            {(): model}, split.rows, by=(), keep=[*SNAPSHOT_KEY_COLS, "split_name"]
        )
    )
    test_df = scored_df.filter("split_name = 'test'")
    order_cols = ["probability", *SNAPSHOT_KEY_COLS]
    test_metrics, top_ten_df, ranked_df, *_ = run_concurrently(
        spark,
        lambda: with_skill_ratio(ranking_metrics(test_df, [])).first(),
        lambda: output.write(
            "top_ten", test_df.orderBy(*map(desc, order_cols)).limit(10)
        ),
        lambda: with_row_number(
            scored_df, [], order_cols, "risk_rank", descending=True, n_rows=split.size()
        ),
        lambda: output.write(
            "val_learning_curve",
            learning_curves(split.part("val"), split.size("val"), [model]),
        ),
        lambda: output.write(
            "test_precision_recall", precision_recall_points(test_df, [])
        ),
    )
    output.report(
        "test_metrics",
        **test_metrics.asDict(),
        top_ten_exit_share=top_ten_df.agg(share("exit_label")).first()[0],
    )
    return ranked_df.selectExpr(
        *SNAPSHOT_KEY_COLS,
        "split_name",
        "exit_label AS actual_exit",
        "probability AS exit_probability",
        "risk_rank",
    )


def logistic_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: MartSource = MartSource(),
    settings: LogisticSettings = LogisticSettings(),
) -> DataFrame:
    """Fit and save a class-balanced logistic regression per cohort, and return the odds ratios."""
    output = JobOutput(spark, output_dir)
    train_df = read_split(spark, data_dir, source, output_dir).part("train")
    models = fit_logistic(TrainingSets.learn(train_df), COHORTS, settings)
    odds_ratios = []
    for (_, cohort), model in models.items():
        save_model(model, output.location / f"LR_{cohort}")
        output.report(
            f"convergence_{cohort}",
            converged=model.converged,
            n_iterations=model.n_iterations,
        )
        odds_ratios += [(cohort, *term) for term in model.odds_ratios().items()]
    return create_small_df(
        spark, odds_ratios, "cohort string, term string, odds_ratio double"
    )


def boosted_trees_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: MartSource = MartSource(),
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit and save boosted trees per cohort, and return train log loss and validation AUC-PR per boosting round."""
    split = read_split(spark, data_dir, source, output_dir)
    output = JobOutput(spark, output_dir)
    models = fit_boosted(
        TrainingSets.learn(split.part("train")),
        [BoostedFit(c, settings) for c in COHORTS],
    )
    for cohort, model in zip(COHORTS, models, strict=True):
        save_model(model, output.location / f"GBM_{cohort}")
    train_loss_df = staged_log_loss(split.part("train"), models)
    val_curves_df = learning_curves(split.part("val"), split.size("val"), models)
    return train_loss_df.join(val_curves_df, ["model_no", "n_trees"], "left").select(
        lit(list(COHORTS))[col("model_no")].alias("cohort"),
        col("n_trees").cast("int").alias("round_no"),
        *(
            lit(split.size(name)).cast("bigint").alias(f"n_{name}")
            for name in ("train", "val")
        ),
        col("log_loss").alias("train_log_loss"),
        col("auc_pr").alias("val_auc_pr"),
    )


def additive_shape_functions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: MartSource = MartSource(),
    settings: AdditiveSettings = AdditiveSettings(),
) -> DataFrame:
    """Fit and save the additive model, and return each feature's log-odds contribution per bin."""
    train_df = read_split(spark, data_dir, source, output_dir).part("train")
    model = fit_additive(TrainingSets.learn(train_df), "hybrid", settings)
    save_model(model, JobOutput(spark, output_dir).location / "EBM_hybrid")
    rows = []
    for term in model.main_effects:
        (bins,) = term.axes
        if bins.levels is None:
            bin_specs = [
                (lower, upper, None)
                for lower, upper in zip([-math.inf, *bins.cuts], [*bins.cuts, math.inf])
            ]
        else:
            bin_specs = [(None, None, level) for level in bins.levels]
        rows += [
            (bins.feature, i, *spec, term.n_train[i], term.effects[i])
            for i, spec in enumerate(bin_specs)
        ]
    return create_small_df(
        spark,
        rows,
        "feature string, bin_no int, lower_edge double, upper_edge double, level_text string, "
        "n_train bigint, effect double",
    )


def additive_encoding_sensitivity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: MartSource = MartSource(),
) -> DataFrame:
    """Compare the additive model's validation AUC-PR under native and one-hot categorical encoding."""
    split = read_split(spark, data_dir, source, output_dir)
    training_sets = TrainingSets.learn(split.part("train"))
    variants = [
        (cohort, encoding) for cohort in COHORTS for encoding in ("native", "onehot")
    ]
    fit_tasks = [
        partial(
            fit_additive,
            training_sets,
            c,
            AdditiveSettings(one_hot=encoding == "onehot"),
        )
        for c, encoding in variants
    ]
    group_cols = ["cohort", "encoding"]
    scored_df = materialize(
        score_cells(
            dict(zip(variants, run_concurrently(spark, *fit_tasks))),
            split.part("val"),
            group_cols,
        )
    )
    metrics_df = JobOutput(spark, output_dir).write(
        "encoding_metrics",
        compute_comparison_metrics(scored_df, group_cols, tie_break=SNAPSHOT_KEY_COLS),
    )
    pivoted_df = (
        metrics_df.groupBy("cohort", "n_rows", "base_rate")
        .pivot("encoding", ["native", "onehot"])
        .max("auc_pr")
    )
    abs_delta = F.abs("delta")
    verdict = (
        when(abs_delta < NEGLIGIBLE_GAP, "negligible")
        .when(abs_delta > CAVEAT_GAP, "caveat")
        .otherwise("borderline")
    )
    return (
        pivoted_df.withColumn("delta", expr("native - onehot"))
        .withColumn("verdict", verdict)
        .withColumnsRenamed({"native": "native_auc_pr", "onehot": "onehot_auc_pr"})
    )


def score_all_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: MartSource = MartSource(),
) -> DataFrame:
    """Fit all six model/cohort combinations and write their validation scores to one table for later evaluation."""
    split = read_split(spark, data_dir, source, output_dir)
    table = JobOutput(spark, output_dir).table("val_scores")
    models = fit_cells(TrainingSets.learn(split.part("train")))
    table.write(score_cells(models, split.part("val")), check=require_sane_scores)
    return table.read()


def champion_save_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: MartSource = MartSource(),
    threshold: float = FLAG_THRESHOLD,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit, save and reload a champion model, and return test scores from before and after the round trip."""
    split = read_split(spark, data_dir, source, output_dir)
    model_path = JobOutput(spark, output_dir).location / "champion"
    (model,) = fit_boosted(
        TrainingSets.learn(split.part("train")), [BoostedFit(SERVING_COHORT, settings)]
    )
    holdout_df = materialize(
        score(model, split.part("val", "test")).withColumnRenamed(
            LABEL_COL, "exit_label"
        )
    )
    metrics = {
        f"{row.split_name}_metrics": row.asDict()
        for row in ranking_metrics(holdout_df, ["split_name"]).collect()
    }
    Champion(
        model, SERVING_MODEL, SERVING_COHORT, threshold, settings.seed, **metrics
    ).save(model_path)

    loaded_champion = Champion.load(model_path)
    return loaded_champion.decide(
        holdout_df.filter("split_name = 'test'"), "loaded_probability"
    ).select(
        *SNAPSHOT_KEY_COLS,
        col("exit_label").alias("actual_exit"),
        lit(float(loaded_champion.threshold)).alias("threshold"),
        col("probability").alias("fitted_probability"),
        "loaded_probability",
        "flagged",
    )
