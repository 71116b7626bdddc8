"""Shared job helpers for loading input datasets and registering models."""

from __future__ import annotations

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from scorelab.defaults import FLAG_THRESHOLD, SERVING_COHORT, SERVING_MODEL
from scorelab.models.champion import Champion
from scorelab.models.trees import TreeEnsemble
from scorelab.operators.scores import usable
from scorelab.operators.splits import DatasetSplit, split_by_time
from scorelab.sources.files import StoragePath
from scorelab.sources.inputs import read_input, read_mart
from scorelab.sources.marts import MartSource
from scorelab.sources.outputs import JobOutput
from scorelab.sources.tracking import ModelRegistry, Run, RunStore


def read_split(
    spark: SparkSession,
    data_dir: str,
    source: MartSource = MartSource(),
    output_dir: str | None = None,
) -> DatasetSplit:
    """Read the feature mart, validate it against its data contract and split it 70/15/15 by time.

    ``source`` can specify another mart or a saved split. Records rejected from a CSV export are written to ``output_dir``.
    """
    if source == MartSource():
        return split_by_time(read_mart(spark, data_dir))
    output = JobOutput(spark, output_dir)
    return source.split(source.load(data_dir, output).rows, output)


def read_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the precomputed scores for the validation split, including invalid rows."""
    return read_input(spark, data_dir, "model_scores").filter("split_name = 'val'")


def read_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the precomputed scores for the test split. These must not be used for model selection or tuning."""
    return read_input(spark, data_dir, "model_scores").filter("split_name = 'test'")


def filter_cell(
    scores_df: DataFrame, model_name: str = SERVING_MODEL, cohort: str = SERVING_COHORT
) -> DataFrame:
    """Filter scores to one model/cohort pair (a cell), defaulting to the serving model and cohort."""
    return scores_df.filter(
        (col("model_name") == model_name) & (col("cohort") == cohort)
    )


def read_serving_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the usable validation scores for the serving model and cohort."""
    return usable(filter_cell(read_validation(spark, data_dir)))


def read_serving_model(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    """Load the serving model from the ``champion_trees`` table."""
    return TreeEnsemble.from_frame(read_input(spark, data_dir, "champion_trees"))


def read_champion(
    spark: SparkSession,
    data_dir: str,
    champion_dir: str | None = None,
    threshold: float | None = None,
) -> Champion:
    """Load the champion from ``champion_dir``, or default to the serving model. ``threshold`` overrides its threshold."""
    if champion_dir:
        champion = Champion.load(StoragePath(spark, champion_dir))
    else:
        champion = Champion(
            read_serving_model(spark, data_dir),
            SERVING_MODEL,
            SERVING_COHORT,
            FLAG_THRESHOLD,
        )
    return champion if threshold is None else replace(champion, threshold=threshold)


def fingerprint(df: DataFrame, settings: object) -> str:
    """Return a deterministic run ID by hashing the data and settings. Row order does not affect the result."""
    checksum = df.agg(F.sum(xxhash64(*df.columns).cast("decimal(20)"))).first()[0]
    return hashlib.sha256(repr((checksum, settings)).encode()).hexdigest()[:16]


def register_champion(
    champion: Champion, output: JobOutput, name: str, stage: str = "Production"
) -> int:
    """Log the champion's run, save the model under that run, promote it and return the registered version.

    Promotion happens last so that the registry never references an unsaved model.
    """
    store = RunStore(output)
    registry = ModelRegistry(output)
    run_name = f"{champion.model_name}_{champion.cohort}"
    params = {
        "model": champion.model_name,
        "cohort": champion.cohort,
        **champion.settings,
    }
    test_metrics = {
        f"test_{metric}": value for metric, value in champion.test_metrics.items()
    }
    run = Run(
        run_name,
        params,
        {**champion.val_metrics, **test_metrics},
        f"{champion.run_id}-{run_name}",
    )
    store.log(name, [run])
    champion.save(registry.location_of(run.run_id))
    version = registry.promote(name, run.run_id, store.entries.read(), stage)
    output.report(
        "promotion",
        registered_name=name,
        version=version,
        run_id=run.run_id,
        stage=stage,
    )
    return version
