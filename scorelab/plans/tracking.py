"""Jobs that maintain the experiment store and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelab.operators.runs import build_leaderboard, split_into_time_batches
from scorelab.sources.inputs import read_input
from scorelab.sources.outputs import JobOutput
from scorelab.sources.tracking import ModelRegistry, RunStore


def run_log_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = 2,
) -> DataFrame:
    """Append the run log to the experiment store in batches, and return the entry counts per run.

    Appends are idempotent: each entry is stored, or rejected with a reason, exactly once even if it is resubmitted.
    """
    store = RunStore(JobOutput(spark, output_dir))
    for batch_df in split_into_time_batches(
        read_input(spark, data_dir, "run_log"), "logged_at", n_batches
    ):
        store.append(batch_df)
    return store.counts()


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a leaderboard of each experiment's runs, ranked by average precision."""
    return build_leaderboard(read_input(spark, data_dir, "run_log"))


def registry_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = 1,
) -> DataFrame:
    """Process new registration requests and return all model versions, marking the current one per name and stage.

    Requests for an unknown run or stage are quarantined and do not consume a version number.
    """
    registry = ModelRegistry(JobOutput(spark, output_dir))
    run_log_df = read_input(spark, data_dir, "run_log")
    for batch_df in split_into_time_batches(
        read_input(spark, data_dir, "registry_requests"), "requested_at", n_batches
    ):
        registry.register(batch_df, run_log_df)
    return registry.versions()
