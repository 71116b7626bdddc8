"""Experiment tracking store and model registry, backed by append-only tables with idempotent writes."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any
from urllib.parse import quote_plus, unquote_plus

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    current_timestamp,
    desc,
    expr,
    lit,
    lower,
    xxhash64,
)

from scorelab.errors import QualityGateError
from scorelab.operators.runs import (
    assign_next_versions,
    validate_log_entries,
    validate_registry_requests,
    with_current_flag,
)
from scorelab.session import run_concurrently, materialize, create_small_df
from scorelab.sources.files import StoragePath
from scorelab.sources.outputs import JobOutput


@dataclass(frozen=True)
class Run:
    """A training run and its named artifacts. Logging the same ``run_id`` and key again is a no-op."""

    name: str
    params: Mapping[str, Any]
    metrics: Mapping[str, float | None]
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    attachments: Mapping[str, bytes] = field(default_factory=dict)


class RunStore:
    """Store for the parameters, metrics and artifacts of training runs. Invalid entries are quarantined."""

    def __init__(self, output: JobOutput) -> None:
        self.spark = output.spark
        self._files = output.location / "run_files"
        self.entries = output.table("run_entries")
        self.rejected = output.table("rejected_run_entries")

    def append(self, entries: DataFrame) -> None:
        """Validate and append a batch of log entries, deduplicating on ``entry_id``."""
        validated_df = materialize(validate_log_entries(entries))
        run_concurrently(
            self.spark,
            partial(
                self.entries.append_unseen,
                validated_df.filter("reason IS NULL").drop("reason"),
                ["entry_id"],
            ),
            partial(
                self.rejected.append_unseen,
                validated_df.filter("reason IS NOT NULL"),
                ["entry_id"],
            ),
        )

    def log(self, experiment: str, runs: Sequence[Run]) -> None:
        """Log each run's artifacts, parameters and metrics, skipping ``None`` values."""
        for run in runs:
            for name, content in run.attachments.items():
                self.attach(run.run_id, name, content)
        rows = [
            (run.run_id, experiment, run.name, kind, key, str(value))
            for run in runs
            for kind, entries in (("param", run.params), ("metric", run.metrics))
            for key, value in entries.items()
            if value is not None
        ]
        columns = (
            "run_id",
            "experiment",
            "run_name",
            "entry_kind",
            "entry_key",
            "entry_value",
        )
        entries = create_small_df(
            self.spark, rows, ", ".join(f"{name} string" for name in columns)
        )
        entry_id = xxhash64("run_id", "entry_kind", "entry_key")
        self.append(
            entries.select(
                entry_id.alias("entry_id"), "*", current_timestamp().alias("logged_at")
            )
        )

    def attach(self, run_id: str, name: str, content: bytes) -> None:
        """Save a small file as a run artifact, unless one with that name already exists."""
        if not self._file(run_id, name).exists():
            self._file(run_id, name).write_bytes(content)

    def attachments(self, run_id: str) -> list[str]:
        """List the names of a run's artifacts."""
        file_names = (self._files / _run_folder(run_id)).names()
        return [
            unquote_plus(name.removeprefix("file-"))
            for name in file_names
            if name.startswith("file-")
        ]

    def read_attachment(self, run_id: str, name: str) -> bytes:
        return self._file(run_id, name).read_bytes()

    def _file(self, run_id: str, name: str) -> StoragePath:
        return self._files / _run_folder(run_id) / f"file-{quote_plus(name)}"

    def counts(self) -> DataFrame:
        """Count the stored parameters, stored metrics and rejected entries per run."""
        entries_df = self.entries.read().select("run_id", "entry_kind")
        return (
            entries_df.union(self.rejected.read().select("run_id", lit("rejected")))
            .groupBy("run_id")
            .agg(
                expr("count_if(entry_kind = 'param') AS n_params"),
                expr("count_if(entry_kind = 'metric') AS n_metrics"),
                expr("count_if(entry_kind = 'rejected') AS n_rejected"),
            )
        )


class ModelRegistry:
    """Registry of named, versioned models, with each version assigned to one stage."""

    def __init__(self, output: JobOutput) -> None:
        self.spark = output.spark
        self._models = output.location / "registered_models"
        self.registered = output.table("model_versions")
        self.rejected = output.table("rejected_requests")

    def register(self, requests: DataFrame, runs: DataFrame) -> None:
        """Register each valid new request as the next version of its model; ``runs`` lists the known runs."""
        validated_df = materialize(
            self.registered.unseen(
                validate_registry_requests(requests, runs), ["request_id"]
            )
        )
        existing_df = self.registered.read() if self.registered.exists() else None
        run_concurrently(
            self.spark,
            lambda: self.registered.write(
                assign_next_versions(
                    validated_df.filter("reason IS NULL"), existing_df
                ),
                "append",
            ),
            partial(
                self.rejected.append_unseen,
                validated_df.filter("reason IS NOT NULL"),
                ["request_id"],
            ),
        )

    def promote(
        self, name: str, run_id: str, runs: DataFrame, stage: str = "Production"
    ) -> int:
        """Register a run's model in ``stage`` and return its version.

        Promoting the run that is already current in the stage is a no-op. Any other run gets a new version, even
        if it was served before, so roll back by promoting the earlier run again.
        """
        current = self.current(name, stage)
        if current and current.run_id == run_id:
            return current.model_version
        columns = ("registered_name", "run_id", "target_stage")
        request_df = create_small_df(
            self.spark,
            [(name, run_id, stage)],
            ", ".join(f"{c} string" for c in columns),
        )
        request_id = xxhash64(*columns, lit(current.model_version if current else 0))
        request_df = request_df.withColumns(
            {"request_id": request_id, "requested_at": current_timestamp()}
        )
        self.register(request_df, runs)
        version = self.registered.read().join(request_df, "request_id", "semi").first()
        if version is None:
            reason = (
                self.rejected.read()
                .join(request_df, "request_id", "semi")
                .first()
                .reason
            )
            raise QualityGateError(
                f"run {run_id} was not registered as {name}: {reason}"
            )
        return version.model_version

    def versions(self) -> DataFrame:
        """Return all versions, with ``is_current`` marking the current one for each model name and stage."""
        return with_current_flag(self.registered.read())

    def location_of(self, run_id: str) -> StoragePath:
        """Return the path where a run's champion model must be saved before promotion."""
        return self._models / _run_folder(run_id)

    def current(self, name: str, stage: str = "Production") -> Row | None:
        """Return the current version for a model name and stage, or ``None`` if there is none."""
        if not self.registered.exists():
            return None
        in_stage = lower("stage_name") == stage.strip().lower()
        versions_df = self.registered.read().filter(
            (col("registered_name") == name) & in_stage
        )
        return versions_df.orderBy(desc("model_version")).first()

    def served_version(self, name: str, stage: str = "Production") -> Row:
        """Like :meth:`current`, but raises :class:`LookupError` if the stage is empty."""
        current = self.current(name, stage)
        if current is None:
            raise LookupError(f"no version of {name} is in stage {stage}")
        return current

    def serving(self, name: str, stage: str = "Production") -> StoragePath:
        """Return the path of the champion model currently served for a model name and stage."""
        return self.location_of(self.served_version(name, stage).run_id)


def _run_folder(run_id: str) -> str:
    return f"run-{quote_plus(run_id)}"
