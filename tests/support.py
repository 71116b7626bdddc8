"""Shared helpers for building test inputs and comparing results."""

import datetime
import io
import math
from collections.abc import Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorelab.operators import ordering, relational
from scorelab.session import create_small_df
from scorelab.sources.catalog import MART
from scorelab.sources.inputs import SCHEMAS

DEFAULT_DATE = datetime.date(2024, 3, 31)
DEFAULT_TIMESTAMP = datetime.datetime(2025, 6, 1, 12, tzinfo=datetime.UTC)

# All employees, runs and values in the test rows are synthetic.
COLUMN_DEFAULTS = {
    "feature_mart": dict(
        employee_id="E1",
        snapshot_date=DEFAULT_DATE,
        tenure_months=12,
        performance_tier="3",
        compa_ratio=1.0,
        is_critical_role=False,
        successor_count=1,
        age_at_window_close=35,
        gender="F",
        enps=10,
        engagement_score=3.5,
        manager_relationship_score=3.5,
        voluntary_exit_label=False,
    ),
    "model_scores": dict(
        employee_id="E1",
        snapshot_date=DEFAULT_DATE,
        dept_id=1,
        model_name="GBM",
        cohort="hybrid",
        split_name="val",
        scored_at=DEFAULT_TIMESTAMP,
    ),
    "prediction_feed": dict(
        employee_id="E1",
        prediction_date=DEFAULT_TIMESTAMP.date(),
        feed_mode="live",
        proba=[0.1],
        champion_model="GBM",
        champion_cohort="hybrid",
        feature_set_version="v1",
        written_at=DEFAULT_TIMESTAMP,
    ),
    "run_log": dict(
        run_id="r1",
        experiment="x",
        entry_kind="metric",
        entry_key="auc_pr",
        logged_at=DEFAULT_TIMESTAMP,
    ),
    "registry_requests": dict(
        registered_name="m", run_id="r1", requested_at=DEFAULT_TIMESTAMP
    ),
    "schema_dumps": dict(
        mart_name="m",
        dumped_at=DEFAULT_TIMESTAMP,
        ordinal_position=1,
        is_nullable="YES",
    ),
}


def get_table_schema(table: str) -> StructType:
    return (
        MART.schema if table == "feature_mart" else StructType.fromDDL(SCHEMAS[table])
    )


def make_input_df(spark, table: str, rows: Sequence[Mapping]) -> DataFrame:
    """Build a DataFrame for an input table. Omitted columns use `COLUMN_DEFAULTS`, or null if there is no default."""
    schema = get_table_schema(table)
    filled_rows = [{**COLUMN_DEFAULTS.get(table, {}), **row} for row in rows]
    return create_small_df(
        spark, [[row.get(name) for name in schema.names] for row in filled_rows], schema
    )


def write_inputs(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write the given input tables to `data_dir` as Parquet files and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        filled_rows = [{**COLUMN_DEFAULTS.get(table, {}), **row} for row in rows]
        pq.write_table(
            pa.Table.from_pylist(filled_rows, to_arrow_schema(get_table_schema(table))),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def make_catalog_rows() -> list[dict]:
    return [
        {**spec._asdict(), "ordinal_position": i + 1}
        for i, spec in enumerate(MART.columns)
    ]


def make_score_rows(
    labels: Sequence, probabilities: Sequence, first_id: int = 0, **common_fields
) -> list[dict]:
    return [
        dict(
            score_id=score_id,
            employee_id=f"E{score_id}",
            exit_label=None if label is None else bool(label),
            probability=probability,
            **common_fields,
        )
        for score_id, (label, probability) in enumerate(
            zip(labels, probabilities, strict=True), first_id
        )
    ]


def make_scores_df(
    spark, labels: Sequence, probabilities: Sequence, **common_fields
) -> DataFrame:
    return make_input_df(
        spark, "model_scores", make_score_rows(labels, probabilities, **common_fields)
    )


def make_random_mart(n_rows: int, seed: int = 0) -> list[dict]:
    """Generate feature mart rows where low pay and low engagement drive exits, with missing and dirty values."""
    rng = np.random.default_rng(seed)

    def maybe_corrupt(value, *dirty_values):
        return (
            dirty_values[rng.integers(len(dirty_values))]
            if rng.random() < 0.06
            else value
        )

    rows = []
    for i in range(n_rows):
        compa_ratio = round(rng.uniform(0.7, 1.3), 3)
        engagement = round(rng.uniform(1, 5), 2)
        log_odds = -1.5 - 5 * (compa_ratio - 1) - 0.7 * (engagement - 3)
        rows.append(
            dict(
                employee_id=f"E{i:05d}",
                snapshot_date=datetime.date(2024, 3 * (i % 4) + 1, 1),
                tenure_months=maybe_corrupt(int(rng.integers(0, 120)), None, -1),
                performance_tier=maybe_corrupt(str(rng.integers(1, 6)), None, "", " 3"),
                compa_ratio=maybe_corrupt(compa_ratio, None, math.nan, math.inf),
                is_critical_role=maybe_corrupt(bool(rng.random() < 0.2), None),
                successor_count=int(rng.integers(0, 4)),
                age_at_window_close=int(rng.integers(22, 66)),
                gender=maybe_corrupt(
                    str(rng.choice(["M", "F", "NB"])), None, "f", "não"
                ),
                enps=maybe_corrupt(int(rng.integers(-100, 101)), None),
                engagement_score=maybe_corrupt(engagement, None, math.nan),
                manager_relationship_score=maybe_corrupt(
                    round(rng.uniform(1, 5), 2), None
                ),
                voluntary_exit_label=bool(rng.random() < 1 / (1 + math.exp(-log_odds))),
            )
        )
    return rows


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in `data_dir` registered as a view named after the file."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_records(data: DataFrame | pa.Table) -> list[dict]:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected


def _sort_key(row: dict) -> tuple:
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.7e}" if isinstance(value, float) else ""
        for value in row.values()
    ]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same columns and rows, ignoring row order."""
    actual = sorted(to_records(actual), key=_sort_key)
    expected = sorted(to_records(expected), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert _is_close(
            list(actual_row.values()), list(expected_row.values()), tolerance
        ), f"{actual_row} != {expected_row}"


def reference_average_precision(labels, probabilities, weights=None) -> float:
    """Compute step-wise average precision directly from its definition."""
    labels = np.array(labels, float)
    probabilities = np.array(probabilities)
    weights = np.ones(len(labels)) if weights is None else np.array(weights, float)
    total = 0.0
    for threshold in np.unique(probabilities[labels * weights > 0]):
        flagged = weights * (probabilities >= threshold)
        total += (
            (weights * (probabilities == threshold))
            @ labels
            * (flagged @ labels)
            / flagged.sum()
        )
    return total / (weights @ labels) if total else 0.0


def reference_roc_auc(labels, probabilities) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.array(labels, bool)
    probabilities = np.array(probabilities)
    return (
        np.sign(probabilities[labels, None] - probabilities[~labels]).mean() + 1
    ) / 2


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


@contextmanager
def session_settings(spark, settings: Mapping[str, str]):
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def large_scale_plans():
    """Force large-input query plans on small inputs: many key ranges and no row-count-based broadcasts."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "SINGLE_RANGE_ROWS", 0)
        patch.setattr(ordering, "MIN_ROWS_PER_RANGE", 1)
        patch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
        yield


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def holds(condition, row: Mapping) -> bool:
    """Evaluate a tree split condition for a single row."""
    value = row[condition.feature]
    if isinstance(condition.cut, str):
        return condition.if_missing if value is None else value == condition.cut
    return (
        condition.if_missing
        if value is None or not math.isfinite(value)
        else value < condition.cut
    )


def predict_tree(node, row: Mapping) -> float:
    """Traverse the tree for a single row and return the leaf value."""
    while node.condition:
        node = node.yes if holds(node.condition, row) else node.no
    return node.value
