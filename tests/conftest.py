"""Shared fixtures for the Spark session and test data directories."""

import math
import os
from itertools import product
from pathlib import Path
from random import Random

import pytest

from scorelab.session import build_session
from scorelab.sources.catalog import MART
from scorelab.sources.inputs import SCHEMAS
from scorelab.sources.outputs import JobOutput
from tests.support import large_scale_plans, read_rows, write_inputs

NULLABLE_COLUMNS = {
    "feature_mart": MART.names,
    "employees": [
        "dept_id",
        "gender",
        "birth_date",
        "hire_date",
        "exit_type",
        "annual_salary",
        "pay_change_dates",
    ],
    "survival_scores": ["risk_score", "stay_3m", "stay_6m", "stay_12m"],
}
TABLES_ALLOWING_DUPLICATES = (
    "feature_mart",
    "model_scores",
    "prediction_feed",
    "survival_scores",
    "schema_dumps",
    "run_log",
    "registry_requests",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def output(spark, tmp_path):
    return JobOutput(spark, str(tmp_path / "output"))


@pytest.fixture
def many_ranges():
    with large_scale_plans():
        yield


@pytest.fixture(scope="session")
def rough_data(spark, small_data, tmp_path_factory):
    """Write a dirty copy of the small dataset with injected nulls, non-finite values, duplicates and key skew."""
    data_dir = tmp_path_factory.mktemp("rough")
    rng = Random(7)
    tables = {name: read_rows(small_data, name) for name in ("feature_mart", *SCHEMAS)}
    for name, columns in NULLABLE_COLUMNS.items():
        for row, column in product(tables[name], columns):
            if rng.random() < 0.04:
                is_double = isinstance(row[column], float)
                row[column] = (
                    rng.choice([None, math.nan, math.inf, -math.inf])
                    if is_double
                    else None
                )
    for row in tables["model_scores"]:
        row.update(random_score_perturbation(row["score_id"]))
    for name in TABLES_ALLOWING_DUPLICATES:
        rows = tables[name]
        rows += rng.choices(rows, k=len(rows) // 10) + [rows[3]] * (len(rows) // 2)
        rng.shuffle(rows)
    return write_inputs(data_dir, **tables)


def random_score_perturbation(score_id):
    """Return column overrides that tie a third of the scores and null out a value in some others.

    Seeded by ``score_id`` so that duplicates of a score get the same overrides.
    """
    overrides = [
        {"probability": 0.3},
        {"exit_label": None},
        {"probability": None},
        {"dept_id": None},
        {},
    ]
    return Random(score_id).choices(overrides, weights=[33, 3, 3, 20, 41])[0]
