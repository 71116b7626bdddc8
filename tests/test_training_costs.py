"""Test that training cost per row, pass and task stays bounded without affecting results."""

import weakref
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from scorelab.models import blocks, logistic
from scorelab.models.blocks import MAX_TASK_ROWS, repartition_by_set, split_sets
from scorelab.models.logistic import LogisticSettings, cross_entropy, fit_logistic
from scorelab.models.preparation import TrainingSets
from scorelab.session import materialize
from tests.support import make_input_df, make_random_mart, session_settings


@pytest.fixture(scope="module")
def sets(spark):
    mart_df = make_input_df(spark, "feature_mart", make_random_mart(1_200))
    folds_df = mart_df.withColumn("part", pmod(F.hash("employee_id"), 3))
    return TrainingSets.learn(materialize(folds_df), [[0, 1], [0, 2], [1, 2]])


@pytest.fixture
def short_read_ahead(spark, monkeypatch):
    """Use 100-row blocks and fail any task that buffers more than two blocks plus one Arrow batch."""

    def checked_split_sets(batches, _):
        batch_sizes, n_processed = [], 0
        for set_id, chunk in split_sets(
            (batch_sizes.append(len(batch)) or batch for batch in batches), 100
        ):
            if sum(batch_sizes) - n_processed > 220:
                raise MemoryError(f"{sum(batch_sizes) - n_processed} rows at once")
            n_processed += len(chunk)
            yield set_id, chunk

    monkeypatch.setattr(blocks, "split_sets", checked_split_sets)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        yield


def test_partition_count_rounds_up_to_multiple_of_core_count(spark, sets):
    n_cores = spark.sparkContext.defaultParallelism
    assert (
        repartition_by_set(
            sets.rows, [(n_cores + 1) * MAX_TASK_ROWS]
        ).rdd.getNumPartitions()
        == 2 * n_cores
    )


def test_split_sets_limits_read_ahead():
    table = pa.table(
        {"set_id": np.repeat([0, 2, 3], [503, 1, 496]), "no": np.arange(1_000)}
    )
    batch_sizes = []
    seen_ids = []
    batches = (
        batch_sizes.append(len(batch)) or batch for batch in table.to_batches(10)
    )
    for set_id, chunk in split_sets(batches, 25):
        assert (
            sum(batch_sizes) - len(seen_ids) <= 60
            and len(chunk) <= 25
            and set(chunk["set_id"].to_pylist()) == {set_id}
        )
        seen_ids += chunk["no"].to_pylist()
    assert seen_ids == list(range(1_000))


def test_logistic_fit_does_not_buffer_entire_partition(sets, short_read_ahead):
    assert [model.converged for model in fit_logistic(sets).values()] == [True] * 6


def test_split_sets_yields_chunk_as_soon_as_batch_crosses_boundary():
    table = pa.table({"set_id": np.repeat([0, 1], [103, 50])})
    batch_sizes = []
    chunk_sizes = []
    for _, chunk in split_sets(
        (batch_sizes.append(len(batch)) or batch for batch in table.to_batches(10)), 25
    ):
        assert sum(batch_sizes) - sum(chunk_sizes) <= 35
        chunk_sizes.append(len(chunk))
    assert chunk_sizes == [25, 25, 25, 25, 3, 25, 25]


def test_logistic_fit_bounds_design_matrix_size_and_uses_all_rows(
    spark, sets, monkeypatch
):
    def bounded_cross_entropy(design, target, weight, coefficients):
        if len(target) > 20_000:
            raise MemoryError(f"{len(target)} rows at once")
        return cross_entropy(design, target, weight, coefficients)

    expected = fit_logistic(sets)
    monkeypatch.setattr(logistic, "cross_entropy", bounded_cross_entropy)
    # Replicating each row 100 times and scaling the penalty by 100 leaves the optimum unchanged.
    replicated_sets = replace(sets, rows=sets.rows.crossJoin(spark.range(100)))
    actual = fit_logistic(
        replicated_sets, settings=LogisticSettings(inverse_penalty=0.01)
    )
    for key, model in expected.items():
        assert actual[key].odds_ratios() == pytest.approx(model.odds_ratios(), rel=1e-9)
