"""Tests that score audits aggregate in bounded-size partitions, regardless of input partitioning."""

import re

import pytest

from scorelab.operators import relational
from scorelab.operators.quality import check_holdout_overlap, find_misaligned_units
from tests.support import physical_plan


@pytest.fixture
def scores(spark, monkeypatch):
    """Return 101 scores, each duplicated, in one partition, and set two rows per aggregation task.

    Employee 50 appears in only one cohort.
    """
    monkeypatch.setattr(relational, "ROWS_PER_AGGREGATION", 2)
    return spark.range(0, 202, 1, 1).selectExpr(
        "id DIV 2 AS score_id",
        "string(id DIV 4) AS employee_id",
        "DATE'2024-03-31' AS snapshot_date",
        "'LR' AS model_name",
        "IF(id % 4 < 2, 'hybrid', 'hris_only') AS cohort",
        "'val' AS split_name",
    )


def test_alignment_check_scales_partitions_with_row_count(scores):
    misaligned_df = find_misaligned_units(scores)
    assert re.search(r"hashpartitioning\(.*, 101\)", physical_plan(misaligned_df))
    assert [
        (row.employee_id, row.n_hris_only, row.n_hybrid)
        for row in misaligned_df.collect()
    ] == [("50", 0, 1)]


def test_holdout_check_scales_partitions_with_row_count(scores):
    overlap_df = check_holdout_overlap(scores)
    assert re.search(r"hashpartitioning\(.*, 101\)", physical_plan(overlap_df))
    counts = {row.cohort: (row.n_val, row.n_lost_units) for row in overlap_df.collect()}
    assert counts == {"hybrid": (51, 0), "hris_only": (50, 1)}
