"""Tests for resampling sources to target mixture weights."""

from collections import Counter, defaultdict

import pytest

from scorelab.llm import mixing
from scorelab.llm.jobs import mix_sources
from scorelab.llm.mixing import SourceMix
from tests.llm.corpus import documents
from tests.support import physical_plan, read_rows, to_records


def reference_targets(sizes, weights, budget, max_epochs):
    """Compute per-source targets, repeatedly capping sources at `max_epochs` and redistributing the excess."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def group_by_source(df):
    groups = defaultdict(list)
    for row in to_records(df):
        groups[row["source"]].append(row)
    return groups


def test_mix_sources_meets_redistributed_targets_within_half_a_document(
    spark, medium_data
):
    sizes = Counter()
    for doc in read_rows(medium_data, "documents"):
        sizes[doc["source"]] += len(doc["text"].encode().split())
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = reference_targets(sizes, weights, 1.5, 2)
    mixed_df = mix_sources(spark, medium_data)
    assert "Python" not in physical_plan(mixed_df) and "Arrow" not in physical_plan(
        mixed_df
    )
    for source, rows in group_by_source(mixed_df).items():
        assert (rows[0]["source_size"], rows[0]["target"]) == pytest.approx(
            (sizes[source], targets.pop(source))
        )
        assert (
            abs(sum(row["taken"] for row in rows) - rows[0]["target"])
            <= max(row["size"] for row in rows) / 2
        )
        assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
    assert not targets


def test_refined_thresholds_match_full_sort_and_samples_are_nested(
    spark, many_ranges, monkeypatch
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    docs = documents(spark, ["one two"] * 400, sources=["hot"] * 400)
    for budget in (0.25, 0.6):
        mix = SourceMix.plan(docs, {"hot": 1}, budget)
        ids_in_draw_order = [row.doc_id for row in mix.sizes.orderBy("draw").collect()]
        assert {row.doc_id for row in mix.apply(docs).collect()} == set(
            ids_in_draw_order[: round(400 * budget)]
        )


def test_positional_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["é", None, "Z", "a", "empty", "empty"]
    docs = documents(
        spark, ["w " * 100] * 4 + [None, " "], [1, None, 1, 2, 3, 3], sources=sources
    )
    groups = group_by_source(
        SourceMix.plan(docs, (1, 2, 9, 3, 4), budget=0.5).decisions()
    )
    targets = {source: rows[0]["target"] for source, rows in groups.items()}
    assert targets == pytest.approx({"Z": 20, "a": 40, "empty": 0, "é": 60, None: 80})
    assert [
        groups[source][0]["copies"] for source in ("Z", "a", "empty", "é", None)
    ] == [0, 0, 0, 1, 1]


def test_upsamples_rows_to_max_epochs_and_drops_unweighted_sources(spark):
    docs = documents(
        spark, ["a b", "c d", "e f " * 50_000], sources=["web", None, "junk"]
    )
    mixed_df = SourceMix.plan(docs, {"web": 3, None: 1}, budget=9, max_epochs=3).apply(
        docs
    )
    assert Counter(mixed_df.collect()) == Counter(docs.limit(2).collect() * 3)


@pytest.mark.parametrize("arguments", [([], 1), ([-1], 1), ([1], -1), ([1], 1, 0)])
def test_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        SourceMix.plan(documents(spark, ["a"]), *arguments)
