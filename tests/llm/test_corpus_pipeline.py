"""Tests for the pipeline stages from raw documents to token IDs."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from scorelab.llm.byte_bpe import ByteBpe
from scorelab.llm.jobs import BYTE_VOCABULARY
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = [random_text(seed, 100) for seed in range(20)]
    texts = [
        *clean_texts,
        None,
        "1 2 3",
        clean_texts[0].replace(" ", "  "),
        clean_texts[1].upper(),
    ]
    sources = ["a"] * 10 + ["b"] * 10 + ["a"] * 4
    documents(spark, texts, langs=["xx"] * 23 + [None], sources=sources).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))

    language_filtered, exact_deduped, near_deduped, mixed, tokenized = (
        Counter(pq.read_table(tmp_path / "stages" / name)["doc_id"].to_pylist())
        for name in STAGE_NAMES
    )
    assert language_filtered == Counter([*range(20), 22, 23])
    assert exact_deduped == language_filtered - Counter(
        [0]
    ) and near_deduped == exact_deduped - Counter([23])
    assert mixed == tokenized == near_deduped + Counter([*range(1, 10), 22])
    decoded = encoded_df.select(
        "doc_id", ByteBpe.load(BYTE_VOCABULARY).decode().cast("string")
    ).collect()
    assert all(texts[doc_id] == text for doc_id, text in decoded)


def test_run_resumes_from_failed_stage_and_rejects_changed_input(
    spark, tmp_path, monkeypatch
):
    def run_with_filters(first_filter, second_filter):
        def make_stage(condition):
            return lambda spark, docs, sf_dir: docs.filter(condition)

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [
                ("first", make_stage(first_filter)),
                ("second", make_stage(second_filter)),
            ],
        )
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))

    docs = documents(spark, ["a", "b", "c"])
    failing_filter = "assert_true(doc_id < 0, 'stopped') IS NULL"
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(Exception, match="stopped"):
        run_with_filters("doc_id > 0", failing_filter)
    assert [
        row.text for row in run_with_filters(failing_filter, "doc_id < 2").collect()
    ] == ["b"]

    docs.write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(ValueError, match="other input files"):
        run_with_filters("true", "true")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=STAGE_NAMES)
def test_stages_handle_empty_input_edge_cases_and_column_collisions(spark, name, stage):
    n = len(EDGE_CASE_TEXTS)
    edge_case_df = documents(
        spark,
        EDGE_CASE_TEXTS * 2,
        [*range(n - 1), None] * 2,
        ["xx", None] * n,
        [None, "a"] * n,
    )
    expected_columns = (
        ["doc_id", "ids", "n_tokens"]
        if name == STAGE_NAMES[-1]
        else edge_case_df.columns
    )
    edge_case_result, empty_result = (
        stage(spark, docs, "").toArrow()
        for docs in (edge_case_df, documents(spark, []))
    )
    assert (
        edge_case_result.column_names == empty_result.column_names == expected_columns
    )
    assert len(edge_case_result) > len(empty_result) == 0
