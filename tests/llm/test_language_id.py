"""Tests for language identification with rank-order n-gram profiles."""

from collections import Counter

import numpy as np
import pytest

from scorelab.errors import SizeLimitError
from scorelab.llm import language_id
from scorelab.llm.jobs import identify_languages
from scorelab.llm.language_id import (
    LanguageProfiles,
    ProfileSettings,
    filter_by_language,
)
from tests.llm.corpus import evaluate_column, documents, random_text
from tests.support import read_rows, to_records


@pytest.fixture(scope="module")
def profiles(spark):
    texts = [
        random_text(1, 400, "abcde"),
        random_text(2, 400, "vwxyz"),
        random_text(3, 400, "klmno"),
        None,
        "123",
    ]
    return LanguageProfiles.fit(
        documents(spark, texts, [1, 1, 2, None, 4], ["ab", "vw", None, "ab", "digits"])
    )


def test_identifies_held_out_documents(spark, medium_data):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(medium_data, "documents")}
    rows = to_records(identify_languages(spark, medium_data))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert (
        len(rows) == len(labels)
        and 0.2 < len(is_correct) / len(rows) < 0.3
        and np.mean(is_correct) > 0.98
    )
    assert all(0 <= row["margin"] <= row["score"] <= 1 for row in rows)


def test_score_is_based_on_out_of_place_distance(spark):
    settings = ProfileSettings(max_order=1, language_grams=10, document_grams=4)
    fitted_profiles = LanguageProfiles.fit(
        documents(spark, ["aaaaabbbbccc"], langs=["x"]), settings
    )
    # Language ranking: a, b, c, space. Text ranking: c, a, z, space. Distance: 2 + 1 + 10 + 0 out of a maximum of 40.
    (prediction,) = evaluate_column(
        spark, ["CCCccaaaazzz!"], fitted_profiles.identify()
    )
    assert prediction["lang"] == "x" and prediction["score"] == pytest.approx(
        1 - 13 / 40
    )


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, profiles
):
    texts = [
        None,
        "",
        "12 ?! \u0301",
        "Cab",
        random_text(4, 3_000, "abcde") + " " + random_text(5, 150_000, "vwxyz"),
    ]
    predictions = evaluate_column(spark, texts, profiles.identify())
    assert profiles.languages == ("ab", "vw")
    assert [pred["lang"] for pred in predictions] == [
        "und",
        "und",
        "und",
        "ab",
        "vw",
    ] and predictions[0]["score"] == 0


def test_ngrams_are_counted_once_across_windows(monkeypatch):
    text = f" {random_text(6, 60, 'abc')} "
    expected = Counter(
        text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)
    )
    monkeypatch.setattr(language_id, "WINDOW_CHARS", 7)
    _, counts = language_id._count_ngrams(language_id._normalise_texts([text]), 4)
    assert sorted(counts) == sorted(expected.values())


def test_top_ngrams_applies_limit_in_spark_despite_ties(spark):
    counts_df = spark.range(50_000).selectExpr(
        "string(id % 2) AS lang", "id AS gram", "IF(id = 777, 2, 1) AS n"
    )
    top_rows = language_id._top_ngrams(counts_df, 3).orderBy("lang", "rank").collect()
    assert [(row.gram, row.rank) for row in top_rows] == [
        (0, 1),
        (2, 2),
        (4, 3),
        (777, 1),
        (1, 2),
        (3, 3),
    ]


def test_filter_drops_unknown_scripts_and_preserves_columns(spark, profiles):
    docs = documents(
        spark, ["bead cab", "wyx zzy", random_text(7, 200, "абвгдежз"), None, "42"]
    )
    assert filter_by_language(docs, profiles).collect() == docs.limit(2).collect()
    assert [
        row.doc_id
        for row in filter_by_language(docs, profiles, languages=["vw"]).collect()
    ] == [1]


def test_returns_undetermined_without_training_data(spark):
    empty_profiles = LanguageProfiles.fit(documents(spark, []))
    assert evaluate_column(spark, ["word"], empty_profiles.identify()) == [
        {"lang": "und", "score": 0.0, "margin": 0.0}
    ]


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    identical_docs = documents(spark, ["same", "same"], langs=["b", "a"])
    assert evaluate_column(
        spark, ["same"], LanguageProfiles.fit(identical_docs).identify()["lang"]
    ) == ["a"]
    with pytest.raises(SizeLimitError):
        LanguageProfiles.fit(identical_docs, ProfileSettings(max_languages=1))
