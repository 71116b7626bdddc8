"""Tests for license scanning and the underlying set containment join."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorelab.llm.containment import ContainmentIndex
from scorelab.llm.jobs import scan_licenses
from scorelab.llm.license_texts import TEMPLATES
from scorelab.llm.licenses import LicenseScanner
from tests.llm.corpus import EDGE_CASE_TEXTS, evaluate_column, documents, random_text
from tests.support import read_rows, to_records

TOKEN_SETS = st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=8)
BASE_LICENSE_PHRASES = {
    b"under the mit license": "mit",
    b"apache license version 2": "apache-2",
    b"cc by nc": "cc-by-nc",
}


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def scan(spark, texts):
    return evaluate_column(
        spark, texts, LicenseScanner.for_corpus(documents(spark, texts)).scan()
    )


@settings(max_examples=400, deadline=None)
@given(TOKEN_SETS, TOKEN_SETS, st.integers(1, 10))
def test_containment_index_matches_brute_force(templates, blocks, threshold_tenths):
    occurrences = np.array(
        [(block_id, token) for block_id, block in enumerate(blocks) for token in block]
        * 2
    )
    matches = ContainmentIndex(templates, 12, threshold_tenths / 10).matches(
        *occurrences.T
    )
    assert list(zip(*matches, strict=True)) == [
        (block_id, template_id)
        for block_id, block in enumerate(blocks)
        for template_id, template in enumerate(templates)
        if 10 * len(block & template) >= threshold_tenths * len(template)
    ]


def test_scan_licenses_finds_all_phrases(spark, medium_data):
    rows_by_id = {
        row["doc_id"]: row for row in to_records(scan_licenses(spark, medium_data))
    }
    for doc in read_rows(medium_data, "documents"):
        words, row = tokenize_words(doc["text"]), rows_by_id.pop(doc["doc_id"])
        ngrams = (
            (pos, b" ".join(words[pos : pos + n]))
            for pos in range(len(words))
            for n in (3, 4)
        )
        labels_by_pos = {
            pos: BASE_LICENSE_PHRASES[ngram]
            for pos, ngram in ngrams
            if ngram in BASE_LICENSE_PHRASES
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(labels_by_pos))
        assert (row["first_word"], row["last_word"]) == (
            min(labels_by_pos, default=None),
            max(labels_by_pos, default=None),
        )
        assert row["base_labels"] == ",".join(sorted(set(labels_by_pos.values())))
        assert set(labels_by_pos.values()) <= set(row["labels"].split(",")) and (
            row["score"] > 0
        ) == bool(row["labels"])
        assert ("gpl-3" in row["labels"]) == (
            "GNU General Public License, version 3" in doc["text"]
        )
    assert not rows_by_id


def test_templates_match_only_their_own_label_at_any_offset(spark):
    cases = [
        (label, text, offset) for label, text in TEMPLATES for offset in (0, 3, 7, 63)
    ]
    texts = [
        f"{random_text(1, offset)} {text.replace(' ', chr(10), 2)} {random_text(2, 9)}"
        for _, text, offset in cases
    ]
    for (label, text, offset), result in zip(cases, scan(spark, texts), strict=True):
        assert {
            (match["label"], match["containment"]) for match in result["matches"]
        } == {(label, 1)}
        assert (
            offset
            <= result["matches"][0]["first_word"]
            < result["matches"][0]["last_word"]
            < offset + len(tokenize_words(text))
        )


def test_matches_reworded_clause_at_end_of_long_text_but_not_truncated_clause(spark):
    clause = dict(TEMPLATES)["mit"]
    reworded, truncated = scan(
        spark,
        [
            f"{random_text(1, 400_000)} {clause.replace('person', 'party')}",
            clause[:150],
        ],
    )
    (match,) = reworded["matches"]
    assert (match["label"], match["first_word"]) == ("mit", 400_000) and 0.9 <= match[
        "containment"
    ] < 1
    assert truncated["matches"] == []


def test_edge_case_texts_have_no_matches_and_phrases_do_not_span_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "released under the",
        "MIT license, all rights",
        "reserved cc by",
    ]
    assert scan(spark, texts) == [
        {"n_words": len(tokenize_words(text)), "phrases": [], "matches": []}
        for text in texts
    ]
    assert scan(spark, []) == []
    assert [
        phrase["first_word"]
        for phrase in scan(spark, ["CC_BY-NC é cc by nc"])[0]["phrases"]
    ] == [0, 4]


def test_vocabulary_is_sorted_by_ascending_frequency(spark):
    docs = documents(spark, ["the the rare", "THE fair fair"])
    scanner = LicenseScanner.for_corpus(docs, [("x", "the fair rare")], [])
    assert scanner._vocabulary.to_pylist() == [b"rare", b"fair", b"the"]
    with pytest.raises(ValueError):
        LicenseScanner.for_corpus(docs, [("x", "...")])
