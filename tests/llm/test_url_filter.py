"""Tests for URL filter rules and the Shift-And automaton. All URLs are fictitious."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array

from scorelab.llm import jobs_sql
from scorelab.llm.jobs import SITE_RULES, filter_urls
from scorelab.llm.shift_and import GlobAutomaton
from scorelab.llm.url_filter import (
    DEFAULT_URL_RULES,
    GlobRule,
    SiteRule,
    UrlFilter,
    extract_host,
    extract_path,
)
from tests.llm.corpus import evaluate_column
from tests.support import assert_same_rows, physical_plan, run_sql


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("aé#*?", max_size=9), max_size=40),
    st.lists(st.text("aé😀#*", max_size=9), max_size=20),
)
def test_automaton_first_match_agrees_with_regex(patterns, texts):
    regexes = [
        pattern.replace("*", "[^#]*").replace("?", "[^#]") for pattern in patterns
    ]
    expected = [
        next((i for i, regex in enumerate(regexes) if re.fullmatch(regex, text)), -1)
        for text in texts
    ]
    assert (
        GlobAutomaton(patterns, "#").first_match(pa.array(texts, pa.string())).tolist()
        == expected
    )


def test_automaton_state_carries_across_machine_words():
    patterns = [f"{'long' * 20}*{number}" for number in range(300, 0, -1)]
    texts = pa.array([f"{'long' * 20}-{number}" for number in range(300, 0, -1)] * 2)
    assert (
        GlobAutomaton(patterns, "#").first_match(texts).tolist() == list(range(300)) * 2
    )


def test_filter_urls_matches_reference_sql_without_reading_html_or_shuffling(
    spark, medium_data
):
    verdicts_df = filter_urls(spark, medium_data)
    assert "html" not in physical_plan(verdicts_df) and "Exchange" not in physical_plan(
        verdicts_df
    )
    assert_same_rows(verdicts_df, run_sql(jobs_sql.URL_VERDICTS_SQL, medium_data))


def test_edge_case_urls_resolve_host_path_and_longest_matching_rule(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/1": ("", "", None, "allow"),
        "HTTP://A.Example.ORG/es/X?q=/#f": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://É.net/x.com/de/?u=http://a.com/de/": (
            "É.net",
            "/x.com/de/",
            None,
            "allow",
        ),
        "://com/de/\n": ("com", "/de/\n", "com/de/", "block"),
        "http://big-casino.test/": ("big-casino.test", "/", "*casino*", "block"),
        "http://big-casino.com/fr/": ("big-casino.com", "/fr/", "com/fr/", "allow"),
        "http://news.test/casino": ("news.test", "/casino", None, "allow"),
        f"http://a.test/{'x' * 20_000}/cart/": (
            "a.test",
            f"/{'x' * 20_000}/cart/",
            "**/cart/",
            "block",
        ),
    }
    decision_col = UrlFilter([*DEFAULT_URL_RULES, *SITE_RULES]).judge("text")
    result_col = array(
        extract_host("text"),
        extract_path("text"),
        decision_col["rule"],
        decision_col["verdict"],
    )
    assert list(map(tuple, evaluate_column(spark, list(cases), result_col))) == list(
        cases.values()
    )
    assert evaluate_column(spark, [], result_col) == []


def test_site_rules_match_literally_and_ties_go_to_first_rule(spark):
    rules = [
        SiteRule("allow", "A.test", "/*"),
        GlobRule("allow", "?.test", "/a"),
        GlobRule("block", "b.test", "/?"),
    ]
    urls = ["x://a.test/*1", "x://a.test/x", "x://b.test/a"]
    assert evaluate_column(
        spark, urls, UrlFilter(rules, "block").judge("text")["verdict"]
    ) == ["allow", "block", "allow"]
    with pytest.raises(ValueError):
        SiteRule("maybe", "a.test")
