"""Edge-case tests for column expressions."""

import csv
import datetime
import io
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorelab.functions.dates import completed_years, utc_date
from scorelab.functions.numeric import equal_width_bin, finite_or_null
from scorelab.functions.probability import (
    TierThresholds,
    exit_probability,
    is_flagged,
    probability_bin,
)
from scorelab.functions.text import (
    parse_csv_fields,
    matches_keyword,
    parse_boolean,
    parse_date,
    parse_double,
    parse_long,
)
from scorelab.session import create_small_df
from tests.support import session_settings


def evaluate(spark, expression, data_type, values):
    return [
        row[0]
        for row in create_small_df(spark, [[v] for v in values], f"x {data_type}")
        .select(expression)
        .collect()
    ]


def test_non_finite_values_become_null(spark):
    assert evaluate(
        spark, finite_or_null("x"), "double", [1.5, math.nan, math.inf, -math.inf, None]
    ) == [1.5, *[None] * 4]


def test_probability_bins_use_floating_point_edges(spark):
    values = [0.0, 0.1, 0.3, 0.30000000000000004, 0.5, 0.6, 0.7, 0.9, 1.0]
    assert evaluate(spark, probability_bin("x"), "double", values) == [
        0,
        1,
        2,
        3,
        5,
        5,
        6,
        9,
        9,
    ]
    with pytest.raises(ValueError, match="at least 2"):
        probability_bin("x", 1)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(low=st.floats(-1e3, 1e3), span=st.floats(1e-3, 1e3), n_bins=st.integers(1, 40))
def test_equal_width_bins_match_numpy_at_and_near_edges(spark, low, span, n_bins):
    edges = np.linspace(low, low + span, n_bins + 1)
    values = np.concatenate(
        [edges, np.nextafter(edges[1:], -np.inf), np.nextafter(edges[:-1], np.inf)]
    )
    actual = evaluate(
        spark, equal_width_bin("x", low, low + span, n_bins), "double", values
    )
    assert actual == np.searchsorted(edges[1:-1], values, "right").tolist()


def test_exit_probability_accepts_one_or_two_element_arrays(spark):
    outputs = [
        [0.2],
        [0.7, 0.3],
        [None, 1.0],
        [],
        None,
        [0.1, 0.2, 0.7],
        [math.nan],
        [0.5, None],
        [1.01],
    ]
    assert evaluate(spark, exit_probability("x"), "array<double>", outputs) == [
        0.2,
        0.3,
        1.0,
        *[None] * 6,
    ]


def test_flag_and_tier_lower_bounds_are_inclusive(spark):
    assert evaluate(spark, is_flagged("x", 0.18), "double", [0.18, 0.1799]) == [
        True,
        False,
    ]
    tiers = evaluate(
        spark, TierThresholds().tier("x"), "double", [0.5, 0.3, 0.2, 0.1999]
    )
    assert tiers == ["immediate", "quarterly", "passive", "none"]
    with pytest.raises(ValueError):
        TierThresholds(immediate=0.1)


@pytest.mark.parametrize("threshold", [-0.1, 1.1, math.nan])
def test_rejects_threshold_outside_unit_interval(spark, threshold):
    with pytest.raises(ValueError):
        is_flagged("x", threshold)


@pytest.mark.parametrize(
    ("parser", "good", "bad"),
    [
        (
            parse_double,
            {"-1.5e3": -1500.0, ".5": 0.5, "+2": 2.0},
            ["1e999", "NaN", " 1", "1\n", "1d", "0x1", "0,9"],
        ),
        (
            parse_long,
            {"12.0": 12, "-9223372036854775808": -(2**63)},
            ["9223372036854775808", "1.5", "1e3", "1 "],
        ),
        (
            parse_date,
            {"2024-02-29": datetime.date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024-02-09T00"],
        ),
        (parse_boolean, {"TRUE": True, "False": False}, ["1", "yes", "t", " true"]),
    ],
)
def test_parsers_return_null_for_malformed_text(spark, parser, good, bad):
    assert evaluate(spark, parser("x"), "string", [*good, *bad, ""]) == [
        *good.values(),
        *[None] * (len(bad) + 1),
    ]


def test_keyword_match_ignores_only_case_and_surrounding_spaces(spark):
    texts = [" Voluntary  ", "VOLUNTARY", "involuntary", "voluntary\t", None]
    assert evaluate(spark, matches_keyword("x", "voluntary"), "string", texts) == [
        True,
        True,
        False,
        False,
        None,
    ]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a," \\é', max_size=6), min_size=1, max_size=5),
        min_size=1,
        max_size=30,
    )
)
def test_csv_records_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate(spark, parse_csv_fields("x"), "string", buffer.getvalue().splitlines())
        == records
    )


def test_csv_parser_rejects_malformed_quotes_and_accepts_long_fields(spark):
    assert (
        evaluate(
            spark, parse_csv_fields("x"), "string", ['a,"b', 'a,"b"c', 'a"b,c', '"a""']
        )
        == [None] * 4
    )
    assert evaluate(
        spark, parse_csv_fields("x"), "string", ['"' + 'ab""' * 50_000 + '",']
    ) == [['ab"' * 50_000, ""]]


def test_completed_years_increments_on_anniversary(spark):
    birth_date = datetime.date(2000, 3, 31)
    date_pairs = [
        (birth_date, datetime.date(*ymd))
        for ymd in ((2024, 3, 30), (2024, 3, 31), (2000, 3, 30))
    ]
    years_df = create_small_df(spark, date_pairs, "a date, b date").select(
        completed_years("a", "b")
    )
    assert [row[0] for row in years_df.collect()] == [23, 24, -1]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime.datetime(year, 12, 31, 23, 59, 59, 5, datetime.UTC)
        for year in (1969, 2025)
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert evaluate(spark, utc_date("x"), "timestamp", timestamps) == [
            ts.date() for ts in timestamps
        ]
