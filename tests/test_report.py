"""Test the report datasets against hand-computed results for seven readings."""

import datetime

import pytest

from isotherm.operators import readings as operators
from tests.builders import at, make_df, observation
from tests.sql_comparison import assert_same_rows

FIRST = ("Alba", at("2023-01-10 08:00"), 2.0, 5.0, -1.0)
TIED_ELSEWHERE = ("Brin", at("2023-01-10 14:00"), 4.0, 5.0, -1.0)
TIED_LATER = ("Alba", at("2023-01-20 09:00"), 3.0, 5.0, 0.0)
NEXT_YEAR = ("Alba", at("2024-01-05 12:00"), 6.0, 9.0, 1.0)
UNMEASURED = ("Brin", at("2024-01-05 13:00"), None, None, None)
COLDEST = ("Cova", at("2024-02-01 00:00"), -4.0, -2.0, -7.0)
DISTINCT = [FIRST, TIED_ELSEWHERE, TIED_LATER, NEXT_YEAR, UNMEASURED, COLDEST]


@pytest.fixture(params=[1, 5], ids=["one partition", "five partitions"])
def readings(spark, request):
    rows = [
        observation(
            city, time, temp, temp_max=temp_max, temp_min=temp_min, latitude=float(i)
        )
        for i, (city, time, temp, temp_max, temp_min) in enumerate([FIRST, *DISTINCT])
    ]
    return operators.as_readings(
        make_df(spark, "observations", rows).repartition(request.param)
    )


def test_deduplicates_rows_that_differ_only_in_coordinates(readings):
    assert_same_rows(operators.distinct_readings(readings).collect(), DISTINCT)


def test_latest_reading_is_selected_even_with_null_temperatures(readings):
    assert_same_rows(
        operators.latest_per_location(readings).collect(),
        [NEXT_YEAR, UNMEASURED, COLDEST],
    )


def test_monthly_peaks_aggregate_across_years(readings):
    expected = [
        (*row[:4], row[1].month) for row in (TIED_ELSEWHERE, NEXT_YEAR, COLDEST)
    ]
    assert_same_rows(operators.monthly_peaks(readings).collect(), expected)


def test_calendar_peaks_group_by_year_month_and_break_ties_by_earliest_time(readings):
    expected = [
        (*row[:4], row[1].date().replace(day=1))
        for row in DISTINCT
        if row != TIED_LATER
    ]
    assert_same_rows(operators.calendar_month_peaks(readings).collect(), expected)


def test_extremes_ignore_null_temperatures(readings):
    assert_same_rows(operators.coldest_readings(readings).collect(), [COLDEST])
    assert_same_rows(operators.hottest_readings(readings).collect(), [NEXT_YEAR])


def test_combine_sources_tracks_provenance(spark, readings):
    columns = operators.READING_COLUMNS
    archive_only = ("Dún", at("2022-05-01"), None, 1.0, 1.0)
    archive_df = make_df(
        spark,
        "archive_readings",
        [dict(zip(columns, row)) for row in (FIRST, UNMEASURED, archive_only)],
    )
    combined = {
        row[:5]: row[5:]
        for row in operators.combine_sources(readings, archive_df).collect()
    }
    assert combined == {
        **dict.fromkeys(DISTINCT, (False, 1)),
        FIRST: (True, 2),
        UNMEASURED: (True, 1),
        archive_only: (True, 0),
    }
