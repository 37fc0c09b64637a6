"""Small test cases with hand-calculated expected results."""

import math
from datetime import date

from isotherm.operators import climate, lookups, places, quality, repair
from isotherm.queries import ingest
from tests.builders import at, make_df, lookup, observation, place, reply, write_tables
from tests.sql_comparison import assert_same_rows


def _january(day: int) -> date:
    return date(2023, 1, day)


def _make_daily_observations(spark, *temps: float | None):
    """Build one observation per day for Alba, starting on 2023-01-01. A None temperature skips that day."""
    rows = [
        observation("Alba", at("2023-01-01 12:00", days=day), t)
        for day, t in enumerate(temps)
        if t is not None
    ]
    return make_df(spark, "observations", rows)


def _make_observations(spark, *rows: dict):
    return make_df(spark, "observations", list(rows))


def test_heat_wave_requires_three_consecutive_hot_days(spark):
    heat_waves_df = climate.find_heat_waves(
        _make_daily_observations(spark, 30, 34, 34, 29.9, 35, 35, None, 35)
    )
    assert heat_waves_df.collect() == [
        ("Alba", _january(1), _january(3), 3, 34.0, _january(2))
    ]


def test_record_high_must_strictly_exceed_previous_record(spark):
    record_highs_df = climate.find_record_highs(
        _make_daily_observations(spark, 10, 12, 12, 11, 13)
    )
    expected = [
        ("Alba", _january(2), 12.0, 10.0, _january(1)),
        ("Alba", _january(5), 13.0, 12.0, _january(2)),
    ]
    assert_same_rows(record_highs_df.collect(), expected)


def test_rolling_weekly_window_uses_calendar_days(spark):
    stats_df = climate.rolling_weekly_stats(
        _make_daily_observations(spark, 1, None, None, None, None, None, 5, 9)
    ).drop("city")
    expected = [
        (_january(1), 1, 1.0, 1.0, 1.0),
        (_january(7), 2, 3.0, 1.0, 5.0),
        (_january(8), 2, 7.0, 5.0, 9.0),
    ]
    assert_same_rows(stats_df.collect(), expected)


def test_degree_days_include_prior_year_values(spark):
    df = _make_daily_observations(spark, 10, 18, 21).union(
        _make_observations(spark, observation("Alba", at("2024-01-20"), 17.0))
    )
    expected = [
        (_january(1), 3, 8.0, 3.0, None, None, None),
        (date(2024, 1, 1), 1, 1.0, 0.0, 3, 8.0, 3.0),
    ]
    assert_same_rows(climate.degree_days(df).drop("city").collect(), expected)


def test_anomaly_requires_five_day_baseline(spark):
    df = _make_daily_observations(spark, 1, 2, 3, 4, 10).union(
        _make_observations(spark, observation("Alba", at("2023-02-01")))
    )
    assert [row.anomaly for row in sorted(climate.daily_anomalies(df).collect())] == [
        -3,
        -2,
        -1,
        0,
        6,
        None,
    ]


def test_top_locations_break_ties_alphabetically(spark):
    temps = {"Cova": 20.0, "Brin": 20.0, "Alba": 5.0, "Broken": 300.0}
    top_df = climate.daily_top_locations(
        _make_observations(
            spark, *[observation(city, temp=t) for city, t in temps.items()]
        ),
        2,
    )
    expected = [
        ("coldest", 1, "Alba"),
        ("coldest", 2, "Brin"),
        ("hottest", 1, "Brin"),
        ("hottest", 2, "Cova"),
    ]
    assert sorted(top_df.select("side", "rank_no", "city").collect()) == expected


def test_grid_means_weight_sites_equally_and_cells_by_area(spark):
    readings = [(1.0, 1.0, 10.0)] * 3 + [(2.0, 2.0, 20.0), (61.0, -1.0, 0.0)]
    rows = [
        observation(temp=temp, latitude=lat, longitude=lon)
        for lat, lon, temp in readings
    ]
    tropical_weight = math.cos(math.radians(2.5))
    northern_weight = math.cos(math.radians(62.5))
    global_mean = 15 * tropical_weight / (tropical_weight + northern_weight)
    cells_df = climate.grid_month_means(_make_observations(spark, *rows)).drop(
        "month_start"
    )
    assert_same_rows(
        cells_df.collect(),
        [(0, 0, 2, 15.0, global_mean), (60, -5, 1, 0.0, global_mean)],
    )


def test_rollup_distinguishes_null_country_from_totals(spark):
    df = _make_observations(
        spark,
        observation("Alba", temp=2.0),
        observation("Alba", temp=4.0),
        observation("Brin", temp=9.0),
    )
    rollup_df = places.country_month_rollup(
        df, make_df(spark, "places", [place(1, "Alba", country="IT")])
    )
    italy_stats = (2, 1, 3.0, 2.0, 4.0)
    unknown_stats = (1, 1, 9.0, 9.0, 9.0)
    total_stats = (3, 2, 5.0, 2.0, 9.0)
    expected = [
        ("country_month", "IT", _january(1), *italy_stats),
        ("country_month", None, _january(1), *unknown_stats),
        ("country", "IT", None, *italy_stats),
        ("country", None, None, *unknown_stats),
        ("month", None, _january(1), *total_stats),
        ("total", None, None, *total_stats),
    ]
    assert_same_rows(rollup_df.collect(), expected)


def test_coverage_gaps_exclude_leading_and_trailing_missing_days(spark):
    gaps_df = quality.coverage_gaps(
        _make_daily_observations(spark, None, 1, 1, None, None, 1, None)
    )
    assert gaps_df.collect() == [("Alba", _january(4), _january(5), 2)]


def test_sources_reconcile_only_when_temperatures_match(spark):
    source_readings = {
        "by_city": [(1, 5.0), (2, 5.0), (3, 5.0), (4, 5.0)],
        "by_location": [(3, 5.0), (4, 5.0), (4, 6.0)],
    }
    rows = [
        observation("Alba", at("2023-01-10", hours=hour), temp, source=source)
        for source, readings in source_readings.items()
        for hour, temp in readings
    ]
    assert quality.reconcile_sources(_make_observations(spark, *rows)).collect() == [
        ("Alba", 2, 0, 1, 1)
    ]


def test_history_lookup_uses_only_fresh_data_available_at_request_time(spark):
    early = at("2023-01-10 06:00")
    late = at("2023-01-10 07:00")
    history = [
        observation("Alba", early, 1.0),
        observation("Alba", late, 2.0, landed_at=at("2023-01-10 09:00")),
    ]
    requests = [
        lookup(hours, " ALBA", requested_at=at("2023-01-10", hours=hours))
        for hours in (5, 8, 31, 32)
    ]
    result_df = lookups.answer_from_history(
        make_df(spark, "lookup_requests", requests), _make_observations(spark, *history)
    )
    expected = [
        (5, None, None, None),
        (8, early, 1.0, 7200),
        (31, late, 2.0, 86_400),
        (32, None, None, None),
    ]
    assert sorted(result_df.collect()) == expected


def test_staleness_uses_lower_median_reporting_interval(spark):
    hours_by_city = {
        "Alba": (0, 1, 1, 3, 6, 10),
        "Brin": (0, 10),
        "Cova": (0,),
        " ": (0, 1),
        "Dún": (20,),
    }
    rows = [
        observation(city, at("2023-01-10", hours=hour))
        for city, hours in hours_by_city.items()
        for hour in hours
    ]
    stale_df = lookups.stale_locations(_make_observations(spark, *rows))
    assert stale_df.collect() == [
        ("1", "Alba", at("2023-01-10 10:00"), 2 * 3600, 8 * 3600)
    ]


def test_repair_fixes_and_labels_known_data_errors(spark):
    invalid_rows = [
        observation(
            " ALBA",
            temp=283.15,
            temp_max=8.0,
            temp_min=12.0,
            latitude=20.25,
            longitude=10.5,
        ),
        observation("Brin", temp=-999.0, latitude=0.0, longitude=0.0),
    ]
    repaired_df = repair.repair_observations(
        _make_observations(spark, *invalid_rows), make_df(spark, "places", [place(1)])
    )
    expected = [
        (
            10.0,
            12.0,
            8.0,
            10.5,
            20.25,
            "Alba",
            "name,kelvin,swapped_extremes,swapped_position",
        ),
        (None, None, None, None, None, "Brin", "missing_marker,zero_position"),
    ]
    assert_same_rows(
        repaired_df.drop("timestamp", "source", "landed_at").collect(), expected
    )


def test_run_summary_accounts_for_every_lookup(spark, tmp_path):
    requests = [*map(lookup, range(5)), lookup(5, choice="3")]
    responses = [
        reply(0),
        reply(0),
        reply(1, 1, 500),
        reply(1, 2),
        reply(2, 1, 404),
        reply(3, body="<html>"),
    ]
    summary_df = ingest.lookup_run_summary(
        spark, write_tables(tmp_path, lookup_requests=requests, api_responses=responses)
    )
    assert summary_df.collect() == [(1, at("2023-01-10 08:00"), 6, 1, 1, 1, 1, 2, 1)]
