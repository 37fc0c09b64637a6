"""Compare jobs that split a skewed key into time buckets with sequential reference implementations."""

import datetime
import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import lead

from isotherm.operators.quality import suspect_readings
from isotherm.operators.quantiles import exact_percentiles
from isotherm.operators.reply_cache import plan_cached_lookups
from isotherm.operators.series import with_series_window_columns
from isotherm.operators.stations import location_history
from tests.builders import at, make_df, lookup, observation
from tests.sql_comparison import assert_same_rows


def _random_times(
    rng: random.Random, count: int, unit: str, gaps: list[float]
) -> list[datetime.datetime]:
    return [
        at("2023-01-01", **{unit: offset})
        for offset in accumulate(rng.choices(gaps, k=count))
    ]


def test_cache_plan_for_multi_day_burst_matches_sequential_plan(spark):
    rng = random.Random(9)
    times = _random_times(rng, 1500, "seconds", [0, 0.5, 100, 299.5, 300, 599.5])
    requests = sorted(zip(times, rng.sample(range(10_000), len(times))))
    expected = []
    sent_at = at("2000-01-01")
    sent_id = None
    for time, request_id in requests:
        if (time - sent_at).total_seconds() >= 600:
            sent_at, sent_id = time, request_id
        expected.append((request_id, request_id == sent_id, sent_id))
    lookups_df = make_df(
        spark,
        "lookup_requests",
        [lookup(request_id, requested_at=time) for time, request_id in requests],
    )
    assert_same_rows(plan_cached_lookups(lookups_df).collect(), expected)


def test_lag_and_lead_span_dense_sparse_and_empty_buckets(spark):
    rng = random.Random(10)
    gaps = {"Dense": [1, 5], "Sparse": [100, 900], "Mixed": [1] * 8 + [30, 2000]}
    rows = [
        observation(city, time, rng.random())
        for city in gaps
        for time in _random_times(rng, 500, "hours", gaps[city])
    ]
    series_df = make_df(spark, "observations", rows).select("city", "timestamp", "temp")

    def build_offset_columns(window):
        return {
            f"temp {offset}": lead("temp", offset).over(window)
            for offset in range(-3, 4)
        }

    expected_df = series_df.withColumns(
        build_offset_columns(Window.partitionBy("city").orderBy("timestamp"))
    )
    assert_same_rows(
        with_series_window_columns(series_df, 3, build_offset_columns).collect(),
        expected_df.collect(),
        tolerance=0,
    )


def _expected_suspect_readings(series: list[tuple], stuck_length: int) -> list[tuple]:
    """Return the expected flagged readings for one city's time-ordered ``(time, temp)`` pairs."""
    runs = [list(run) for _, run in groupby(series, key=lambda reading: reading[1])]
    flags = {
        reading: "stuck"
        for run in runs
        if 0 < stuck_length <= len(run)
        for reading in run
    }
    for (prev_time, prev_temp), (time, temp), (next_time, next_temp) in zip(
        series, series[1:], series[2:]
    ):
        within_max_gap = max(time - prev_time, next_time - time) <= datetime.timedelta(
            hours=48
        )
        if within_max_gap and (
            temp - max(prev_temp, next_temp) > 15
            or min(prev_temp, next_temp) - temp > 15
        ):
            flags[time, temp] = "spike"
    return [(*reading, flag) for reading, flag in flags.items()]


@pytest.mark.parametrize("stuck_length", [0, 1, 2, 3, 6])
def test_detects_spikes_and_stuck_runs_across_bucket_boundaries(spark, stuck_length):
    rng = random.Random(14)
    gaps = {
        "Dense": [1, 5],
        "Daily": [24, 48, 49],
        "Sparse": [100, 900],
        "": [1] * 8 + [30, 2000],
    }
    rows, expected = [], []
    for city in gaps:
        runs = [
            [rng.choice([0.0, 1.0, 15.0, 16.0, 40.0])]
            * rng.choice([1] * 6 + [2, 5, 6, 25])
            for _ in range(400)
        ]
        temps = [temp for run in runs for temp in run]
        series = list(zip(_random_times(rng, len(temps), "hours", gaps[city]), temps))
        rows += [observation(city, time, temp) for time, temp in series]
        expected += [
            (city, *suspect)
            for suspect in _expected_suspect_readings(series, stuck_length)
        ]
    flagged_df = suspect_readings(
        make_df(spark, "observations", rows), stuck_length=stuck_length
    )
    assert_same_rows(flagged_df.collect(), expected)


def test_stuck_run_detection_ignores_nulls_duplicates_and_superseded_values(spark):
    times = [at("2023-01-01", days=5 * i) for i in range(6)]
    rows = [observation(city, time) for city in ("Alba", None) for time in times]
    rows += [observation("Brin", time) for time in [*times[:5], None]] * 2
    rows += [
        observation("Alba", at("2023-01-08"), temp)
        for temp in (None, float("nan"), 61.0)
    ]
    rows += [
        observation("Alba", times[2], 30.0, landed_at=earlier_time)
        for earlier_time in (times[1], None)
    ]
    flagged_df = suspect_readings(make_df(spark, "observations", rows))
    assert_same_rows(
        flagged_df.collect(), [("Alba", time, 10.0, "stuck") for time in times]
    )


def test_location_history_is_contiguous_when_station_revisits_locations(spark):
    rng = random.Random(11)
    latitudes = [
        latitude
        for _ in range(60)
        for latitude in [float(rng.randrange(3))] * rng.choice([1, 2, 40])
    ]
    reports = list(
        zip(_random_times(rng, len(latitudes), "hours", [1, 24, 24, 700]), latitudes)
    )
    periods = [
        list(period) for _, period in groupby(reports, key=lambda report: report[1])
    ]
    end_times = [period[0][0] for period in periods[1:]] + [None]
    expected = [
        ("Alba", version, period[0][1], 20.25, period[0][0], end_time, len(period))
        for version, (period, end_time) in enumerate(zip(periods, end_times), start=1)
    ]
    rows = [
        observation(timestamp=time, latitude=latitude) for time, latitude in reports
    ]
    assert_same_rows(
        location_history(make_df(spark, "observations", rows)).collect(), expected
    )


def test_percentiles_are_exact_across_many_value_buckets(spark):
    rng = random.Random(12)
    groups = {
        size: sorted(rng.randrange(-(10**6), 10**6) // 1000 * 1000 for _ in range(size))
        for size in (1, 2, 100, 4001)
    }
    rows = [
        {"size": size, "value": value}
        for size, values in groups.items()
        for value in values
    ]
    histogram_df = (
        make_df(spark, "size int, value bigint", rows).groupBy("size", "value").count()
    )
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    expected = [
        (
            size,
            *[
                values[-(-size * percentile // 100) - 1]
                for percentile in percentiles.values()
            ],
        )
        for size, values in groups.items()
    ]
    assert_same_rows(
        exact_percentiles(histogram_df, ["size"], "value", percentiles).collect(),
        expected,
    )
