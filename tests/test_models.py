"""Validate fitted models against reference computations or held-out data."""

import datetime
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array, col, to_date, when

from isotherm.errors import FitError
from isotherm.models import forecast, zones
from isotherm.models.homogenize import homogenize_series
from isotherm.models.linear import LinearModel
from isotherm.models.normals import clipped_monthly_normals
from isotherm.queries import models
from isotherm.sources.inputs import load
from tests.builders import (
    at,
    make_df,
    observation,
    place,
    read_plausible_rows,
    read_rows,
)
from tests.sql_comparison import assert_same_rows


def _city_means(rows: list[dict], period_fn) -> dict[str, dict]:
    """Return each city's mean temperature by period."""
    temps = defaultdict(lambda: defaultdict(list))
    for row in rows:
        temps[row["city"]][period_fn(row["timestamp"])].append(row["temp"])
    return {
        city: {key: float(np.mean(values)) for key, values in periods.items()}
        for city, periods in temps.items()
    }


def _rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(list(errors))))


def _expected_normals(rows: list[dict]) -> list[tuple]:
    groups = defaultdict(list)
    for row in rows:
        if None not in (row["city"], row["timestamp"], row["temp"]):
            groups[row["city"], row["timestamp"].month].append(row["temp"])
    normals = []
    for key, temps in groups.items():
        inliers, rounds = np.array(temps), 0
        while (
            len(inliers) > 1
            and (
                is_outlier := abs(inliers - inliers.mean())
                > 3 * inliers.std(ddof=1) + 1e-6
            ).any()
        ):
            inliers, rounds = inliers[~is_outlier], rounds + 1
        normals.append(
            (
                *key,
                len(inliers),
                len(temps) - len(inliers),
                rounds,
                inliers.mean(),
                inliers.min(),
                inliers.max(),
            )
        )
    return normals


def test_clipped_normals_match_reference(spark, data_dir):
    expected = _expected_normals(read_rows(data_dir, "observations"))
    assert_same_rows(
        models.clipped_monthly_normals(spark, data_dir).collect(), expected
    )


@pytest.mark.parametrize("task_capacity", [1000, 2])
def test_sigma_clipping_iterates_until_convergence(spark, task_capacity):
    temps = {
        "Layered": [9.0, 10.0, 11.0] * 20 + [10.0**power for power in range(2, 14, 2)],
        "Lone": [4.0],
        "Level": [0.1] * 30,
    }
    rows = [
        observation(city, temp=temp)
        for city, values in temps.items()
        for temp in values
    ]
    normals = clipped_monthly_normals(
        make_df(spark, "observations", rows), task_capacity=task_capacity
    ).collect()
    assert_same_rows(normals, _expected_normals(rows))
    assert max(row.rounds for row in normals) == 6


def test_seasonal_curves_match_least_squares_fits(spark, data_dir):
    expected = []
    for city, daily_means in _city_means(
        read_plausible_rows(data_dir), datetime.datetime.date
    ).items():
        if len({day.month for day in daily_means}) >= 9:
            angles = np.array(
                [
                    2 * math.pi * (day - datetime.date(2023, 1, 1)).days / 365.25
                    for day in daily_means
                ]
            )
            features = np.column_stack(
                [np.ones(len(daily_means)), np.sin(angles), np.cos(angles)]
            )
            means = list(daily_means.values())
            weights = np.linalg.lstsq(features, means, rcond=None)[0]
            expected.append(
                (city, len(daily_means), *weights, _rmse(features @ weights - means))
            )
    assert_same_rows(models.seasonal_curve_fit(spark, data_dir).collect(), expected)


def test_country_index_matches_penalized_least_squares(spark, data_dir):
    places = sorted(read_rows(data_dir, "places"), key=lambda row: -row["place_id"])
    country_by_city = {row["place_name"]: row["country"] for row in places}
    by_country = defaultdict(list)
    for city, months in _city_means(
        read_plausible_rows(data_dir), lambda time: time.date().replace(day=1)
    ).items():
        by_country[country_by_city.get(city)] += [
            (month, city, mean) for month, mean in months.items()
        ]
    by_country.pop(None, None)

    expected = []
    for country, records in by_country.items():
        months, cities = (sorted({record[i] for record in records}) for i in (0, 1))
        design_rows = [
            [term in record[:2] for term in months + cities] for record in records
        ]
        penalty_rows = [[term == city for term in months + cities] for city in cities]
        targets = [mean for *_, mean in records] + [0] * len(cities)
        for month, level in zip(
            months,
            np.linalg.lstsq(
                np.array(design_rows + penalty_rows, float), targets, rcond=None
            )[0],
        ):
            means = [mean for record_month, _, mean in records if record_month == month]
            expected.append((country, month, len(means), np.mean(means), level))
    assert_same_rows(
        models.country_temperature_index(spark, data_dir).collect(),
        expected,
        tolerance=1e-8,
    )


def test_each_city_is_assigned_to_nearest_zone_centroid(spark, data_dir, folder):
    monthly_means = _city_means(read_plausible_rows(data_dir), lambda time: time.month)
    profiles = {
        city: np.array([means[month] for month in range(1, 13)])
        for city, means in monthly_means.items()
        if len(means) == 12
    }
    rows = models.climate_zones(spark, data_dir, folder).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(city, profile.mean()) for city, profile in profiles.items()],
    )

    zone_ids = range(
        1, min(5, len({tuple(profile) for profile in profiles.values()})) + 1
    )
    assert {row.zone for row in rows} == set(zone_ids)
    centroids = [
        np.mean([profiles[row.city] for row in rows if row.zone == zone_id], axis=0)
        for zone_id in zone_ids
    ]
    assert np.allclose(zones.load_centres(spark, folder), sorted(centroids, key=sum))
    squared_distances = [
        [np.sum((profiles[row.city] - centroid) ** 2) for centroid in centroids]
        for row in rows
    ]
    assert [np.argmin(distances) + 1 for distances in squared_distances] == [
        row.zone for row in rows
    ]
    if len(rows) >= 50:
        assert sum(map(min, squared_distances)) <= 0.25 * np.var(
            list(profiles.values()), axis=0
        ).sum() * len(rows)


def test_forecasts_cover_all_test_days_with_previous_day_data(spark, data_dir):
    one_day = datetime.timedelta(days=1)
    rows = read_plausible_rows(data_dir)
    expected = [
        (city, day, mean, daily_means[day - one_day])
        for city, daily_means in _city_means(rows, datetime.datetime.date).items()
        for day, mean in daily_means.items()
        if day >= models.FIRST_TEST_DAY and day - one_day in daily_means
    ]
    forecasts = models.next_day_forecast(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in forecasts], expected)
    assert all(math.isfinite(row.forecast) for row in forecasts)

    frost_days = {
        (row["city"], row["timestamp"].date()) for row in rows if row["temp"] <= 0
    }
    risks = models.frost_risk(spark, data_dir).collect()
    expected_frosts = [
        (city, day, (city, day) in frost_days, (city, day - one_day) in frost_days)
        for city, day, *_ in expected
    ]
    assert_same_rows([row[:4] for row in risks], expected_frosts)
    assert all(0 <= row.risk <= 1 for row in risks)

    if len(expected) >= 2000:
        assert _rmse(row.forecast - row.actual for row in forecasts) <= 0.95 * _rmse(
            row.previous_mean - row.actual for row in forecasts
        )
        assert (
            _rmse(row.risk - row.frost for row in risks) ** 2
            <= 0.85 * _rmse(row.frost_before - row.frost for row in risks) ** 2
        )


def test_forecast_has_no_leakage_from_target_day_or_later(spark, sample_dir, folder):
    day = models.FIRST_TEST_DAY
    original_forecasts = (
        models.next_day_forecast(spark, sample_dir, folder)
        .filter(col("day") == day)
        .select("city", "forecast")
        .collect()
    )
    in_test_period = to_date("timestamp") >= day
    temp = col("temp")
    altered_df = load(spark, sample_dir, "observations").withColumn(
        "temp", when(in_test_period & temp.between(-90, 60), 0.0).otherwise(temp)
    )
    train_df, test_df = forecast.split_train_test(
        forecast.build_forecast_features(altered_df), day
    )
    for model in (forecast.train_mean_model(train_df), LinearModel.load(spark, folder)):
        forecasts_df = forecast.forecast_means(test_df.filter(col("day") == day), model)
        assert_same_rows(
            forecasts_df.select("city", "forecast").collect(), original_forecasts
        )
    assert original_forecasts


def test_predicts_temperature_for_every_place_and_month(spark, data_dir):
    places = sorted(read_rows(data_dir, "places"), key=lambda row: -row["place_id"])
    place_ids = {row["place_name"]: row["place_id"] for row in places}
    test_means = _city_means(
        [row for row in read_plausible_rows(data_dir) if row["timestamp"].year == 2024],
        lambda time: time.month,
    )
    actual = {
        (place_ids.get(city), month): mean
        for city, months in test_means.items()
        for month, mean in months.items()
    }
    keys = [(row["place_id"], month) for row in places for month in range(1, 13)]

    rows = models.temperature_from_geography(spark, data_dir).collect()
    assert_same_rows(
        [(row.place_id, row.month_only, row.actual) for row in rows],
        [(*key, actual.get(key)) for key in keys],
    )
    assert all(math.isfinite(row.predicted) for row in rows)
    labelled_rows = [row for row in rows if row.actual is not None]
    if len(labelled_rows) >= 500:
        assert _rmse(
            row.predicted - row.actual for row in labelled_rows
        ) <= 0.45 * np.std([row.actual for row in labelled_rows])


def test_injected_shifts_are_attributed_to_correct_station_and_removed(spark):
    rng = random.Random(5)
    injected = {
        ("Moved", datetime.date(2023, 9, 1)): 3.0,
        ("Also moved", datetime.date(2024, 4, 1)): -1.5,
    }
    injected |= {
        ("Twice", datetime.date(2023, 6, 1)): 1.5,
        ("Twice", datetime.date(2024, 7, 1)): 2.0,
    }
    undetectable = {("Remote", datetime.date(2024, 1, 1)): 4.0}
    cities = [
        "Moved",
        "Also moved",
        "Twice",
        "Steady",
        "Patchy",
        "Warm",
        "Cool",
        "Remote",
    ]
    rows = []
    for day_index in range(730):
        time, base_temp = at("2023-01-01", days=day_index), 10 * math.sin(
            day_index / 58
        ) + rng.gauss(0, 4)
        for offset, city in enumerate(cities):
            cumulative_shift = sum(
                size
                for (name, start), size in (injected | undetectable).items()
                if name == city and start <= time.date()
            )
            if city != "Patchy" or day_index % 90 < 50:
                rows.append(
                    observation(
                        city,
                        time,
                        base_temp + offset + cumulative_shift + rng.gauss(0, 0.4),
                    )
                )
    places = [
        place(place_id, city, 60.0 if city == "Remote" else 45 + place_id / 100)
        for place_id, city in enumerate(cities)
    ]

    series = homogenize_series(
        make_df(spark, "observations", rows), make_df(spark, "places", places)
    ).collect()
    assert {
        (row.city, row.month_start): row.shift for row in series if row.shift
    } == pytest.approx(injected, abs=0.3)
    for row in series:
        total_future_shift = sum(
            size
            for (name, start), size in injected.items()
            if name == row.city and start > row.month_start
        )
        assert row.adjusted_mean == pytest.approx(
            row.raw_mean + total_future_shift, abs=0.3
        )


def _well_observed_with_neighbours(data_dir: str) -> list[str]:
    """Return cities with at least 200 days of readings and at least two such neighbours, at most one per area."""
    days_by_city = defaultdict(set)
    for row in read_plausible_rows(data_dir):
        days_by_city[row["city"]].add(row["timestamp"].date())
    places_by_name = {
        row["place_name"]: row
        for row in sorted(
            read_rows(data_dir, "places"), key=lambda row: -row["place_id"]
        )
    }
    stations = [
        row
        for name, row in sorted(places_by_name.items())
        if len(days_by_city[name]) >= 200
    ]

    def distance_km(origin: dict, other: dict) -> float:
        east_offset = (origin["longitude"] - other["longitude"]) * math.cos(
            math.radians(origin["latitude"])
        )
        return 111.2 * math.hypot(origin["latitude"] - other["latitude"], east_offset)

    selected = []
    for station in stations:
        neighbour_count = (
            sum(distance_km(station, other) < 24 for other in stations) - 1
        )
        if neighbour_count >= 2 and all(
            distance_km(station, other) > 50 for other in selected
        ):
            selected.append(station)
    return [station["place_name"] for station in selected]


def test_recall_and_precision_for_shifts_injected_into_sample_data(
    spark, data_root, record_property
):
    data_dir = f"{data_root}/sf0.1"
    rng = random.Random(1)
    months = [
        datetime.date(2023 + index // 12, index % 12 + 1, 1) for index in range(7, 18)
    ]
    injected = {
        city: (rng.choice(months), rng.choice([-3.0, 3.0]))
        for city in _well_observed_with_neighbours(data_dir)
    }
    shifts_df = spark.createDataFrame(
        [(city, *shift) for city, shift in injected.items()], ["city", "since", "size"]
    )
    observations_df = load(spark, data_dir, "observations")
    places_df = load(spark, data_dir, "places")
    temp_offset = when(to_date("timestamp") >= col("since"), col("size")).otherwise(0.0)
    shifted_df = observations_df.join(shifts_df, "city", "left").withColumn(
        "temp", col("temp") + temp_offset
    )

    def detect_shifts(df) -> dict[tuple, float]:
        return {
            row[:2]: row.shift
            for row in homogenize_series(df, places_df).dropna(subset="shift").collect()
        }

    def is_true_positive(city: str, month: datetime.date, size: float) -> bool:
        return (
            city in injected
            and abs((month - injected[city][0]).days) <= 31
            and abs(size - injected[city][1]) < 1.5
        )

    baseline_shifts = detect_shifts(observations_df)
    matches = [
        is_true_positive(*key, size)
        for key, size in detect_shifts(shifted_df).items()
        if key not in baseline_shifts
    ]
    record_property(
        "planted, found, right", (len(injected), len(matches), sum(matches))
    )
    assert len(injected) >= 20
    # A shift that falls in a long outage of the city or its neighbours cannot be dated to a month.
    assert sum(matches) >= 0.65 * len(injected) and sum(matches) >= 0.65 * len(matches)


def test_non_convergence_raises_fit_error(spark):
    df = spark.range(100, numPartitions=1).select((col("id") / 10).alias("x"))
    with pytest.raises(FitError):
        LinearModel.fit(df, ["x"], col("x") > 3, logistic=True, max_iterations=2)
    with pytest.raises(FitError):
        zones.fit_zone_centres(df.select(array("x").alias("profile")), max_iterations=1)


def test_homogenization_preserves_every_city_month(spark, data_dir):
    city_months = {
        (row["city"], row["timestamp"].date().replace(day=1))
        for row in read_plausible_rows(data_dir)
    }
    rows = models.homogenize_series(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in rows], city_months)
    assert all(math.isfinite(row.adjusted_mean) for row in rows)
