"""Model queries: climate normals, temperature indexes, climate zones and forecasts."""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from isotherm.models import (
    country_index,
    forecast,
    geography,
    homogenize,
    normals,
    seasonal,
    zones,
)
from isotherm.models.linear import LinearModel
from isotherm.sources.inputs import load
from isotherm.workspace import checkpoint, new_scratch_path

FIRST_TEST_DAY = datetime.date(2024, 7, 1)


def clipped_monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's temperature normal per calendar month, with outlier clipping."""
    return normals.clipped_monthly_normals(load(spark, data_dir, "observations"))


def seasonal_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each city's annual temperature curve, and return the coefficients."""
    return seasonal.fit_seasonal_curves(load(spark, data_dir, "observations"))


def country_temperature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly temperature index per country that is robust to changes in station coverage."""
    observations = load(spark, data_dir, "observations")
    return country_index.compute_country_temperature_index(
        observations, load(spark, data_dir, "places")
    )


def homogenize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each city's monthly means for persistent level shifts relative to its neighbours."""
    return homogenize.homogenize_series(
        load(spark, data_dir, "observations"), load(spark, data_dir, "places")
    )


def climate_zones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster cities into five climate zones, save the centroids, and return each city's zone."""
    profiles = checkpoint(
        zones.build_city_profiles(load(spark, data_dir, "observations"))
    )
    centroids = zones.fit_zone_centres(profiles)
    zones.save_centres(spark, centroids, output_dir or new_scratch_path(spark, "zones"))
    return zones.assign_zones(profiles, centroids)


def next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_day: datetime.date = FIRST_TEST_DAY,
) -> DataFrame:
    """Train and save a next-day mean temperature model, and return its forecasts for the test set."""
    return forecast.forecast_means(
        *_train(spark, data_dir, output_dir, first_test_day, forecast.train_mean_model)
    )


def frost_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_day: datetime.date = FIRST_TEST_DAY,
) -> DataFrame:
    """Train and save a next-day frost model, and return its predicted probabilities for the test set."""
    return forecast.forecast_frost(
        *_train(spark, data_dir, output_dir, first_test_day, forecast.train_frost_model)
    )


def _train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    first_test_day: datetime.date,
    train: Callable[[DataFrame], LinearModel],
) -> tuple[DataFrame, LinearModel]:
    """Train a model on the days before ``first_test_day``, save it, and return the test set and the model."""
    features = checkpoint(
        forecast.build_forecast_features(load(spark, data_dir, "observations"))
    )
    train_df, test_df = forecast.split_train_test(features, first_test_day)
    model = train(train_df)
    model.save(spark, output_dir or new_scratch_path(spark, "model"))
    return test_df, model


def temperature_from_geography(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_year: int = 2023,
) -> DataFrame:
    """Model monthly temperature from location and elevation; return predictions with the next year's actual means."""
    observations = load(spark, data_dir, "observations")
    places = load(spark, data_dir, "places")
    model = geography.train_geography_model(observations, places, training_year)
    model.save(spark, output_dir or new_scratch_path(spark, "model"))
    predictions = geography.predict_temperatures(places, model)
    return geography.with_actual_means(
        predictions, observations, places, training_year + 1
    )
