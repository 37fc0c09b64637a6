"""Predict monthly mean temperature from coordinates and elevation alone."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    explode,
    least,
    lit,
    month,
    radians,
    sequence,
    sin,
)

from isotherm.functions.clock import in_time_range
from isotherm.models.linear import LinearModel
from isotherm.operators.places import build_city_lookup
from isotherm.operators.series import aggregate_by_city_period
from isotherm.workspace import checkpoint

# Sample weight cap: additional readings do not make a monthly mean more reliable.
_FULL_WEIGHT_READINGS = 30


def _features() -> dict[str, Column]:
    """Build the geographic and seasonal feature expressions.

    Temperature decreases with latitude and elevation. Seasonal amplitude increases with latitude,
    and the seasons are reversed between hemispheres.
    """
    scaled_lat = col("latitude") / 90
    abs_lat = F.abs(scaled_lat)
    month_angle = 2 * math.pi * col("month_only") / 12
    lon_radians = radians("longitude")
    latitude_features = {
        "north": scaled_lat,
        "polar": abs_lat,
        "polar_squared": abs_lat * abs_lat,
        "north_squared": scaled_lat * abs_lat,
    }
    return {
        **latitude_features,
        **{
            f"{name}_season_sin": term * sin(month_angle)
            for name, term in latitude_features.items()
        },
        **{
            f"{name}_season_cos": term * cos(month_angle)
            for name, term in latitude_features.items()
        },
        "east_sin": sin(lon_radians),
        "east_cos": cos(lon_radians),
        "height_km": coalesce(col("elevation") / 1000, lit(0.0)),
        "height_unknown": col("elevation").isNull(),
    }


def _monthly_place_stats(
    observations: DataFrame, places: DataFrame, year: int
) -> DataFrame:
    timestamp = col("timestamp")
    year_observations = observations.filter(
        in_time_range(timestamp, f"{year}-01-01", f"{year + 1}-01-01")
    )
    city_lookup = build_city_lookup(
        places, "place_id", "latitude", "longitude", "elevation"
    )
    return aggregate_by_city_period(
        year_observations, month(timestamp).alias("month_only")
    ).join(city_lookup, "city")


def train_geography_model(
    observations: DataFrame, places: DataFrame, year: int
) -> LinearModel:
    """Fit a ridge regression for monthly mean temperature using the places that reported in ``year``."""
    features = _features()
    examples = checkpoint(_monthly_place_stats(observations, places, year)).withColumns(
        features
    )
    weight = least("readings", lit(_FULL_WEIGHT_READINGS))
    return LinearModel.fit(
        examples, list(features), col("mean_temp"), weight=weight, ridge=0.01
    )


def predict_temperatures(places: DataFrame, model: LinearModel) -> DataFrame:
    """Return the ``predicted`` mean temperature for every place and calendar month."""
    place_months = places.withColumn("month_only", explode(sequence(lit(1), lit(12))))
    return place_months.withColumns(_features()).select(
        "place_id", "month_only", model.score().alias("predicted")
    )


def with_actual_means(
    predictions: DataFrame, observations: DataFrame, places: DataFrame, year: int
) -> DataFrame:
    """Add the ``actual`` mean of each place and month in ``year``, or null if there is none."""
    join_keys = ["place_id", "month_only"]
    actuals = _monthly_place_stats(observations, places, year).select(
        *join_keys, col("mean_temp").alias("actual")
    )
    return predictions.join(actuals, join_keys, "left")
