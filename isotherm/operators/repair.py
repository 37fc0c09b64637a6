"""Repair observation errors with a known cause, so the affected rows do not need to be quarantined."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    concat_ws,
    lit,
    nullif,
    struct,
    trim,
    when,
)

from isotherm.functions.columns import any_of
from isotherm.functions.geo import distance_km, is_valid_coordinate
from isotherm.operators.places import build_city_lookup
from isotherm.operators.skew import salted_join
from isotherm.records import MAX_PLAUSIBLE_TEMP, MIN_PLAUSIBLE_TEMP, TEMPERATURE_FIELDS
from isotherm.workspace import checkpoint

# Sentinel value that stations report when they cannot measure a temperature.
_MISSING_VALUE_SENTINEL = -999.0
_ZERO_CELSIUS_IN_KELVIN = 273.15


def repair_observations(
    observations: DataFrame, places: DataFrame, city_radius_km: float = 50.0
) -> DataFrame:
    """Repair observations where possible and list the applied rules in ``repairs`` (an empty string if none).

    - ``name``: use the canonical place name if the city differs only in padding, case or Unicode form.
    - ``missing_marker``: replace a temperature of -999 with null.
    - ``kelvin``: convert a temperature to Celsius if it is plausible only in kelvin.
    - ``swapped_extremes``: swap the minimum and maximum if the minimum is greater.
    - ``zero_position``: set the coordinates to null if both are exactly zero.
    - ``swapped_position``: swap latitude and longitude if only the swapped position is near the city.
    """
    city_matches = checkpoint(_match_cities_to_places(observations, places))
    df = salted_join(observations, city_matches, ["city"], ["timestamp"], "left")
    rules = _build_repair_rules(city_radius_km)
    for rule_name, updates in rules.items():
        is_changed = any_of(
            ~value.eqNullSafe(col(column)) for column, value in updates.items()
        )
        df = df.withColumns({**updates, rule_name: when(is_changed, rule_name)})
    return df.select(*observations.columns, concat_ws(",", *rules).alias("repairs"))


def _match_cities_to_places(observations: DataFrame, places: DataFrame) -> DataFrame:
    """Match each observed ``city`` to a ``place``, preferring an exact name match.

    Falls back to the trimmed, case-insensitive Unicode match with the smallest ``place_id``.
    """
    city_lookup = build_city_lookup(places, "place_id", "latitude", "longitude")
    city_lookup = city_lookup.select(
        "city", struct("place_id", "city", "latitude", "longitude").alias("exact")
    )
    collated_city = collate(
        trim("city", lit(" \N{NO-BREAK SPACE}")), "UNICODE_CI"
    ).alias("loosely")
    return (
        observations.select("city")
        .distinct()
        .join(city_lookup, "city", "left")
        .select("*", collated_city)
        .join(
            city_lookup.groupBy(collated_city).agg(F.min("exact").alias("similar")),
            "loosely",
        )
        .select("city", coalesce("exact", "similar").alias("place"))
    )


def _build_repair_rules(city_radius_km: float) -> dict[str, dict[str, Column]]:
    """Map each repair rule to its column update expressions, in the order the rules are applied."""
    temperatures = {name: col(name) for name in TEMPERATURE_FIELDS}
    latitude = col("latitude")
    longitude = col("longitude")
    is_zero_position = (latitude == 0) & (longitude == 0)

    def convert_if_kelvin(temperature: Column) -> Column:
        celsius = temperature - _ZERO_CELSIUS_IN_KELVIN
        return when(
            celsius.between(MIN_PLAUSIBLE_TEMP, MAX_PLAUSIBLE_TEMP), F.round(celsius, 2)
        ).otherwise(temperature)

    def is_near_city(lat: Column, lon: Column) -> Column:
        position = struct(lat.alias("latitude"), lon.alias("longitude"))
        return is_valid_coordinate(lat, lon) & (
            distance_km(position, col("place")) <= city_radius_km
        )

    def swap_columns(
        first_col: str, second_col: str, condition: Column
    ) -> dict[str, Column]:
        return {
            target: when(condition, col(source)).otherwise(col(target))
            for target, source in ((first_col, second_col), (second_col, first_col))
        }

    return {
        "name": {"city": coalesce("place.city", "city")},
        "missing_marker": {
            name: nullif(value, lit(_MISSING_VALUE_SENTINEL))
            for name, value in temperatures.items()
        },
        "kelvin": {
            name: convert_if_kelvin(value) for name, value in temperatures.items()
        },
        "swapped_extremes": swap_columns(
            "temp_min", "temp_max", col("temp_min") > col("temp_max")
        ),
        "zero_position": {
            name: when(is_zero_position, None).otherwise(col(name))
            for name in ("latitude", "longitude")
        },
        "swapped_position": swap_columns(
            "latitude",
            "longitude",
            ~is_near_city(latitude, longitude) & is_near_city(longitude, latitude),
        ),
    }
