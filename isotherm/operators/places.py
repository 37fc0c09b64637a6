"""Join observations to the places table for local-day summaries, country rollups and spatial analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    get,
    greatest,
    grouping_id,
    lit,
    min_by,
)

from isotherm.functions.clock import to_calendar_date, utc_to_local, month_start
from isotherm.operators.neighbourhoods import neighbour_medians
from isotherm.operators.proximity import with_nearby_groups, nearest_places
from isotherm.operators.readings import as_readings
from isotherm.operators.series import aggregate_by_city_period
from isotherm.operators.skew import salted_join
from isotherm.operators.summaries import summary_of_tally, tally
from isotherm.workspace import checkpoint

NEIGHBOURHOOD_KM = 25.0

# IANA zone names that Spark accepts although Java does not list them.
_ZONES_MISSING_FROM_JAVA = ["EST", "HST", "MST"]


def build_city_lookup(places: DataFrame, *columns: str) -> DataFrame:
    """Return one row of place ``columns`` per ``city``; duplicate names resolve to the smallest ``place_id``."""
    grouped = places.groupBy(col("place_name").alias("city"))
    return grouped.agg(*[min_by(name, "place_id").alias(name) for name in columns])


def place_means(
    observations: DataFrame, places: DataFrame, period: Column, *columns: str
) -> DataFrame:
    """Return ``mean_temp`` per period for each city in ``places``, with the requested place ``columns``."""
    means = aggregate_by_city_period(observations, period).drop(
        "readings", "low_temp", "high_temp"
    )
    return means.join(build_city_lookup(places, *columns), "city")


def _is_known_zone(spark: SparkSession, column: str) -> Column:
    """Check whether a column contains an IANA time zone name supported by this Spark installation."""
    java = spark._jvm.java
    supported_zones = (
        java.lang.String.join(" ", java.time.ZoneId.getAvailableZoneIds()).split()
        + _ZONES_MISSING_FROM_JAVA
    )
    zone_literals = ", ".join(
        f"'{name}'"
        for name in sorted(supported_zones)
        if not name.startswith("SystemV/")
    )
    return expr(f"{column} IN ({zone_literals})")


def local_day_summary(observations: DataFrame, places: DataFrame) -> DataFrame:
    """Summarize temperatures by local calendar day. Rows without a known time zone fall back to UTC."""
    zones = build_city_lookup(places, "time_zone").filter(
        _is_known_zone(places.sparkSession, "time_zone")
    )
    readings = as_readings(observations.filter(col("timestamp").isNotNull()))
    readings_with_zone = salted_join(
        readings,
        zones.withColumnRenamed("city", "location"),
        ["location"],
        ["date_time"],
        "left",
    )
    local_day = to_calendar_date(
        utc_to_local(col("date_time"), coalesce("time_zone", lit("UTC")))
    )
    daily_stats = readings_with_zone.groupBy(local_day.alias("local_day")).agg(*tally())
    return daily_stats.select("local_day", "readings", *summary_of_tally())


def country_month_rollup(observations: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate temperatures by country and month, with subtotals for each and a grand total, labelled by ``grain``."""
    grains = lit(["country_month", "country", "month", "total"])
    return (
        aggregate_by_city_period(
            observations, month_start("timestamp").alias("month_start")
        )
        .join(build_city_lookup(places, "country"), "city", "left")
        .cube("country", "month_start")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            F.sum("readings").alias("readings"),
            count_distinct("city").alias("cities"),
            (F.sum(col("mean_temp") * col("readings")) / F.sum("readings")).alias(
                "mean_temp"
            ),
            F.min("low_temp").alias("low_temp"),
            F.max("high_temp").alias("high_temp"),
        )
        .select(
            "grain",
            "country",
            "month_start",
            "readings",
            "cities",
            "mean_temp",
            "low_temp",
            "high_temp",
        )
    )


def neighbour_check(
    observations: DataFrame,
    places: DataFrame,
    radius_km: float = NEIGHBOURHOOD_KM,
    min_neighbours: int = 2,
) -> DataFrame:
    """Compare each place's daily mean with the same-day median of the other places within ``radius_km``."""
    day = to_calendar_date("timestamp").alias("day")
    means = checkpoint(
        place_means(
            observations, places, day, "place_id", "latitude", "longitude"
        ).drop("city")
    )
    return (
        neighbour_medians(means, radius_km)
        .filter(col("neighbours") >= min_neighbours)
        .select(
            "place_id",
            "day",
            col("mean_temp").alias("day_mean"),
            "neighbours",
            "neighbour_median",
        )
        .withColumn("deviation", col("day_mean") - col("neighbour_median"))
    )


def interpolate_unreported_places(
    observations: DataFrame,
    places: DataFrame,
    radius_km: float = NEIGHBOURHOOD_KM,
    max_neighbours: int = 3,
) -> DataFrame:
    """Interpolate missing monthly means from the nearest places that reported in the same month.

    Uses inverse distance weighting with a power of 2. Distances are clamped to at least 100 metres.
    """
    month = month_start("timestamp").alias("month_start")
    means = checkpoint(
        place_means(
            observations, places, month, "place_id", "latitude", "longitude"
        ).drop("city")
    )
    place_months = with_nearby_groups(
        places.select("place_id", "latitude", "longitude"),
        means,
        radius_km,
        "month_start",
    )
    unreported = place_months.join(means, ["place_id", "month_start"], "left_anti")
    weight = F.pow(greatest("distance_km", lit(0.1)), -2)
    return (
        nearest_places(
            unreported, means, radius_km, max_neighbours, same=["month_start"]
        )
        .groupBy("place_id", "month_start")
        .agg(
            count("*").cast("int").alias("donors"),
            min_by("place.place_id", "nearness").alias("nearest_place_id"),
            (F.sum(weight * col("place.mean_temp")) / F.sum(weight)).alias("estimate"),
        )
    )
