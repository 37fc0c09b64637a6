"""Lookup operators that prepare service requests or answer them from stored data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    lag,
    lit,
    struct,
    trim,
)

from isotherm.functions.clock import (
    MICROS_PER_HOUR,
    floor_div,
    to_micros,
    seconds_between,
)
from isotherm.functions.lookups import (
    is_by_city,
    is_by_coordinates,
    lookup_source,
    normalized,
    request_url,
    typed_position,
)
from isotherm.operators.places import NEIGHBOURHOOD_KM
from isotherm.operators.proximity import nearest_places
from isotherm.operators.quality import has_valid_timestamp
from isotherm.operators.quantiles import exact_percentiles
from isotherm.operators.series import with_series_window_columns, has_city_and_time
from isotherm.operators.skew import salted_join, small_tasks
from isotherm.workspace import checkpoint


def request_urls(lookups: DataFrame, base_url: str) -> DataFrame:
    """Return the ``source`` and request URL of each lookup."""
    return lookups.select(
        "request_id",
        lookup_source().alias("source"),
        request_url(base_url).alias("url"),
    )


def resolve_coordinates(
    lookups: DataFrame, places: DataFrame, radius_km: float = NEIGHBOURHOOD_KM
) -> DataFrame:
    """Match each valid coordinate lookup to the nearest place, with nulls if none is within ``radius_km``."""
    coordinate_cols = ["latitude", "longitude"]
    requests = (
        lookups.filter(is_by_coordinates())
        .select("request_id", inline(array(typed_position())))
        .filter(col("latitude").isNotNull())
    )
    place_coordinates = places.select("place_id", "place_name", *coordinate_cols)
    nearest = nearest_places(
        requests.select(coordinate_cols).distinct(), place_coordinates, radius_km
    ).select(*coordinate_cols, "place.place_id", "place.place_name", "distance_km")
    resolved = salted_join(requests, nearest, coordinate_cols, ["request_id"], "left")
    return resolved.select("request_id", *nearest.columns)


def stale_locations(observations: DataFrame) -> DataFrame:
    """Build lookups for cities whose latest reading is older than their usual reporting interval.

    ``usual_seconds`` is the lower median interval over the full history. Staleness is measured against
    the latest ``landed_at``, so the result does not depend on when the job runs.
    """
    valid_observations = observations.filter(
        (trim("city") != "") & col("temp").isNotNull() & has_valid_timestamp()
    )
    intervals = with_series_window_columns(
        valid_observations.select("city", "timestamp").distinct(),
        1,
        lambda window: {
            "seconds": seconds_between(lag("timestamp").over(window), col("timestamp"))
        },
    )
    seconds_since_last_seen = seconds_between(
        col("last_seen"), observations.agg(F.max("landed_at")).scalar()
    )
    with small_tasks(observations):
        histogram = checkpoint(
            intervals.filter(col("seconds").isNotNull())
            .groupBy("city", "seconds")
            .agg(count("*").alias("count"), F.max("timestamp").alias("last_seen"))
        )
        return checkpoint(
            histogram.groupBy("city")
            .agg(F.max("last_seen").alias("last_seen"))
            .join(
                exact_percentiles(
                    histogram, ["city"], "seconds", {"usual_seconds": 50}
                ),
                "city",
            )
            .select(
                lit("1").alias("choice"),
                col("city").alias("city_text"),
                "last_seen",
                "usual_seconds",
            )
            .withColumn(
                "overdue_seconds", seconds_since_last_seen - col("usual_seconds")
            )
            .filter(col("overdue_seconds") > 0)
        )


def answer_from_history(
    lookups: DataFrame, observations: DataFrame, max_age_hours: int = 24
) -> DataFrame:
    """Answer each city lookup with the latest reading available at request time, up to ``max_age_hours`` old.

    The as-of join unions readings and request times and takes a running maximum per city name, which
    avoids a many-to-many join. The window is partitioned into time blocks of ``max_age_hours``, each
    seeded with the latest reading from the previous block.
    """
    max_age_micros = max_age_hours * MICROS_PER_HOUR
    requests = lookups.filter(is_by_city()).select(
        "request_id",
        "requested_at",
        normalized("city_text").alias("name"),
        to_micros(col("requested_at")).alias("at"),
    )
    request_times = requests.filter(col("name") != "").select("name", "at")
    answers = (
        _join_readings_as_of(
            request_times, _readings_by_available_time(observations), max_age_micros
        )
        .select(
            "name",
            "at",
            col("reading.timestamp").alias("date_time"),
            col("reading.temp").alias("temperature"),
        )
        .filter(col("at") - to_micros(col("date_time")) <= max_age_micros)
    )
    age = seconds_between(col("date_time"), col("requested_at"))
    answered = salted_join(requests, answers, ["name", "at"], ["request_id"], "left")
    return answered.select(
        "request_id", "date_time", "temperature", age.alias("age_seconds")
    )


def _readings_by_available_time(observations: DataFrame) -> DataFrame:
    """Return the latest ``reading`` per name and availability time (the later of event time and arrival time)."""
    available_at = to_micros(greatest("timestamp", "landed_at"))
    return (
        observations.filter(has_city_and_time() & col("temp").isNotNull())
        .groupBy(normalized("city").alias("name"), available_at.alias("at"))
        .agg(F.max(struct("timestamp", "landed_at", "temp")).alias("reading"))
    )


def _join_readings_as_of(
    request_times: DataFrame, readings: DataFrame, block_micros: int
) -> DataFrame:
    """Return the latest reading as of each distinct request time, from the same or the previous time block."""
    at, block = col("at"), col("block")
    request_times, readings = (
        df.withColumn("block", floor_div(at, block_micros))
        for df in (request_times, readings)
    )
    required_blocks = request_times.select(
        "name", explode(array(block - 1, block)).alias("block")
    ).distinct()
    return (
        readings.join(required_blocks, ["name", "block"], "left_semi")
        .withColumn("block", explode(array(block, block + 1)))
        .withColumn("at", greatest(at, block * block_micros))
        .unionByName(
            request_times.withColumn("asked", lit(True)), allowMissingColumns=True
        )
        .groupBy("name", "block", "at")
        .agg(F.max("reading").alias("reading"), F.max("asked").alias("asked"))
        .withColumn(
            "reading",
            F.max("reading").over(Window.partitionBy("name", "block").orderBy("at")),
        )
        .filter("asked")
    )
