"""Data quality and completeness queries for observations."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import quality, repair, sketches
from isotherm.plans import screening
from isotherm.queries.shared_sql import RECORD_SQL, REVISED_SERIES_SQL, distance_sql
from isotherm.sources.inputs import load
from isotherm.sources.tables import overwrite_table
from isotherm.workspace import new_scratch_path


def validate_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid observations, and return the quarantined rows with every validation rule they fail."""
    output_path = output_dir or new_scratch_path(spark, "validated")
    return screening.screen_observations(
        load(spark, data_dir, "observations"), output_path
    ).quarantine


VALIDATE_OBSERVATIONS_SQL = f"""
    SELECT {RECORD_SQL}, source, landed_at, concat_ws(',',
        CASE WHEN timestamp IS NULL OR timestamp <= '1970-01-01' OR timestamp > landed_at THEN 'bad_time' END,
        CASE WHEN city IS NULL OR trim(city, ' ') = '' THEN 'no_city' END,
        CASE WHEN temp IS NULL THEN 'no_temp' END,
        CASE WHEN least(temp, temp_max, temp_min) < -90 OR greatest(temp, temp_max, temp_min) > 60
             THEN 'temp_range' END,
        CASE WHEN temp_min > temp OR temp_min > temp_max OR temp > temp_max THEN 'temp_order' END,
        CASE WHEN abs(latitude) > 90 OR abs(longitude) > 180 OR (latitude = 0 AND longitude = 0)
             THEN 'bad_position' END) AS reasons
    FROM observations WHERE reasons <> ''
"""


def repair_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct unambiguous data errors, and return all observations with the names of the repairs applied."""
    return repair.repair_observations(
        load(spark, data_dir, "observations"), load(spark, data_dir, "places")
    )


REPAIR_OBSERVATIONS_SQL = f"""
    WITH spellings AS (
        SELECT city, p AS place FROM (SELECT DISTINCT city FROM observations)
        JOIN places p ON lower(nfc_normalize(trim(city, ' ' || chr(160))))
                       = lower(nfc_normalize(trim(place_name, ' ' || chr(160))))
        QUALIFY row_number() OVER (PARTITION BY city ORDER BY place_name <> city, place_id) = 1
    ), examined AS (
        SELECT *, [if(t - 273.15 BETWEEN -90 AND 60, round(t - 273.15, 2), nullif(t, -999))
                   FOR t IN [temp, temp_max, temp_min]] AS celsius,
               latitude = 0 AND longitude = 0 AS at_zero,
               NOT at_zero AND NOT (abs(latitude) <= 90 AND {distance_sql("o", "place")} <= 50)
               AND abs(longitude) <= 90 AND abs(latitude) <= 180 AND {distance_sql("turned", "place")} <= 50 AS turn
        FROM (SELECT *, struct_pack(latitude := longitude, longitude := latitude) AS turned FROM observations) o
        LEFT JOIN spellings USING (city)
    )
    SELECT timestamp, celsius[1] AS temp,
           celsius[if(celsius[3] > celsius[2], 3, 2)] AS temp_max,
           celsius[if(celsius[3] > celsius[2], 2, 3)] AS temp_min,
           if(at_zero, NULL, if(turn, e.longitude, e.latitude)) AS latitude,
           if(at_zero, NULL, if(turn, e.latitude, e.longitude)) AS longitude,
           coalesce(place.place_name, city) AS city, source, landed_at,
           concat_ws(',',
               if(place.place_name <> e.city, 'name', NULL),
               if(-999 IN (e.temp, e.temp_max, e.temp_min), 'missing_marker', NULL),
               if(celsius[1] <> e.temp OR celsius[2] <> e.temp_max OR celsius[3] <> e.temp_min, 'kelvin', NULL),
               if(celsius[3] > celsius[2], 'swapped_extremes', NULL),
               if(at_zero, 'zero_position', NULL),
               if(turn, 'swapped_position', NULL)) AS repairs
    FROM examined e
"""


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching, conflicting and single-source readings per city across name and coordinate lookups."""
    return quality.reconcile_sources(load(spark, data_dir, "observations"))


RECONCILE_SOURCES_SQL = """
    SELECT city, count(*) FILTER (located IS NULL) AS only_by_city, count(*) FILTER (named IS NULL) AS only_by_location,
           count(*) FILTER (named = located) AS agreeing, count(*) FILTER (named <> located) AS differing
    FROM (
        SELECT city, timestamp,
               list_sort(list(DISTINCT [temp, temp_max, temp_min]) FILTER (source = 'by_city')) AS named,
               list_sort(list(DISTINCT [temp, temp_max, temp_min]) FILTER (source = 'by_location')) AS located
        FROM observations WHERE city IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
    ) GROUP BY city
"""


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a city has no temperature readings."""
    return quality.coverage_gaps(load(spark, data_dir, "observations"))


COVERAGE_GAPS_SQL = """
    SELECT city, day + 1 AS first_missing, next_day - 1 AS last_missing, (next_day - day - 1)::INT AS missing_days
    FROM (
        SELECT city, timestamp::DATE AS day, lead(day) OVER (PARTITION BY city ORDER BY day) AS next_day
        FROM observations
        WHERE city IS NOT NULL AND temp IS NOT NULL AND timestamp > '1970-01-01' AND timestamp <= landed_at
    ) WHERE missing_days > 0
"""


def suspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and stuck values in each city's time series."""
    return quality.suspect_readings(load(spark, data_dir, "observations"))


SUSPECT_READINGS_SQL = f"""
    WITH steps AS (
        SELECT *, round(temp - lag(temp) OVER series, 2) AS above_previous,
               round(temp - lead(temp) OVER series, 2) AS above_next,
               lag(timestamp) OVER series >= timestamp - INTERVAL 48 HOUR
                   AND lead(timestamp) OVER series <= timestamp + INTERVAL 48 HOUR AS enclosed,
               row_number() OVER series - row_number() OVER (PARTITION BY city, temp ORDER BY timestamp) AS run
        FROM {REVISED_SERIES_SQL} WINDOW series AS (PARTITION BY city ORDER BY timestamp)
    )
    SELECT city, timestamp, temp,
           CASE WHEN enclosed AND (least(above_previous, above_next) > 15 OR greatest(above_previous, above_next) < -15)
                THEN 'spike'
                WHEN count(*) OVER (PARTITION BY city, temp, run) >= 6 THEN 'stuck' END AS flag
    FROM steps QUALIFY flag IS NOT NULL
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion latency by source and month, with exact percentiles."""
    return quality.late_arrival_profile(load(spark, data_dir, "observations"))


LATE_ARRIVAL_PROFILE_SQL = """
    SELECT source, date_trunc('month', landed_at)::DATE AS month_start, count(*) AS readings,
           count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 86400) AS late,
           list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS median_delay,
           list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay, max(delay) AS max_delay
    FROM (SELECT *, date_sub('second', timestamp, landed_at) AS delay FROM observations WHERE timestamp IS NOT NULL)
    GROUP BY source, month_start
"""


def approx_distinct_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches, and use them to estimate distinct city and reading counts."""
    monthly_sketches = sketches.coverage_sketches(load(spark, data_dir, "observations"))
    return sketches.coverage_estimates(
        overwrite_table(
            monthly_sketches, output_dir or new_scratch_path(spark, "coverage")
        )
    )
