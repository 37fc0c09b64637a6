"""Queries on lookup requests. None of them call the API."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import lookups, reply_cache, sketches, spelling
from isotherm.queries.shared_sql import distance_sql
from isotherm.sources.inputs import load
from isotherm.sources.service import DEFAULT_BASE_URL

VALID_COORDINATES_SQL = r"""(
    SELECT request_id, try_cast(lat_text AS DOUBLE) AS latitude, try_cast(lon_text AS DOUBLE) AS longitude
    FROM lookup_requests
    WHERE choice = '2' AND abs(latitude) <= 90 AND abs(longitude) <= 180
      AND regexp_full_match(lat_text, ' *[+-]?\d+(\.\d+)? *') AND regexp_full_match(lon_text, ' *[+-]?\d+(\.\d+)? *')
)"""


def build_request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request URL for each lookup, without the API key."""
    return lookups.request_urls(
        load(spark, data_dir, "lookup_requests"), DEFAULT_BASE_URL
    )


BUILD_REQUEST_URLS_SQL = """
    SELECT request_id,
           CASE choice WHEN '1' THEN 'by_city' WHEN '2' THEN 'by_location' END AS source,
           'https://weather.example/current'
           || CASE choice WHEN '1' THEN '?q=' || texts[1] WHEN '2' THEN '?lat=' || texts[2] || '&lon=' || texts[3] END
           || '&units=metric' AS url
    FROM (
        SELECT *, [url_encode(typed).replace('%20', '+').replace('%2A', '*').replace('~', '%7E')
                   FOR typed IN [city_text, lat_text, lon_text]] AS texts
        FROM lookup_requests
    )
"""


def nearest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each coordinate lookup to the nearest known place within 25 km."""
    return lookups.resolve_coordinates(
        load(spark, data_dir, "lookup_requests"), load(spark, data_dir, "places")
    )


NEAREST_PLACE_SQL = f"""
    SELECT request_id, r.latitude, r.longitude, place_id, place_name,
           CASE WHEN place_id IS NOT NULL THEN {distance_sql("r", "p")} END AS distance_km
    FROM {VALID_COORDINATES_SQL} r LEFT JOIN places p ON {distance_sql("r", "p")} <= 25
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY distance_km, place_id) = 1
"""


def suggest_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each requested city name to the most likely known place."""
    return spelling.suggest_city_names(
        load(spark, data_dir, "lookup_requests"), load(spark, data_dir, "places")
    )


def answer_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each city lookup to the latest reading ingested as of the request time, up to 24 hours old."""
    return lookups.answer_from_history(
        load(spark, data_dir, "lookup_requests"), load(spark, data_dir, "observations")
    )


ANSWER_FROM_HISTORY_SQL = """
    SELECT request_id, timestamp AS date_time, temp AS temperature,
           date_sub('second', timestamp, requested_at) AS age_seconds
    FROM (FROM lookup_requests WHERE choice = '1')
    LEFT JOIN (FROM observations WHERE trim(city, ' ') <> '' AND temp IS NOT NULL)
      ON lower(trim(city, ' ')) = lower(trim(city_text, ' '))
     AND landed_at <= requested_at AND timestamp BETWEEN requested_at - INTERVAL 24 HOUR AND requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY timestamp DESC, landed_at DESC, temp DESC) = 1
"""


def plan_cached_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which lookups need an API call and which can use a cached response (ten-minute TTL)."""
    return reply_cache.plan_cached_lookups(load(spark, data_dir, "lookup_requests"))


PLAN_CACHED_LOOKUPS_SQL = """
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT request_id, requested_at,
               [lower(trim(typed, ' ')) FOR typed IN if(choice = '1', [city_text], [lat_text, lon_text])] AS asked,
               row_number() OVER (PARTITION BY asked ORDER BY requested_at, request_id) AS turn
        FROM lookup_requests WHERE choice IN ('1', '2')
    ), walked AS (
        SELECT request_id, asked, turn, request_id AS served_by, requested_at AS sent_at FROM numbered WHERE turn = 1
        UNION ALL
        SELECT n.request_id, n.asked, n.turn,
               if(n.requested_at >= w.sent_at + INTERVAL 600 SECOND, n.request_id, w.served_by),
               if(n.requested_at >= w.sent_at + INTERVAL 600 SECOND, n.requested_at, w.sent_at)
        FROM walked w JOIN numbered n ON n.asked IS NOT DISTINCT FROM w.asked AND n.turn = w.turn + 1
    )
    SELECT request_id, request_id = served_by AS sent, served_by FROM walked
"""


def approx_top_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most requested city names, with approximate counts."""
    return sketches.top_lookups(load(spark, data_dir, "lookup_requests"))


def stale_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lookup requests for cities whose latest reading is older than their median polling interval."""
    return lookups.stale_locations(load(spark, data_dir, "observations"))


STALE_LOCATIONS_SQL = """
    WITH intervals AS (
        SELECT *, epoch_us(timestamp - lag(timestamp) OVER (PARTITION BY city ORDER BY timestamp)) // 1000000 AS gap
        FROM (
            SELECT DISTINCT city, timestamp FROM observations
            WHERE temp IS NOT NULL AND timestamp > '1970-01-01' AND timestamp <= landed_at AND trim(city, ' ') <> ''
        )
    ), cities AS (
        SELECT city, max(timestamp) AS last_seen, list(gap ORDER BY gap)[(count(gap) + 1) // 2] AS usual_seconds
        FROM intervals WHERE gap IS NOT NULL GROUP BY city
    )
    SELECT * FROM (
        SELECT '1' AS choice, city AS city_text, last_seen, usual_seconds,
               epoch_us((SELECT max(landed_at) FROM observations) - last_seen) // 1000000 - usual_seconds
                   AS overdue_seconds
        FROM cities
    ) WHERE overdue_seconds > 0
"""
