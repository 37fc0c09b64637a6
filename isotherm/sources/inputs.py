"""Schemas and readers for the input tables, each stored as a ``<name>.parquet`` dataset in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.sources.tables import Table

INPUT_SCHEMAS = {
    "observations": (
        "timestamp timestamp_ntz, temp double, temp_max double, temp_min double, latitude double, longitude double, "
        "city string, source string, landed_at timestamp_ntz"
    ),
    "landing_lines": "file_name string, line_no bigint, source string, line_text string",
    "landing_documents": "file_name string, file_text string",
    "lookup_requests": (
        "request_id bigint, run_id bigint, requested_at timestamp_ntz, choice string, city_text string, "
        "lat_text string, lon_text string"
    ),
    "api_responses": (
        "request_id bigint, attempt int, received_at timestamp_ntz, http_status int, error_kind string, "
        "latency_ms int, body string"
    ),
    "feed_events": "event_id bigint, feed string, published_at timestamp_ntz, payload_format string, payload string",
    "archive_readings": (
        "location string, date_time timestamp_ntz, temperature double, max_temperature double, "
        "min_temperature double, landed_at timestamp_ntz"
    ),
    "places": (
        "place_id bigint, place_name string, country string, district string, latitude double, longitude double, "
        "elevation int, time_zone string"
    ),
    "declared_schemas": "schema_name string, declaration string",
}


def read_input(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Read plain Parquet files or the current version of a ``Table``, using the named input's schema."""
    current_version = Table(spark, path).current()
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        current_version.folder if current_version else path
    )


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load an input table from the data directory."""
    return read_input(spark, table_name, f"{data_dir}/{table_name}.parquet")
