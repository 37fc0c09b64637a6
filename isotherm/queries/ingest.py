"""Queries that fetch and ingest lookups, replaying ``api_responses`` instead of calling the API."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from isotherm.functions.clock import format_timestamp, timestamp_literal
from isotherm.operators import replies
from isotherm.plans import fetch
from isotherm.plans.ingest import (
    TRACED_RECORD_SCHEMA,
    Ingest,
    run_summary,
    with_outcomes,
)
from isotherm.queries.lookups import VALID_COORDINATES_SQL
from isotherm.queries.shared_sql import FLAT_REPLIES_SQL, RECORD_SQL
from isotherm.records import RECORD_FIELDS
from isotherm.sources.inputs import load
from isotherm.sources.landing import LandingZone
from isotherm.sources.service import RecordedTransport, ReplayClient, RetryingClient
from isotherm.workspace import new_scratch_path

LAST_CALLS_SQL = """(
    SELECT request_id, attempt::INT AS calls, http_status,
           if(received_at IS NULL, 'timeout', error_kind) AS error_kind, body
    FROM (SELECT request_id, unnest([1, 2, 3]) AS attempt FROM lookup_requests)
    LEFT JOIN (SELECT DISTINCT * FROM api_responses) USING (request_id, attempt)
    WHERE attempt = 3 OR (http_status < 500 AND http_status <> 429)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt) = 1
)"""


def _retrying_client(spark: SparkSession, data_dir: str) -> RetryingClient:
    """Build a client with no retry delay and large batches, since recorded responses are free to replay."""
    transport = RecordedTransport(load(spark, data_dir, "api_responses"))
    return RetryingClient(transport, pause_seconds=0, chunk_calls=100_000_000)


def _build_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Ingest, LandingZone]:
    output_path = output_dir or new_scratch_path(spark, "ingest")
    landing_zone = LandingZone(spark, f"{output_path}/landing", TRACED_RECORD_SCHEMA)
    return (
        Ingest(
            landing_zone,
            ReplayClient(load(spark, data_dir, "api_responses")),
            output_path,
        ),
        landing_zone,
    )


def fetch_by_city(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the final response for each distinct city name per run, after up to three attempts."""
    lookups = load(spark, data_dir, "lookup_requests")
    return fetch.fetch_by_city(
        lookups,
        _retrying_client(spark, data_dir),
        output_dir or new_scratch_path(spark, "calls"),
    )


FETCH_BY_CITY_SQL = f"""
    FROM (
        SELECT min(request_id) AS request_id, run_id, city_text, count(*) AS requests
        FROM lookup_requests WHERE choice = '1' AND city_text IS NOT NULL GROUP BY ALL
    ) JOIN {LAST_CALLS_SQL} USING (request_id)
"""


def fetch_by_coordinates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each coordinate lookup's final response after up to three attempts; invalid lookups are not sent."""
    lookups = load(spark, data_dir, "lookup_requests")
    output_path = output_dir or new_scratch_path(spark, "calls")
    return fetch.fetch_by_coordinates(
        lookups, _retrying_client(spark, data_dir), output_path
    )


FETCH_BY_COORDINATES_SQL = f"""
    FROM {VALID_COORDINATES_SQL} JOIN {LAST_CALLS_SQL} USING (request_id)
    UNION ALL BY NAME
    SELECT request_id, 0 AS calls, 'bad_coordinates' AS error_kind
    FROM lookup_requests ANTI JOIN {VALID_COORDINATES_SQL} USING (request_id) WHERE choice = '2'
"""


def split_failed_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write accepted and rejected responses separately, and return each one's status and rejection reason."""
    responses = fetch.split_replies(
        load(spark, data_dir, "api_responses"),
        output_dir or new_scratch_path(spark, "replies"),
    )
    return responses.select(
        "request_id", "attempt", "http_status", "accepted", "reason"
    )


SPLIT_FAILED_RESPONSES_SQL = """
    SELECT DISTINCT request_id, attempt, http_status, coalesce(http_status < 400, false) AS accepted,
           CASE WHEN http_status IS NULL THEN coalesce(error_kind, 'unknown')
                WHEN http_status >= 500 THEN 'server_error'
                WHEN http_status >= 400 THEN 'client_error' END AS reason
    FROM api_responses
"""


def flatten_payload(
    spark: SparkSession, data_dir: str, time_zone: str = "Europe/Rome"
) -> DataFrame:
    """Flatten each accepted response into a record, adding its timestamp formatted in ``time_zone``."""
    return replies.flatten_replies(load(spark, data_dir, "api_responses"), time_zone)


FLATTEN_PAYLOAD_SQL = f"""
    SELECT request_id, attempt, {RECORD_SQL},
           strftime(timezone('Europe/Rome', timezone('UTC', timestamp)), '%Y-%m-%d %H:%M:%S') AS local_text
    FROM {FLAT_REPLIES_SQL} WHERE http_status < 400
"""


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each accepted response's epoch seconds to a timestamp and a string in the landing file format."""
    flat_df = replies.flatten_replies(load(spark, data_dir, "api_responses"), "UTC")
    return flat_df.select(
        "request_id",
        "attempt",
        "timestamp",
        format_timestamp(col("timestamp")).alias("timestamp_text"),
    )


EPOCH_TO_TIMESTAMP_SQL = f"""
    SELECT request_id, attempt, timestamp, strftime(timestamp, '%Y-%m-%d %H:%M:%S') AS timestamp_text
    FROM {FLAT_REPLIES_SQL} WHERE http_status < 400
"""


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: each payload field's JSON types and when they were first and last seen."""
    return replies.field_drift(load(spark, data_dir, "api_responses"))


PAYLOAD_FIELD_DRIFT_SQL = """
    WITH RECURSIVE fields AS (
        SELECT request_id, attempt, received_at, NULL::VARCHAR AS field_path, try_cast(body AS JSON) AS content
        FROM api_responses WHERE http_status < 400
        UNION ALL
        SELECT request_id, attempt, received_at, concat_ws('.', field_path, child.key), child.value
        FROM (FROM fields WHERE json_type(content) = 'OBJECT'), json_each(content) child
    )
    SELECT field_path,
           CASE WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN json_type(content) = 'VARCHAR' THEN 'string'
                ELSE lower(json_type(content)) END AS json_kind,
           count(DISTINCT (request_id, attempt)) AS replies,
           min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM fields WHERE field_path IS NOT NULL GROUP BY ALL
"""


def ingest_lookups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all lookups into the landing zone, and return each lookup's outcome and record."""
    ingest, _ = _build_ingest(spark, data_dir, output_dir)
    outcomes = ingest.run(load(spark, data_dir, "lookup_requests"))
    return outcomes.select("request_id", "source", "outcome", *RECORD_FIELDS)


INGEST_LOOKUPS_SQL = f"""
    WITH checked AS (
        SELECT *, CASE choice WHEN '1' THEN 'by_city' WHEN '2' THEN 'by_location' END AS source,
               CASE WHEN source IS NULL THEN 'bad_choice'
                    WHEN attempt IS NULL THEN 'no_reply'
                    WHEN http_status IS NULL OR http_status >= 400 THEN 'failed'
                    WHEN timestamp IS NULL OR city IS NULL
                      OR temp + temp_max + temp_min + latitude + longitude IS NULL THEN 'bad_body'
                    ELSE 'landed' END AS outcome
        FROM lookup_requests LEFT JOIN {FLAT_REPLIES_SQL} USING (request_id)
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC) = 1
    )
    SELECT request_id, source, outcome, {RECORD_SQL} FROM checked WHERE outcome = 'landed'
    UNION ALL BY NAME SELECT request_id, source, outcome FROM checked WHERE outcome <> 'landed'
"""


def lookup_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's lookups by outcome, along with the number that were retried."""
    latest_responses = replies.last_replies(
        load(spark, data_dir, "api_responses")
    ).withColumnRenamed("attempt", "calls")
    return run_summary(
        with_outcomes(load(spark, data_dir, "lookup_requests"), latest_responses)
    )


LOOKUP_RUN_SUMMARY_SQL = f"""
    SELECT run_id, min(requested_at) AS started_at, count(*) AS requests,
           count(*) FILTER (outcome = 'bad_choice') AS bad_choice, count(*) FILTER (outcome = 'no_reply') AS no_reply,
           count(*) FILTER (outcome = 'failed') AS failed, count(*) FILTER (outcome = 'bad_body') AS bad_body,
           count(*) FILTER (outcome = 'landed') AS landed,
           count(*) FILTER (request_id IN (SELECT request_id FROM api_responses WHERE attempt > 1)) AS retried
    FROM ({INGEST_LOOKUPS_SQL}) JOIN lookup_requests USING (request_id) GROUP BY run_id
"""


def resume_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run_until: str = "2024-01-01",
) -> DataFrame:
    """Ingest lookups made before ``first_run_until``, rerun with all lookups, and return the landing records."""
    ingest, landing_zone = _build_ingest(spark, data_dir, output_dir)
    lookups = load(spark, data_dir, "lookup_requests")
    ingest.run(lookups.filter(col("requested_at") < timestamp_literal(first_run_until)))
    ingest.run(lookups)
    return landing_zone.records().select(
        "request_id", "source", "landed_by", *RECORD_FIELDS
    )


RESUME_INGEST_SQL = f"""
    SELECT request_id, source, if(requested_at < '2024-01-01', 1, 2) AS landed_by, {RECORD_SQL}
    FROM ({INGEST_LOOKUPS_SQL}) JOIN lookup_requests USING (request_id) WHERE outcome = 'landed'
"""


def resend_failed_lookups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Send each lookup once, retry failures caused by an outage or a rejected API key, and return the outcomes."""
    output_path = output_dir or new_scratch_path(spark, "ingest")
    landing_zone = LandingZone(spark, f"{output_path}/landing")
    responses = load(spark, data_dir, "api_responses")
    initial_ingest, retry_ingest = (
        Ingest(
            landing_zone,
            ReplayClient(responses.filter(col("attempt") == attempt)),
            output_path,
        )
        for attempt in (1, 2)
    )
    initial_ingest.run(load(spark, data_dir, "lookup_requests"))
    retry_ingest.resend_lost()
    outcomes = retry_ingest.outcomes().filter(col("source").isNotNull())
    return outcomes.select("request_id", "source", "resent", "outcome", *RECORD_FIELDS)


RESEND_FAILED_LOOKUPS_SQL = f"""
    WITH planned AS (
        SELECT request_id, if(choice = '1', 'by_city', 'by_location') AS source,
               request_id NOT IN (
                   SELECT request_id FROM api_responses
                   WHERE attempt = 1 AND http_status < 500 AND http_status NOT IN (401, 429)
               ) AS resent
        FROM lookup_requests WHERE choice IN ('1', '2')
    ), checked AS (
        SELECT planned.*, {RECORD_SQL},
               CASE WHEN attempt IS NULL THEN 'no_reply'
                    WHEN http_status IS NULL OR http_status >= 400 THEN 'failed'
                    WHEN timestamp IS NULL OR city IS NULL
                      OR temp + temp_max + temp_min + latitude + longitude IS NULL THEN 'bad_body'
                    ELSE 'landed' END AS outcome
        FROM planned
        LEFT JOIN {FLAT_REPLIES_SQL} reply ON reply.request_id = planned.request_id AND attempt = if(resent, 2, 1)
    )
    SELECT request_id, source, resent, outcome, {RECORD_SQL} FROM checked WHERE outcome = 'landed'
    UNION ALL BY NAME SELECT request_id, source, resent, outcome FROM checked WHERE outcome <> 'landed'
"""
