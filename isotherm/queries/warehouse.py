"""Warehouse queries: upserts, backfills, incremental loads and dimensional models for reporting tools."""

import datetime
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from isotherm.functions.clock import in_time_range
from isotherm.operators import stations
from isotherm.plans.backfill import backfill
from isotherm.plans.incremental import DailySummaryTable, ReadingsTable
from isotherm.plans.star_schema import StarSchema
from isotherm.queries.shared_sql import (
    AS_READING_SQL,
    CITY_DAYS_SQL,
    PLACE_OF_CITY_SQL,
    SUMMARY_SQL,
)
from isotherm.sources.inputs import load
from isotherm.sources.tables import overwrite_table
from isotherm.workspace import new_scratch_path


def backfill_daily_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: datetime.date | None = None,
    last: datetime.date | None = None,
) -> DataFrame:
    """Backfill the overall summary as of each daily refresh and return all stored runs."""
    return backfill(
        load(spark, data_dir, "observations"),
        output_dir or new_scratch_path(spark, "runs"),
        first,
        last,
    )


BACKFILL_DAILY_RUNS_SQL = f"""
    WITH calendar AS (
        SELECT unnest(generate_series(min(landed_at)::DATE, max(landed_at)::DATE, INTERVAL 1 DAY))::DATE AS run_date
        FROM observations
    ), days AS (
        SELECT landed_at::DATE AS day, count(*) AS arrivals, sum(temp) AS total, count(temp) AS measured,
               min(temp_min) AS coldest, max(temp_max) AS hottest, {SUMMARY_SQL}
        FROM observations GROUP BY day
    )
    SELECT run_date, sum(if(day = run_date, arrivals, 0))::BIGINT AS rows_landed, sum(arrivals)::BIGINT AS rows_seen,
           sum(total) / sum(measured) AS average_temperature, min(minimum_temperature) AS minimum_temperature,
           first(loc_min_temperature ORDER BY coldest, loc_min_temperature) AS loc_min_temperature,
           first(loc_max_temperature ORDER BY hottest DESC, loc_max_temperature) AS loc_max_temperature
    FROM calendar JOIN days ON day <= run_date GROUP BY run_date
"""


def incremental_daily_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_starts: Sequence[str] = ("2024-01-01", "2024-07-01"),
) -> DataFrame:
    """Build the daily summary table incrementally, in batches ordered by ``landed_at``, and return it."""
    summary_table = DailySummaryTable(
        spark, output_dir or new_scratch_path(spark, "daily-summary")
    )
    observations_df = load(spark, data_dir, "observations")
    for batch, (start, end) in enumerate(
        pairwise([None, *batch_starts, None]), start=1
    ):
        summary_table.apply(
            observations_df.filter(in_time_range(col("landed_at"), start, end)), batch
        )
    return summary_table.read()


INCREMENTAL_DAILY_SUMMARY_SQL = f"""
    SELECT timestamp::DATE AS day, count(*) AS readings, {SUMMARY_SQL},
           min(batch) AS first_batch, max(batch) AS last_batch
    FROM (SELECT *, 1 + (landed_at >= '2024-01-01')::INT + (landed_at >= '2024-07-01')::INT AS batch FROM observations)
    GROUP BY day
"""


def upsert_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the observations into a stored copy of the archive and return the merged table."""
    table = ReadingsTable(spark, output_dir or new_scratch_path(spark, "readings"))
    table.create_if_missing(load(spark, data_dir, "archive_readings"))
    table.merge(load(spark, data_dir, "observations"))
    return table.read()


UPSERT_READINGS_SQL = f"""
    WITH changes AS (
        SELECT {AS_READING_SQL}, landed_at FROM observations WHERE city IS NOT NULL AND timestamp IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY city, timestamp ORDER BY landed_at DESC, temp DESC, temp_max DESC, temp_min DESC) = 1
    ), applied AS (
        SELECT c.*, if(a.landed_at IS NULL, 'inserted', 'updated') AS action
        FROM changes c LEFT JOIN archive_readings a USING (location, date_time)
        WHERE a.landed_at IS NULL OR c.landed_at > a.landed_at
    )
    FROM applied
    UNION ALL BY NAME SELECT *, 'kept' AS action FROM archive_readings ANTI JOIN applied USING (location, date_time)
"""


def location_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return an SCD Type 2 dimension of each city's station coordinates, with validity periods."""
    history_df = stations.location_history(load(spark, data_dir, "observations"))
    return overwrite_table(
        history_df, output_dir or new_scratch_path(spark, "location-history")
    )


LOCATION_HISTORY_SQL = """
    WITH positions AS (
        FROM observations
        WHERE source = 'by_city' AND city IS NOT NULL AND timestamp IS NOT NULL AND latitude + longitude IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY city, timestamp ORDER BY landed_at DESC, latitude DESC, longitude DESC) = 1
    ), marked AS (
        SELECT *, [latitude, longitude] IS DISTINCT FROM
                  lag([latitude, longitude]) OVER (PARTITION BY city ORDER BY timestamp) AS moved
        FROM positions
    ), numbered AS (
        SELECT *, (sum(moved::INT) OVER (PARTITION BY city ORDER BY timestamp))::INT AS version_no FROM marked
    )
    SELECT city, version_no, latitude, longitude, min(timestamp) AS valid_from,
           lead(min(timestamp)) OVER (PARTITION BY city ORDER BY version_no) AS valid_to, count(*) AS readings
    FROM numbered GROUP BY city, version_no, latitude, longitude
"""


def star_schema_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the daily fact table and its dimensions and return the joined result."""
    star_schema = StarSchema(spark, output_dir or new_scratch_path(spark, "star"))
    star_schema.load(
        load(spark, data_dir, "observations"), load(spark, data_dir, "places")
    )
    return star_schema.read()


# The joined star schema, excluding the location surrogate keys because their values are arbitrary.
DAILY_FACTS_SQL = f"""
    SELECT city, day, strftime(day, '%Y%m%d')::INT AS date_key, place_id, country,
           readings, mean_temp, low_temp, high_temp
    FROM {CITY_DAYS_SQL} LEFT JOIN {PLACE_OF_CITY_SQL} USING (city)
"""
