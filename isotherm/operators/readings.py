"""Build, deduplicate and rank readings: observations mapped to the report schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    month,
    struct,
)

from isotherm.functions.clock import descending_time_key, month_start

# Maps record fields to report column names.
REPORT_NAMES = {
    "city": "location",
    "timestamp": "date_time",
    "temp": "temperature",
    "temp_max": "max_temperature",
    "temp_min": "min_temperature",
}
READING_COLUMNS = tuple(REPORT_NAMES.values())
PEAK_COLUMNS = ("location", "date_time", "temperature", "max_temperature")

# Ranking columns, in priority order, for selecting the latest reading per location.
LATEST_FIRST = ("date_time", "max_temperature", "temperature", "min_temperature")


def as_readings(observations: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select and rename the five reading columns, keeping any ``extra_cols``."""
    return observations.select(
        *[col(field).alias(name) for field, name in REPORT_NAMES.items()], *extra_cols
    )


def top_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the top row per key, ranked by ``order_by`` descending with nulls last.

    Uses an aggregation instead of a window. Partial aggregation emits one candidate per key from
    each task, so a heavily skewed key does not increase the shuffle size.
    """
    order_cols = {term for term in order_by if isinstance(term, str)}
    payload_cols = [
        name for name in df.columns if name not in key_cols and name not in order_cols
    ]
    top_rows = df.groupBy(*key_cols).agg(
        F.max(struct(*order_by, *payload_cols)).alias("winner")
    )
    return top_rows.select(
        [
            name if name in key_cols else col("winner")[name].alias(name)
            for name in df.columns
        ]
    )


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Select the five reading columns and drop duplicate rows."""
    return readings.select(*READING_COLUMNS).distinct()


def combine_sources(landed: DataFrame, archived: DataFrame) -> DataFrame:
    """Union and deduplicate both sources, adding an ``in_database`` flag and a ``landed_copies`` count."""
    from_database = col("from_database")
    return (
        landed.select(*READING_COLUMNS, lit(False).alias("from_database"))
        .union(archived.select(*READING_COLUMNS, lit(True)))
        .groupBy(*READING_COLUMNS)
        .agg(
            bool_or(from_database).alias("in_database"),
            count_if(~from_database).alias("landed_copies"),
        )
    )


def latest_per_location(readings: DataFrame) -> DataFrame:
    """Return the latest reading per location, breaking ties by highest temperature."""
    return top_row_per_key(readings, ["location"], LATEST_FIRST)


def monthly_peaks(readings: DataFrame) -> DataFrame:
    """Return the hottest reading per location and month of the year (``month_only``), across all years."""
    return _peaks_per_period(readings, "month_only", month("date_time"))


def calendar_month_peaks(readings: DataFrame) -> DataFrame:
    """Return the hottest reading per location and year-month (``month_start``)."""
    return _peaks_per_period(readings, "month_start", month_start("date_time"))


def peak_ranking() -> list[str | Column]:
    """Return the ranking keys for peaks: highest ``max_temperature``, earliest time, then highest ``temperature``."""
    return ["max_temperature", descending_time_key(col("date_time")), "temperature"]


def _peaks_per_period(
    readings: DataFrame, period_name: str, period: Column
) -> DataFrame:
    return top_row_per_key(
        readings.select(*PEAK_COLUMNS, period.alias(period_name)),
        ["location", period_name],
        peak_ranking(),
    )


def coldest_readings(readings: DataFrame, limit: int = 1) -> DataFrame:
    """Return the readings with the lowest ``min_temperature``, breaking ties by location, then time."""
    order_by = (
        "min_temperature",
        "location",
        "date_time",
        "temperature",
        "max_temperature",
    )
    return (
        readings.filter(col("min_temperature").isNotNull())
        .orderBy(*map(asc_nulls_last, order_by))
        .limit(limit)
    )


def hottest_readings(readings: DataFrame, limit: int = 1) -> DataFrame:
    """Return the readings with the highest ``max_temperature``, breaking ties by location, then time."""
    order_by = (
        desc("max_temperature"),
        asc_nulls_last("location"),
        asc_nulls_last("date_time"),
        desc_nulls_last("temperature"),
        desc_nulls_last("min_temperature"),
    )
    return (
        readings.filter(col("max_temperature").isNotNull())
        .orderBy(*order_by)
        .limit(limit)
    )
