"""Data quality checks: rule violations, source reconciliation, coverage gaps, sensor faults and late arrivals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    greatest,
    lead,
    least,
    lit,
    trim,
    when,
)
from pyspark.sql.window import WindowSpec

from isotherm.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    to_calendar_date,
    epoch,
    month_start,
    to_micros,
    seconds_between,
)
from isotherm.functions.columns import all_of, any_of, concat_matching_names
from isotherm.functions.geo import is_valid_coordinate
from isotherm.operators.quantiles import exact_percentiles
from isotherm.operators.series import (
    with_series_window_columns,
    has_city_and_time,
    is_plausible,
    get_latest_revisions,
)
from isotherm.operators.skew import small_tasks
from isotherm.records import BY_CITY, BY_LOCATION, TEMPERATURE_FIELDS
from isotherm.workspace import checkpoint


def has_valid_timestamp() -> Column:
    """Check that the timestamp is non-null, after the epoch and no later than ``landed_at``."""
    timestamp = col("timestamp")
    return (
        timestamp.isNotNull() & (timestamp > epoch()) & (timestamp <= col("landed_at"))
    )


def with_rule_violations(observations: DataFrame) -> DataFrame:
    """Add ``reasons``: the names of the validation rules a row fails, or an empty string for a valid row."""
    temp, temp_max, temp_min = map(col, TEMPERATURE_FIELDS)
    latitude = col("latitude")
    longitude = col("longitude")
    rules = {
        "bad_time": ~has_valid_timestamp(),
        "no_city": col("city").isNull() | (trim("city") == ""),
        "no_temp": temp.isNull(),
        "temp_range": any_of(~is_plausible(name) for name in TEMPERATURE_FIELDS),
        "temp_order": (temp_min > temp) | (temp_min > temp_max) | (temp > temp_max),
        "bad_position": ~is_valid_coordinate(latitude, longitude)
        | ((latitude == 0) & (longitude == 0)),
    }
    return observations.withColumn("reasons", concat_matching_names(rules))


def reconcile_sources(observations: DataFrame) -> DataFrame:
    """Count, per city, the timestamps found in only one source and those where the sources agree or differ.

    The sources agree if both reported the same distinct combinations of temperature values.
    """
    by_city = col(BY_CITY)
    by_location = col(BY_LOCATION)
    sources_agree = col("all_shared")
    return (
        observations.filter(has_city_and_time())
        .groupBy("city", "timestamp", *TEMPERATURE_FIELDS)
        .agg(
            *[
                bool_or(col("source") == source).alias(source)
                for source in (BY_CITY, BY_LOCATION)
            ]
        )
        .groupBy("city", "timestamp")
        .agg(
            bool_or(by_city).alias(BY_CITY),
            bool_or(by_location).alias(BY_LOCATION),
            bool_and(by_city & by_location).alias("all_shared"),
        )
        .groupBy("city")
        .agg(
            count_if(by_city & ~by_location).alias("only_by_city"),
            count_if(by_location & ~by_city).alias("only_by_location"),
            count_if(sources_agree).alias("agreeing"),
            count_if(by_city & by_location & ~sources_agree).alias("differing"),
        )
    )


def coverage_gaps(observations: DataFrame) -> DataFrame:
    """Find the date ranges with no temperature between each city's first and last reported days."""
    covered_days = (
        observations.filter(
            col("city").isNotNull() & col("temp").isNotNull() & has_valid_timestamp()
        )
        .select("city", to_calendar_date("timestamp").alias("day"))
        .distinct()
    )
    next_covered_day = lead("day").over(Window.partitionBy("city").orderBy("day"))
    return covered_days.select(
        "city",
        date_add("day", 1).alias("first_missing"),
        date_sub(next_covered_day, 1).alias("last_missing"),
        (datediff(next_covered_day, "day") - 1).alias("missing_days"),
    ).filter(col("missing_days") > 0)


def suspect_readings(
    observations: DataFrame,
    spike_degrees: float = 15,
    spike_hours: int = 48,
    stuck_length: int = 6,
) -> DataFrame:
    """Return likely sensor faults in each city's time series, with the fault type in ``flag``.

    A ``spike`` is more than ``spike_degrees`` above both adjacent readings or below both, and at most
    ``spike_hours`` from each. A reading is ``stuck`` if it is in a run of at least ``stuck_length`` equal values.
    """
    max_offset = max(stuck_length - 1, 1)
    temp = col("temp")
    timestamp_micros = to_micros(col("timestamp"))

    def build_flag_column(window: WindowSpec) -> dict[str, Column]:
        def get_value_at_offset(name: str, offset: int) -> Column:
            return lead(name, offset).over(window)

        def count_consecutive_equal(direction: int) -> Column:
            mismatches = [
                ~get_value_at_offset("temp", direction * step).eqNullSafe(temp)
                for step in range(1, max_offset + 1)
            ]
            return coalesce(
                *[
                    when(mismatch, run_length)
                    for run_length, mismatch in enumerate(mismatches)
                ],
                lit(max_offset)
            )

        within_spike_hours = all_of(
            F.abs(
                to_micros(get_value_at_offset("timestamp", direction))
                - timestamp_micros
            )
            <= spike_hours * MICROS_PER_HOUR
            for direction in (-1, 1)
        )
        temp_deltas = [
            F.round(temp - get_value_at_offset("temp", direction), 2)
            for direction in (-1, 1)
        ]
        is_spike = within_spike_hours & (
            (least(*temp_deltas) > spike_degrees)
            | (greatest(*temp_deltas) < -spike_degrees)
        )
        is_stuck = lit(stuck_length > 0) & (
            count_consecutive_equal(-1) + 1 + count_consecutive_equal(1) >= stuck_length
        )
        # Encode the flag as an integer until the end; a string label would widen the rows being sorted.
        return {"flag": when(is_spike, 1).when(is_stuck, 2).otherwise(0)}

    flagged = with_series_window_columns(
        get_latest_revisions(observations),
        max_offset,
        build_flag_column,
        until_change_of="temp",
        where=col("flag") > 0,
    )
    return flagged.withColumn(
        "flag", when(col("flag") == 1, "spike").when(col("flag") == 2, "stuck")
    )


def late_arrival_profile(
    observations: DataFrame,
    late_after_seconds: int = MICROS_PER_DAY // MICROS_PER_SECOND,
) -> DataFrame:
    """Summarize ingestion delay in seconds per source and arrival month."""
    key_cols = ["source", "month_start"]
    delay, count = col("delay"), col("count")
    delays = (
        observations.filter(col("timestamp").isNotNull())
        .groupBy(
            "source",
            month_start("landed_at").alias("month_start"),
            seconds_between(col("timestamp"), col("landed_at")).alias("delay"),
        )
        .count()
    )
    with small_tasks(observations):
        histogram = checkpoint(delays)
    totals = histogram.groupBy(*key_cols).agg(
        F.sum(count).alias("readings"),
        F.sum(when(delay < 0, count).otherwise(0)).alias("early"),
        F.sum(when(delay > late_after_seconds, count).otherwise(0)).alias("late"),
        F.max(delay).alias("max_delay"),
    )
    percentiles = {"median_delay": 50, "p99_delay": 99}
    profile = totals.join(
        exact_percentiles(histogram, key_cols, "delay", percentiles), key_cols
    )
    return profile.select(
        *key_cols, "readings", "early", "late", *percentiles, "max_delay"
    )
