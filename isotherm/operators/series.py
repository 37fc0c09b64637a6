"""Per-city temperature time series, and window operations that scale to skewed cities."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lead,
    sequence,
    when,
)
from pyspark.sql.window import WindowSpec

from isotherm.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    floor_div,
    to_calendar_date,
    from_micros,
    to_micros,
)
from isotherm.functions.columns import all_of
from isotherm.operators.readings import top_row_per_key
from isotherm.operators.skew import repartition_by_size
from isotherm.records import MAX_PLAUSIBLE_TEMP, MIN_PLAUSIBLE_TEMP

# Maximum time span of a window partition over one city's individual readings.
BLOCK_LENGTH = 14 * MICROS_PER_DAY


def is_plausible(temp_col: str) -> Column:
    """Check whether a temperature is within the plausible range."""
    return col(temp_col).between(MIN_PLAUSIBLE_TEMP, MAX_PLAUSIBLE_TEMP)


def has_city_and_time() -> Column:
    """Check that ``city`` and ``timestamp`` are both non-null."""
    return col("city").isNotNull() & col("timestamp").isNotNull()


def filter_plausible(observations: DataFrame, measure: str = "temp") -> DataFrame:
    """Keep observations that have a city, a timestamp and a plausible ``measure``."""
    return observations.filter(has_city_and_time() & is_plausible(measure))


def aggregate_by_city_period(observations: DataFrame, *periods: Column) -> DataFrame:
    """Compute ``readings``, ``mean_temp``, ``low_temp`` and ``high_temp`` over plausible rows per city and period."""
    return (
        filter_plausible(observations)
        .groupBy("city", *periods)
        .agg(
            count("*").alias("readings"),
            avg("temp").alias("mean_temp"),
            F.min("temp").alias("low_temp"),
            F.max("temp").alias("high_temp"),
        )
    )


def aggregate_by_city_day(observations: DataFrame) -> DataFrame:
    """Apply ``aggregate_by_city_period`` by ``day``. With one row per city and day, windowing by city is safe."""
    return aggregate_by_city_period(
        observations, to_calendar_date("timestamp").alias("day")
    )


def get_latest_revisions(observations: DataFrame) -> DataFrame:
    """Deduplicate plausible rows by city and timestamp, keeping the latest ``landed_at``, then the highest ``temp``."""
    revisions = filter_plausible(observations).select(
        "city", "timestamp", "temp", "landed_at"
    )
    return top_row_per_key(
        revisions, ["city", "timestamp"], ["landed_at", "temp"]
    ).drop("landed_at")


def time_block() -> Column:
    """Return the index of the time block that contains a row's ``timestamp``."""
    return floor_div(to_micros(col("timestamp")), BLOCK_LENGTH)


def with_series_window_columns(
    series: DataFrame,
    max_offset: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    until_change_of: str | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Add ``build_columns(window)``, as if the window were partitioned by city and ordered by timestamp.

    The columns may lag or lead by at most ``max_offset`` rows, and timestamps must be unique per
    city. Interior rows of a time block are computed within that block. The few boundary rows are
    computed in a second window, which contains only the boundary rows of the city's blocks.

    If the columns never read past the first row where some column's value changes, pass that column
    as ``until_change_of`` to reduce the number of boundary rows. If only a few rows are needed, filter
    with ``where`` rather than afterwards, so the blocks are scanned once instead of twice. The columns
    must then never be null, because null marks the rows deferred to the second window.
    """
    block_window = Window.partitionBy("city", "block").orderBy("timestamp")
    is_interior = col("inner")
    is_deep_interior = col("unneeded")

    def has_block_margin(multiplier: int) -> Column:
        lag_ts, lead_ts = (
            lead("timestamp", sign * multiplier * max_offset).over(block_window)
            for sign in (-1, 1)
        )
        has_margin = lag_ts.isNotNull() & lead_ts.isNotNull()
        if until_change_of is None:
            return has_margin
        # Where the value changes on every row, the effective offset is one row.
        values = [
            lead(until_change_of, offset).over(block_window)
            for offset in range(-multiplier, multiplier + 1)
        ]
        return when(
            all_of(prev != curr for prev, curr in pairwise(values)), True
        ).otherwise(has_margin)

    # Add the block index after repartitioning to keep it out of the shuffle.
    partitioned = repartition_by_size(series, "city", time_block()).withColumn(
        "block", time_block()
    )
    flagged = partitioned.withColumns(
        {"inner": has_block_margin(1), "unneeded": has_block_margin(2)}
    )
    if where is None:
        city_window = Window.partitionBy("city").orderBy("timestamp")
        boundary_rows = (
            repartition_by_size(flagged.filter(~is_deep_interior), "city")
            .withColumns(build_columns(city_window))
            .filter(~is_interior)
        )
        return (
            flagged.withColumns(build_columns(block_window))
            .filter(is_interior)
            .unionByName(boundary_rows)
            .drop("block", "inner", "unneeded")
        )

    partial_result = flagged.withColumns(
        {
            name: when(is_interior, column)
            for name, column in build_columns(block_window).items()
        }
    )
    # A city's boundary rows share the null block. Other matching rows stay partitioned by block, as there may be many.
    candidates = partial_result.filter(~is_deep_interior | where).withColumn(
        "block", when(is_deep_interior, col("block"))
    )
    filled_columns = {
        name: coalesce(name, column)
        for name, column in build_columns(block_window).items()
    }
    return (
        repartition_by_size(candidates, "city", "block")
        .withColumns(filled_columns)
        .filter(where)
        .drop("block", "inner", "unneeded")
    )


def resample(
    observations: DataFrame, step_hours: int = 6, max_gap_hours: int = 48
) -> DataFrame:
    """Resample each city's series to a regular interval using linear interpolation.

    Values are never extrapolated, and gaps longer than ``max_gap_hours`` are not filled.
    """
    step = step_hours * MICROS_PER_HOUR
    ts = col("at")
    next_ts = col("next_at")
    grid_ts = col("grid_no") * step
    intervals = with_series_window_columns(
        get_latest_revisions(observations).withColumn(
            "at", to_micros(col("timestamp"))
        ),
        1,
        lambda window: {
            "next_at": lead("at").over(window),
            "next_temp": lead("temp").over(window),
        },
    )
    interval_end = when(
        next_ts - ts <= max_gap_hours * MICROS_PER_HOUR, next_ts - 1
    ).otherwise(ts)
    first_idx = floor_div(ts + (step - 1), step)
    last_idx = floor_div(interval_end, step)
    temp_delta = (col("next_temp") - col("temp")) * ((grid_ts - ts) / (next_ts - ts))
    return intervals.withColumn(
        "grid_no", explode(when(first_idx <= last_idx, sequence(first_idx, last_idx)))
    ).select(
        "city",
        from_micros(grid_ts).alias("grid_time"),
        when(grid_ts > ts, col("temp") + temp_delta)
        .otherwise(col("temp"))
        .alias("temp"),
        (grid_ts > ts).alias("interpolated"),
    )
