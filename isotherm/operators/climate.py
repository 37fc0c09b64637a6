"""Climate metrics per city and per grid cell.

Each job first aggregates observations to a daily or monthly grain, so window sizes are bounded by
the number of calendar days regardless of how often a city is polled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    floor,
    greatest,
    least,
    lit,
    month,
    radians,
    row_number,
    struct,
    unix_date,
    when,
    year,
)

from isotherm.functions.clock import floor_div, to_calendar_date, month_start
from isotherm.functions.geo import is_valid_coordinate
from isotherm.operators.series import (
    aggregate_by_city_day,
    has_city_and_time,
    is_plausible,
    filter_plausible,
)


def daily_anomalies(observations: DataFrame, min_baseline_days: int = 5) -> DataFrame:
    """Compute the deviation of each city's daily mean from its normal for that month of the year.

    The normal is null if it is based on fewer than ``min_baseline_days`` days.
    """
    month_window = Window.partitionBy("city", month("day"))
    return (
        aggregate_by_city_day(observations)
        .select("city", "day", col("mean_temp").alias("day_mean"))
        .withColumns(
            {
                "base_days": count("*").over(month_window),
                "normal_temp": avg("day_mean").over(month_window),
            }
        )
        .withColumn(
            "normal_temp",
            when(col("base_days") >= min_baseline_days, col("normal_temp")),
        )
        .withColumn("anomaly", col("day_mean") - col("normal_temp"))
    )


def rolling_weekly_stats(observations: DataFrame) -> DataFrame:
    """Compute each city's rolling mean, low and high over the current and six preceding calendar days."""
    week_window = (
        Window.partitionBy("city").orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    return aggregate_by_city_day(observations).select(
        "city",
        "day",
        count("*").over(week_window).cast("int").alias("days_present"),
        avg("mean_temp").over(week_window).alias("week_mean"),
        F.min("low_temp").over(week_window).alias("week_low"),
        F.max("high_temp").over(week_window).alias("week_high"),
    )


def degree_days(observations: DataFrame, base_temp: float = 18.0) -> DataFrame:
    """Compute each city's monthly heating and cooling degree days, with prior-year values for comparison."""
    temp_delta = col("mean_temp") - base_temp
    monthly = (
        aggregate_by_city_day(observations)
        .groupBy("city", month_start("day").alias("month_start"))
        .agg(
            count("*").cast("int").alias("days_present"),
            F.sum(greatest(-temp_delta, lit(0.0))).alias("heating"),
            F.sum(greatest(temp_delta, lit(0.0))).alias("cooling"),
        )
    )
    month_index = year("month_start") * 12 + month("month_start")
    prior_year_window = (
        Window.partitionBy("city").orderBy(month_index).rangeBetween(-12, -12)
    )
    prior_year_cols = {
        "prior_days": "days_present",
        "prior_heating": "heating",
        "prior_cooling": "cooling",
    }
    return monthly.withColumns(
        {
            name: F.max(metric).over(prior_year_window)
            for name, metric in prior_year_cols.items()
        }
    )


def _daily_highs(observations: DataFrame) -> DataFrame:
    by_city_day = filter_plausible(observations, "temp_max").groupBy(
        "city", to_calendar_date("timestamp").alias("day")
    )
    return by_city_day.agg(F.max("temp_max").alias("day_high"))


def _daily_high_sort_key() -> Column:
    """Return a sort key on the daily high, such that ``max`` breaks ties by earliest day."""
    return struct("day_high", -unix_date("day"), "day")


def find_heat_waves(
    observations: DataFrame, temp_threshold: float = 30.0, min_days: int = 3
) -> DataFrame:
    """Find each city's runs of ``min_days`` or more consecutive days with a high of at least ``temp_threshold``."""
    hot_days = _daily_highs(observations.filter(col("temp_max") >= temp_threshold))
    # Gaps and islands: the date minus the row number is constant within a run of consecutive days.
    run_id = unix_date("day") - row_number().over(
        Window.partitionBy("city").orderBy("day")
    )
    return (
        hot_days.withColumn("run", run_id)
        .groupBy("city", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("hot_days"),
            F.max("day_high").alias("peak_temp"),
            F.max(_daily_high_sort_key())["day"].alias("peak_day"),
        )
        .filter(col("hot_days") >= min_days)
        .drop("run")
    )


def find_record_highs(observations: DataFrame) -> DataFrame:
    """Find the days on which a city set a new record high, along with the previous record."""
    preceding_days = (
        Window.partitionBy("city")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_record = col("record")
    return (
        _daily_highs(observations)
        .withColumn("record", F.max(_daily_high_sort_key()).over(preceding_days))
        .filter(col("day_high") > previous_record["day_high"])
        .withColumns(
            {
                "previous_record": previous_record["day_high"],
                "previous_day": previous_record["day"],
            }
        )
        .drop("record")
    )


def daily_top_locations(observations: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` hottest and coldest cities per day, breaking ties by city name."""
    extremes = (
        observations.filter(has_city_and_time())
        .groupBy(to_calendar_date("timestamp").alias("day"), "city")
        .agg(
            F.max(when(is_plausible("temp_max"), col("temp_max"))).alias("hottest"),
            F.min(when(is_plausible("temp_min"), col("temp_min"))).alias("coldest"),
        )
        .unpivot(["day", "city"], ["hottest", "coldest"], "side", "temperature")
        .filter(col("temperature").isNotNull())
    )
    sort_key = when(col("side") == "hottest", -col("temperature")).otherwise(
        col("temperature")
    )
    # Spark also applies the rank limit before the shuffle, so each task shuffles only its local top rows.
    rank = row_number().over(
        Window.partitionBy("day", "side").orderBy(sort_key, "city")
    )
    return extremes.select(
        "day", "side", rank.alias("rank_no"), "city", "temperature"
    ).filter(col("rank_no") <= top_n)


def grid_month_means(observations: DataFrame, cell_degrees: int = 5) -> DataFrame:
    """Compute the monthly mean temperature per grid cell and the area-weighted mean of all cells.

    Each site (a distinct coordinate pair) has equal weight in its cell regardless of reporting frequency.
    """
    latitude = col("latitude")
    longitude = col("longitude")

    def floor_to_grid(degrees: Column) -> Column:
        return (floor_div(floor(degrees), cell_degrees) * cell_degrees).cast("int")

    cell_lat = least(floor_to_grid(latitude), lit(90 - cell_degrees))
    cell_lon = when(longitude == 180, -180).otherwise(floor_to_grid(longitude))
    cell_means = (
        observations.filter(
            col("timestamp").isNotNull()
            & is_plausible("temp")
            & is_valid_coordinate(latitude, longitude)
        )
        .groupBy(month_start("timestamp").alias("month_start"), latitude, longitude)
        .agg(avg("temp").alias("site_mean"))
        .groupBy("month_start", cell_lat.alias("cell_lat"), cell_lon.alias("cell_lon"))
        .agg(count("*").alias("sites"), avg("site_mean").alias("cell_mean"))
    )
    area = cos(radians(col("cell_lat") + cell_degrees / 2))
    month_window = Window.partitionBy("month_start")
    return cell_means.withColumn(
        "world_mean",
        F.sum(area * col("cell_mean")).over(month_window)
        / F.sum(area).over(month_window),
    )
