"""Per-city climate queries: anomalies, trends, extremes and resampled time series."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import climate, series, sketches
from isotherm.queries.shared_sql import CITY_DAYS_SQL, REVISED_SERIES_SQL
from isotherm.sources.inputs import load

DAILY_HIGHS_SQL = """(
    SELECT city, timestamp::DATE AS day, max(temp_max) AS day_high FROM observations
    WHERE city IS NOT NULL AND timestamp IS NOT NULL AND temp_max BETWEEN -90 AND 60 GROUP BY ALL
)"""


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily temperature anomaly relative to its normal for that calendar month."""
    return climate.daily_anomalies(load(spark, data_dir, "observations"))


DAILY_ANOMALIES_SQL = f"""
    SELECT city, day, mean_temp AS day_mean, count(*) OVER base AS base_days,
           CASE WHEN base_days >= 5 THEN avg(mean_temp) OVER base END AS normal_temp, day_mean - normal_temp AS anomaly
    FROM {CITY_DAYS_SQL} WINDOW base AS (PARTITION BY city, month(day))
"""


def rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean, low and high over a trailing window of seven calendar days."""
    return climate.rolling_weekly_stats(load(spark, data_dir, "observations"))


ROLLING_WEEK_SQL = f"""
    SELECT d.city, d.day, count(*)::INT AS days_present, avg(w.mean_temp) AS week_mean,
           min(w.low_temp) AS week_low, max(w.high_temp) AS week_high
    FROM {CITY_DAYS_SQL} d JOIN {CITY_DAYS_SQL} w ON w.city = d.city AND w.day BETWEEN d.day - 6 AND d.day GROUP BY ALL
"""


def degree_days_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's monthly heating and cooling degree days, with prior-year values for comparison."""
    return climate.degree_days(load(spark, data_dir, "observations"))


DEGREE_DAYS_BY_YEAR_SQL = f"""
    WITH months AS (
        SELECT city, date_trunc('month', day)::DATE AS month_start, count(*)::INT AS days_present,
               sum(greatest(18 - mean_temp, 0)) AS heating, sum(greatest(mean_temp - 18, 0)) AS cooling
        FROM {CITY_DAYS_SQL} GROUP BY ALL
    )
    SELECT m.*, p.days_present AS prior_days, p.heating AS prior_heating, p.cooling AS prior_cooling
    FROM months m LEFT JOIN months p ON p.city = m.city AND p.month_start = m.month_start - INTERVAL 12 MONTH
"""


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's periods of three or more consecutive days with a high of at least 30 degrees."""
    return climate.find_heat_waves(load(spark, data_dir, "observations"))


HEAT_WAVES_SQL = f"""
    SELECT city, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS hot_days,
           max(day_high) AS peak_temp, first(day ORDER BY day_high DESC, day) AS peak_day
    FROM (
        SELECT *, day - (row_number() OVER (PARTITION BY city ORDER BY day))::INT AS run
        FROM {DAILY_HIGHS_SQL} WHERE day_high >= 30
    ) GROUP BY city, run HAVING count(*) >= 3
"""


def record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a city exceeded its previous record high."""
    return climate.find_record_highs(load(spark, data_dir, "observations"))


RECORD_HIGHS_SQL = f"""
    SELECT d.city, d.day, d.day_high, max(e.day_high) AS previous_record,
           first(e.day ORDER BY e.day_high DESC, e.day) AS previous_day
    FROM {DAILY_HIGHS_SQL} d JOIN {DAILY_HIGHS_SQL} e ON e.city = d.city AND e.day < d.day
    GROUP BY ALL HAVING d.day_high > previous_record
"""


def daily_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hottest and five coldest cities for each day."""
    return climate.daily_top_locations(load(spark, data_dir, "observations"))


DAILY_TOP_LOCATIONS_SQL = """
    WITH sides AS (
        SELECT timestamp::DATE AS day, 'hottest' AS side, city, max(temp_max) AS temperature
        FROM observations WHERE temp_max BETWEEN -90 AND 60 GROUP BY ALL
        UNION ALL
        SELECT timestamp::DATE, 'coldest', city, min(temp_min)
        FROM observations WHERE temp_min BETWEEN -90 AND 60 GROUP BY ALL
    )
    SELECT day, side, (row_number() OVER ranking)::INT AS rank_no, city, temperature
    FROM sides WHERE day IS NOT NULL AND city IS NOT NULL
    WINDOW ranking AS (PARTITION BY day, side ORDER BY if(side = 'hottest', -temperature, temperature), city)
    QUALIFY rank_no <= 5
"""


def resample_six_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's time series to six-hour intervals, leaving gaps longer than two days unfilled."""
    return series.resample(load(spark, data_dir, "observations"))


RESAMPLE_SIX_HOURLY_SQL = f"""
    WITH spans AS (
        SELECT *, lead(timestamp) OVER series AS next_time, lead(temp) OVER series AS next_temp
        FROM {REVISED_SERIES_SQL} WINDOW series AS (PARTITION BY city ORDER BY timestamp)
    ), grid AS (
        SELECT *, unnest(range(timestamp::DATE, timestamp::DATE + 4, INTERVAL 6 HOUR)) AS grid_time FROM spans
    )
    SELECT city, grid_time, temp, false AS interpolated FROM grid WHERE grid_time = timestamp
    UNION ALL
    SELECT city, grid_time,
           temp + (next_temp - temp) * epoch(grid_time - timestamp) / epoch(next_time - timestamp), true
    FROM grid WHERE grid_time > timestamp AND grid_time < next_time AND next_time <= timestamp + INTERVAL 48 HOUR
"""


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lower, middle and upper temperature quantiles for each city."""
    return sketches.temperature_quantiles(load(spark, data_dir, "observations"))
