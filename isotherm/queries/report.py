"""Queries for readings, peaks, summaries and the consolidated report."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import readings, report, summaries
from isotherm.plans import publish
from isotherm.queries.shared_sql import AS_READING_SQL, SUMMARY_SQL
from isotherm.sources.inputs import load
from isotherm.workspace import new_scratch_path


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.as_readings(load(spark, data_dir, "observations"))


def project_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all observations onto the report's column names, dropping the coordinates."""
    return _load_readings(spark, data_dir)


PROJECT_READINGS_SQL = f"SELECT {AS_READING_SQL} FROM observations"


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings across sources and repeated deliveries."""
    return readings.distinct_readings(_load_readings(spark, data_dir))


DISTINCT_READINGS_SQL = f"SELECT DISTINCT {AS_READING_SQL} FROM observations"


def one_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each location."""
    return readings.latest_per_location(_load_readings(spark, data_dir))


ONE_PER_LOCATION_SQL = f"""
    {PROJECT_READINGS_SQL}
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY timestamp DESC, temp_max DESC, temp DESC, temp_min DESC) = 1
"""


def monthly_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hottest reading for each location and month of the year, across all years."""
    return readings.monthly_peaks(_load_readings(spark, data_dir))


MONTHLY_PEAK_SQL = f"""
    SELECT * EXCLUDE (min_temperature), month(date_time)::INT AS month_only FROM ({PROJECT_READINGS_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY location, month_only ORDER BY max_temperature DESC, date_time, temperature DESC) = 1
"""


def calendar_month_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hottest reading for each location, year and month."""
    return readings.calendar_month_peaks(_load_readings(spark, data_dir))


CALENDAR_MONTH_PEAK_SQL = f"""
    SELECT * EXCLUDE (min_temperature), date_trunc('month', date_time)::DATE AS month_start
    FROM ({PROJECT_READINGS_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY location, month_start ORDER BY max_temperature DESC, date_time, temperature DESC) = 1
"""


def coldest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single reading with the lowest minimum temperature."""
    return readings.coldest_readings(_load_readings(spark, data_dir))


COLDEST_READING_SQL = f"""
    {PROJECT_READINGS_SQL} WHERE temp_min IS NOT NULL ORDER BY temp_min, city, timestamp, temp, temp_max LIMIT 1
"""


def hottest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single reading with the highest maximum temperature."""
    return readings.hottest_readings(_load_readings(spark, data_dir))


HOTTEST_READING_SQL = f"""
    {PROJECT_READINGS_SQL} WHERE temp_max IS NOT NULL
    ORDER BY temp_max DESC, city, timestamp, temp DESC, temp_min DESC LIMIT 1
"""


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average and minimum temperature and the coldest and hottest location across all readings."""
    return summaries.overall_summary(_load_readings(spark, data_dir))


OVERALL_SUMMARY_SQL = f"SELECT {SUMMARY_SQL} FROM observations"


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average and minimum temperature and the coldest and hottest location for each UTC day."""
    return summaries.daily_summary(_load_readings(spark, data_dir))


DAILY_SUMMARY_SQL = (
    f"SELECT timestamp::DATE AS day, {SUMMARY_SQL} FROM observations GROUP BY day"
)


def union_readings_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the distinct readings and the monthly peaks, tagged by ``record_kind``."""
    return report.readings_and_peaks(_load_readings(spark, data_dir))


UNION_READINGS_PEAKS_SQL = f"""
    SELECT 'reading' AS record_kind, * FROM ({DISTINCT_READINGS_SQL})
    UNION ALL BY NAME SELECT 'monthly_peak' AS record_kind, * FROM ({MONTHLY_PEAK_SQL})
"""


def consolidated_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report: the latest reading for each location, followed by the overall summary."""
    return report.consolidated_report(_load_readings(spark, data_dir))


CONSOLIDATED_REPORT_SQL = f"""
    SELECT 'reading' AS record_kind, * FROM ({ONE_PER_LOCATION_SQL})
    UNION ALL BY NAME SELECT 'summary' AS record_kind, * FROM ({OVERALL_SUMMARY_SQL})
"""


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows added or changed by each daily refresh."""
    return report.report_changes(load(spark, data_dir, "observations"))


REPORT_CHANGES_SQL = f"""
    WITH so_far AS NOT MATERIALIZED (
        FROM (SELECT DISTINCT landed_at::DATE AS run_date FROM observations)
        JOIN observations ON landed_at::DATE <= run_date
    ), reports AS (
        SELECT run_date, 'reading' AS record_kind, city AS location, unnest(first(
            {{date_time: timestamp, temperature: temp, max_temperature: temp_max, min_temperature: temp_min}}
            ORDER BY timestamp DESC, temp_max DESC, temp DESC, temp_min DESC))
        FROM so_far GROUP BY run_date, city
        UNION ALL BY NAME SELECT run_date, 'summary' AS record_kind, {SUMMARY_SQL} FROM so_far GROUP BY run_date
    )
    SELECT run_date, if(row_number() OVER runs = 1, 'added', 'changed') AS action, * EXCLUDE (run_date, exact)
    FROM (
        SELECT *, (date_time, temperature, max_temperature, min_temperature, average_temperature IS NULL,
                   minimum_temperature, loc_min_temperature, loc_max_temperature) AS exact
        FROM reports
    )
    WINDOW runs AS (PARTITION BY record_kind, location ORDER BY run_date)
    QUALIFY exact IS DISTINCT FROM lag(exact) OVER runs
         OR abs(average_temperature - lag(average_temperature) OVER runs) > 1e-9
"""


def publish_report_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write readings, peaks and the daily summary as three tables and return their union."""
    output_path = output_dir or new_scratch_path(spark, "report")
    return report.stack(
        "dataset",
        publish.publish_report_tables(
            load(spark, data_dir, "observations"), output_path
        ),
    )


PUBLISH_REPORT_TABLES_SQL = f"""
    SELECT 'readings' AS dataset, * FROM ({DISTINCT_READINGS_SQL})
    UNION ALL BY NAME SELECT 'monthly_peaks' AS dataset, * FROM ({MONTHLY_PEAK_SQL})
    UNION ALL BY NAME SELECT 'daily_summary' AS dataset, * FROM ({DAILY_SUMMARY_SQL})
"""
