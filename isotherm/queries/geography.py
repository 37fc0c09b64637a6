"""Temperature queries by time zone, country, grid cell and neighbourhood."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import climate, places, sites
from isotherm.queries.shared_sql import (
    CITY_DAYS_SQL,
    PLACE_OF_CITY_SQL,
    PLAUSIBLE_SQL,
    SUMMARY_SQL,
    distance_sql,
)
from isotherm.sources.inputs import load


def local_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observations by each place's local date instead of the UTC date."""
    return places.local_day_summary(
        load(spark, data_dir, "observations"), load(spark, data_dir, "places")
    )


LOCAL_DAY_SUMMARY_SQL = f"""
    SELECT timezone(coalesce(zones.name, 'UTC'), timezone('UTC', timestamp))::DATE AS local_day,
           count(*) AS readings, {SUMMARY_SQL}
    FROM observations
    LEFT JOIN {PLACE_OF_CITY_SQL} USING (city)
    LEFT JOIN pg_timezone_names() zones ON zones.name = time_zone
    WHERE timestamp IS NOT NULL GROUP BY local_day
"""


def country_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperatures by country and month, with subtotals and a grand total."""
    return places.country_month_rollup(
        load(spark, data_dir, "observations"), load(spark, data_dir, "places")
    )


COUNTRY_MONTH_ROLLUP_SQL = f"""
    SELECT ['country_month', 'country', 'month', 'total'][1 + grouping(country, month_start)] AS grain,
           country, month_start, count(*) AS readings, count(DISTINCT city) AS cities,
           avg(temp) AS mean_temp, min(temp) AS low_temp, max(temp) AS high_temp
    FROM (SELECT *, date_trunc('month', timestamp)::DATE AS month_start FROM {PLAUSIBLE_SQL})
    LEFT JOIN {PLACE_OF_CITY_SQL} USING (city)
    GROUP BY CUBE (country, month_start) HAVING count(*) > 0
"""


def grid_month_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean temperatures on a five-degree grid, with the area-weighted mean of all cells."""
    return climate.grid_month_means(load(spark, data_dir, "observations"))


GRID_MONTH_MEANS_SQL = """
    WITH site_means AS (
        SELECT date_trunc('month', timestamp)::DATE AS month_start, latitude, longitude, avg(temp) AS site_mean
        FROM observations
        WHERE timestamp IS NOT NULL AND temp BETWEEN -90 AND 60 AND abs(latitude) <= 90 AND abs(longitude) <= 180
        GROUP BY ALL
    ), cells AS (
        SELECT month_start, if(latitude = 90, 85, floor(latitude / 5) * 5)::INT AS cell_lat,
               if(longitude = 180, -180, floor(longitude / 5) * 5)::INT AS cell_lon,
               count(*) AS sites, avg(site_mean) AS cell_mean
        FROM site_means GROUP BY ALL
    )
    SELECT *, sum(cell_mean * cos(radians(cell_lat + 2.5))) OVER world
              / sum(cos(radians(cell_lat + 2.5))) OVER world AS world_mean
    FROM cells WINDOW world AS (PARTITION BY month_start)
"""


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each place's daily mean with the median of its neighbours within 25 km to detect station bias."""
    return places.neighbour_check(
        load(spark, data_dir, "observations"), load(spark, data_dir, "places")
    )


NEIGHBOUR_CHECK_SQL = f"""
    WITH means AS (FROM {CITY_DAYS_SQL} JOIN {PLACE_OF_CITY_SQL} USING (city))
    SELECT p.place_id, p.day, p.mean_temp AS day_mean, count(*) AS neighbours,
           median(n.mean_temp) AS neighbour_median, day_mean - neighbour_median AS deviation
    FROM means p JOIN means n ON n.day = p.day AND n.place_id <> p.place_id AND {distance_sql("p", "n")} <= 25
    GROUP BY p.place_id, p.day, p.mean_temp HAVING count(*) >= 2
"""


def interpolate_unreported_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing monthly means from up to three nearest places with readings."""
    return places.interpolate_unreported_places(
        load(spark, data_dir, "observations"), load(spark, data_dir, "places")
    )


INTERPOLATE_UNREPORTED_PLACES_SQL = f"""
    WITH means AS (
        SELECT place_id, date_trunc('month', timestamp)::DATE AS month_start, avg(temp) AS mean_temp
        FROM {PLAUSIBLE_SQL} JOIN {PLACE_OF_CITY_SQL} USING (city) GROUP BY ALL
    ), near AS (
        SELECT p.place_id, d.place_id AS donor_id, {distance_sql("p", "d")} AS km FROM places p, places d WHERE km <= 25
    ), chosen AS (
        SELECT near.*, month_start, mean_temp, 1 / pow(greatest(km, 0.1), 2) AS weight
        FROM near JOIN means donor ON donor.place_id = donor_id
        WHERE NOT EXISTS (FROM means own WHERE own.place_id = near.place_id AND own.month_start = donor.month_start)
        QUALIFY row_number() OVER (PARTITION BY near.place_id, month_start ORDER BY km, donor_id) <= 3
    )
    SELECT place_id, month_start, count(*)::INT AS donors, first(donor_id ORDER BY km, donor_id) AS nearest_place_id,
           sum(weight * mean_temp) / sum(weight) AS estimate
    FROM chosen GROUP BY ALL
"""


def merge_nearby_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster observed coordinates into sites: connected components of points linked within 1 km."""
    return sites.merge_nearby_sites(load(spark, data_dir, "observations"))
