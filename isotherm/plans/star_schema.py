"""A daily fact table with location and date dimensions, for reporting tools."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    lit,
    month,
    pmod,
    quarter,
    raise_error,
    weekday,
    xxhash64,
    year,
)

from isotherm.errors import LoadReconciliationError
from isotherm.functions.clock import to_year_month
from isotherm.operators.places import build_city_lookup
from isotherm.operators.series import aggregate_by_city_day
from isotherm.sources.tables import Table
from isotherm.workspace import checkpoint

MEASURES = ("readings", "mean_temp", "low_temp", "high_temp")

# Surrogate keys are assigned in this many independent hash buckets, so no single task has to number all cities.
_KEY_BUCKETS = 4096


class StarSchema:
    """Fact and dimension tables in one directory. Each load overwrites the facts, while the dimensions only grow."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.locations = Table(spark, f"{base_dir}/dim_location")
        self.dates = Table(spark, f"{base_dir}/dim_date")
        self.facts = Table(spark, f"{base_dir}/fact_daily_weather")

    def load(self, observations: DataFrame, places: DataFrame) -> None:
        """Extend the dimensions, then overwrite the facts only if referential integrity holds."""
        daily_aggregates = checkpoint(aggregate_by_city_day(observations))
        city_attributes = build_city_lookup(places, "place_id", "country", "district")
        locations = self.locations.replace(
            self._location_keys(daily_aggregates).join(city_attributes, "city", "left")
        )
        dates = self.dates.replace(self._calendar(daily_aggregates))
        facts = (
            daily_aggregates.join(locations, "city", "left")
            .join(dates, "day", "left")
            .select(
                _require_dimension_key("location_key"),
                _require_dimension_key("date_key"),
                *MEASURES,
            )
        )
        self._check_unique(locations, "location_key")
        self.facts.replace(facts)

    def read(self) -> DataFrame:
        """Return the facts joined to both dimensions."""
        joined = (
            self.facts.read()
            .join(self.locations.read(), "location_key")
            .join(self.dates.read(), "date_key")
        )
        return joined.select(
            "city", "day", "location_key", "date_key", "place_id", "country", *MEASURES
        )

    def _location_keys(self, daily_aggregates: DataFrame) -> DataFrame:
        """Return every city from this or an earlier load with its surrogate key. Existing keys are preserved."""
        cities = daily_aggregates.select("city").distinct()
        if self.locations.current() is None:
            return _assign_surrogate_keys(cities, above=0)
        existing = self.locations.read().select("city", "location_key")
        max_key = existing.agg(F.max("location_key")).first()[0] or 0
        return existing.union(
            _assign_surrogate_keys(
                cities.join(existing, "city", "left_anti"), above=max_key
            )
        )

    def _calendar(self, daily_aggregates: DataFrame) -> DataFrame:
        dates = daily_aggregates.select("day")
        if self.dates.current() is not None:
            dates = dates.union(self.dates.read().select("day"))
        return dates.distinct().select(
            (to_year_month("day") * 100 + dayofmonth("day")).alias("date_key"),
            "day",
            year("day").alias("year"),
            quarter("day").alias("quarter"),
            month("day").alias("month"),
            (weekday("day") + 1).alias("iso_weekday"),
        )

    @staticmethod
    def _check_unique(dimension: DataFrame, key: str) -> None:
        if not dimension.groupBy(key).count().filter(col("count") > 1).isEmpty():
            raise LoadReconciliationError(f"A {key} occurs twice in its dimension")


def _assign_surrogate_keys(cities: DataFrame, above: int) -> DataFrame:
    bucket = pmod(xxhash64("city"), lit(_KEY_BUCKETS))
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy("city")).cast("long")
    )
    return cities.select(
        "city",
        (above + 1 + (row_number - 1) * _KEY_BUCKETS + bucket).alias("location_key"),
    )


def _require_dimension_key(key: str) -> Column:
    """Return the foreign key column, failing the write if a fact has no matching dimension row."""
    return coalesce(
        col(key), raise_error(f"A fact has no {key} in its dimension")
    ).alias(key)
