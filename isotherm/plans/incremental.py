"""Tables that are updated incrementally from new rows only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when, year

from isotherm.functions.clock import to_calendar_date, to_year_month
from isotherm.operators.readings import READING_COLUMNS, as_readings
from isotherm.operators.series import has_city_and_time
from isotherm.operators.summaries import merged_tally, summary_of_tally, tally
from isotherm.sources.tables import CopyOnWriteTable, Table
from isotherm.workspace import checkpoint


class DailySummaryTable:
    """Daily summary stored as partial aggregates, so late-arriving rows update a day without rescanning its input."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = CopyOnWriteTable(spark, path, year("day"))

    def apply(self, observations: DataFrame, batch_id: int) -> None:
        """Merge a batch of observations. Batch IDs must increase, and an already applied batch is skipped."""
        if self._table.has_applied(batch_id):
            return
        daily_aggregates = (
            as_readings(observations)
            .groupBy(to_calendar_date("date_time").alias("day"))
            .agg(*tally())
        )
        updates = daily_aggregates.withColumns(
            {"first_batch": lit(batch_id), "last_batch": lit(batch_id)}
        )
        self._table.merge(checkpoint(updates), self._add, batch_id)

    def read(self) -> DataFrame:
        """Return one summary row per day, with the first and last batch that updated it."""
        return self._table.read().select(
            "day", "readings", *summary_of_tally(), "first_batch", "last_batch"
        )

    @staticmethod
    def _add(existing: DataFrame, updates: DataFrame) -> DataFrame:
        batch_bounds = F.min("first_batch").alias("first_batch"), F.max(
            "last_batch"
        ).alias("last_batch")
        return (
            existing.unionByName(updates)
            .groupBy("day")
            .agg(*merged_tally(), *batch_bounds)
        )


class ReadingsTable:
    """Readings keyed by location and time, keeping the version with the latest ``landed_at``.

    A merge is atomic and rewrites only the affected month partitions.
    """

    _KEY = ("location", "date_time")
    _COLUMNS = (*READING_COLUMNS, "landed_at")

    def __init__(self, spark: SparkSession, base_dir: str):
        self._table = CopyOnWriteTable(
            spark, f"{base_dir}/readings", to_year_month("date_time")
        )
        self._folder = base_dir

    def create_if_missing(self, readings: DataFrame) -> None:
        """Initialize the table from readings that have a ``landed_at`` and are unique by location and time."""
        initial_rows = readings.select(
            *self._COLUMNS, lit("kept").alias("action"), lit(0).alias("merge_no")
        )
        self._table.merge(initial_rows, lambda _, updates: updates, batch=0)

    def merge(self, observations: DataFrame) -> None:
        """Upsert new and revised readings. Rows without a city or timestamp are quarantined."""
        merge_no = self._table.next_batch()
        self._keyless(merge_no).replace(observations.filter(~has_city_and_time()))
        readings = as_readings(observations.filter(has_city_and_time()), "landed_at")
        self._table.merge(
            readings,
            lambda existing, updates: self._newest(existing, updates, merge_no),
            merge_no,
        )

    def read(self) -> DataFrame:
        """Return the readings with the last merge's ``action`` on each: ``inserted``, ``updated`` or ``kept``."""
        in_last_merge = col("merge_no") == self._table.last_batch()
        action = when(in_last_merge, col("action")).otherwise("kept")
        return self._table.read().select(*self._COLUMNS, action.alias("action"))

    def set_aside(self, merge_no: int | None = None) -> DataFrame:
        """Return the observations that a merge (by default the latest) quarantined for a missing key."""
        return self._keyless(merge_no or self._table.last_batch()).read()

    def _keyless(self, merge_no: int) -> Table:
        return Table(self._table.spark, f"{self._folder}/keyless/{merge_no}")

    def _newest(
        self, existing: DataFrame, updates: DataFrame, merge_no: int
    ) -> DataFrame:
        """Select the latest version per key in one aggregation. The existing row wins ties on ``landed_at``."""
        sort_key = struct(
            "landed_at", "stored", "temperature", "max_temperature", "min_temperature"
        )
        action = (
            when(col("newest.stored"), "kept")
            .when(col("existed"), "updated")
            .otherwise("inserted")
        )
        return (
            existing.select(*self._COLUMNS, lit(True).alias("stored"))
            .union(updates.select(*self._COLUMNS, lit(False)))
            .groupBy(*self._KEY)
            .agg(F.max(sort_key).alias("newest"), bool_or("stored").alias("existed"))
            .select(
                *self._KEY,
                "newest.*",
                action.alias("action"),
                lit(merge_no).alias("merge_no"),
            )
            .drop("stored")
        )
