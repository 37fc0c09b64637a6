"""Streaming jobs that incrementally update the report's datasets from observations."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, window, year
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions.clock import to_calendar_date, from_instant
from isotherm.operators.readings import as_readings, top_row_per_key, monthly_peaks
from isotherm.operators.summaries import summary_of_tally, tally
from isotherm.sources.tables import MergeOnReadTable, CopyOnWriteTable
from isotherm.streaming.event_time import (
    ALLOWED_DELAY,
    is_on_time,
    on_time_observations,
    with_event_time,
)
from isotherm.streaming.job import StreamJob
from isotherm.workspace import persisted

logger = logging.getLogger(__name__)


class DistinctReadings(StreamJob):
    """Deduplicates on-time readings and routes rows that are not on time to a side output.

    A reading's deduplication state is evicted once no duplicate of it could still be on time.
    """

    def start(self, observations: DataFrame) -> list[StreamingQuery]:
        deduplicated = (
            as_readings(on_time_observations(observations), "event_time")
            .dropDuplicates()
            .drop("event_time")
        )
        return [
            self._append("readings", deduplicated),
            self._append("diverted", observations.filter(~is_on_time())),
        ]

    def result(self) -> DataFrame:
        return self._log("readings").read()

    def diverted(self) -> DataFrame:
        """Return the observations that were late, future-dated or missing a timestamp."""
        return self._log("diverted").read()


class DailySummary(StreamJob):
    """Maintains one summary row per day, updating it for as long as readings can arrive on time."""

    def start(self, observations: DataFrame) -> list[StreamingQuery]:
        # Excluded rows are counted separately, by landing date.
        event_time = when(is_on_time(), col("timestamp")).otherwise(col("landed_at"))
        watermarked = with_event_time(observations, event_time, ALLOWED_DELAY)
        daily_aggregates = (
            as_readings(watermarked, "event_time", is_on_time().alias("on_time"))
            .groupBy(window("event_time", "1 day"), "on_time")
            .agg(*tally())
            .withColumn("day", to_calendar_date(from_instant(col("window.start"))))
            .drop("window")
        )
        return [
            self._upsert("days", daily_aggregates, self._days(), ["day", "on_time"])
        ]

    def run(self, *streams: DataFrame) -> None:
        """Run the job, then log the total number of rows excluded so far."""
        super().run(*streams)
        if self._days().current() is not None:
            excluded_count = self.left_out().agg(F.sum("left_out")).first()[0]
            logger.info(
                "%d rows were not on time and are left out of the daily summary",
                excluded_count or 0,
            )

    def result(self) -> DataFrame:
        return (
            self._days()
            .read()
            .filter("on_time")
            .select("day", "readings", *summary_of_tally())
        )

    def left_out(self) -> DataFrame:
        """Return the number of rows that were not on time, by landing date."""
        return (
            self._days()
            .read()
            .filter(~col("on_time"))
            .select("day", col("readings").alias("left_out"))
        )

    def _days(self) -> CopyOnWriteTable:
        return self._table("days", year("day"))


class _TopRowPerKeyJob(StreamJob):
    """Maintains the top-ranked row per key in a table, which is the job's only state.

    The merge is order-independent and idempotent, so late rows never need to be dropped.
    """

    def start(self, observations: DataFrame) -> list[StreamingQuery]:
        return [self._sink("best", self._candidates(observations), self._write)]

    def result(self) -> DataFrame:
        return self._rows().read()

    def _write(self, candidates: DataFrame, batch_id: int) -> None:
        with persisted(self._best(candidates)) as top_rows:
            self._rows().add(top_rows, batch_id)

    def _candidates(self, observations: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _best(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _rows(self) -> MergeOnReadTable:
        raise NotImplementedError


class CurrentConditions(_TopRowPerKeyJob):
    """Maintains each location's latest reading. Revisions replace it; future-dated readings are ignored."""

    def _candidates(self, observations: DataFrame) -> DataFrame:
        valid = observations.dropna(subset=["city", "temp"]).filter(
            col("timestamp") <= col("landed_at")
        )
        return as_readings(valid, "landed_at")

    def _best(self, df: DataFrame) -> DataFrame:
        order_by = [
            "date_time",
            "landed_at",
            "temperature",
            "max_temperature",
            "min_temperature",
        ]
        return top_row_per_key(df, ["location"], order_by)

    def _rows(self) -> MergeOnReadTable:
        # Nearly every batch would touch every partition, so partitioning this table would save nothing.
        return self._folded("conditions", lit(0), self._best)


class MonthlyPeaks(_TopRowPerKeyJob):
    """Maintains the hottest reading per location and month of the year."""

    def _candidates(self, observations: DataFrame) -> DataFrame:
        return as_readings(observations)

    def _best(self, df: DataFrame) -> DataFrame:
        return monthly_peaks(df)

    def _rows(self) -> MergeOnReadTable:
        return self._folded("peaks", col("month_only"), self._best)
