"""Streaming detection of frost episodes and heat alerts from observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, session_window, when
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions.clock import from_instant
from isotherm.operators.readings import top_row_per_key
from isotherm.operators.series import with_series_window_columns, is_plausible
from isotherm.records import FREEZING_POINT
from isotherm.sources.tables import MergeOnReadTable
from isotherm.streaming.event_time import filter_after_watermark, on_time_observations
from isotherm.streaming.job import StreamJob
from isotherm.workspace import persisted, session_setting


def _plausible_on_time(observations: DataFrame) -> DataFrame:
    return filter_after_watermark(
        on_time_observations(observations),
        col("city").isNotNull() & is_plausible("temp"),
    )


class FrostEpisodes(StreamJob):
    """Sessionizes each city's freezing readings into episodes, emitting each when its session window closes."""

    longest_gap = "36 hours"

    def start(self, observations: DataFrame) -> list[StreamingQuery]:
        episodes = (
            filter_after_watermark(
                _plausible_on_time(self._until_finished(observations)),
                col("temp") <= FREEZING_POINT,
            )
            .groupBy("city", session_window("event_time", self.longest_gap))
            .agg(
                F.min("timestamp").alias("first_at"),
                F.max("timestamp").alias("last_at"),
                count("*").alias("readings"),
                F.min("temp").alias("low_temp"),
            )
            .drop("session_window")
        )
        # Merge sessions within each partition first, so a high-volume city shuffles only a few rows.
        with session_setting(
            self.spark,
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition",
            "true",
        ):
            return [self._append("episodes", episodes)]

    def result(self) -> DataFrame:
        return self._log("episodes").read()


class HeatAlerts(StreamJob):
    """Raises an alert for a city at ``raise_at`` degrees and clears it only below ``clear_below``.

    Readings are buffered in the state store, keyed by city and time, until the watermark passes them.
    They are thus emitted in event-time order across batches. A table holds each city's last state
    change, which is the starting state for the next batch.
    """

    raise_at = 30.0
    clear_below = 25.0

    def start(self, observations: DataFrame) -> list[StreamingQuery]:
        temp = col("temp")
        alert = when(temp >= self.raise_at, "raised").when(
            temp < self.clear_below, "cleared"
        )
        signals = (
            _plausible_on_time(self._until_finished(observations))
            .groupBy("city", "event_time")
            .agg(F.max(temp).alias("temp"))
            .select(
                "city",
                from_instant(col("event_time")).alias("timestamp"),
                temp,
                alert.alias("alert"),
            )
            .filter(col("alert").isNotNull())
        )
        return [self._sink("signals", signals, self._write)]

    def result(self) -> DataFrame:
        """Return the log of alert state changes."""
        return self._log("alerts").read()

    def active(self) -> DataFrame:
        """Return the active alerts, with the reading that raised each."""
        return self._last_changes().read().filter(col("alert") == "raised")

    def _last_changes(self) -> MergeOnReadTable:
        return self._folded(
            "last_changes",
            lit(0),
            lambda changes: top_row_per_key(changes, ["city"], ["timestamp"]),
        )

    def _write(self, signals: DataFrame, batch_id: int) -> None:
        last_changes = self._last_changes()
        with persisted(signals):
            # count() consumes the whole batch, which Spark requires to commit the query's state.
            if signals.count() > 0 or last_changes.current() is None:
                logged_changes = self._log("alerts").append(
                    self._changes(signals), batch_id
                )
                last_changes.add(logged_changes, batch_id)

    def _changes(self, signals: DataFrame) -> DataFrame:
        """Return the signals that change a city's alert state, starting from the active alerts."""
        timeline = signals.withColumn("is_new", lit(True))
        if self._last_changes().current() is not None:
            timeline = timeline.unionByName(
                self.active().withColumn("is_new", lit(False))
            )
        lagged = with_series_window_columns(
            timeline,
            1,
            lambda window: {"before": lag("alert", 1, "cleared").over(window)},
        )
        return lagged.filter(col("is_new") & (col("alert") != col("before"))).select(
            signals.columns
        )
