"""Capturing outside feeds in a lake and loading their usable readings into a warehouse table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim, when
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions.clock import MICROS_PER_DAY, floor_div, to_micros
from isotherm.functions.columns import with_pushdown_barrier
from isotherm.functions.payloads import FEED_FORMATS, feed_record
from isotherm.sources.tables import BatchLog, MergeOnReadTable
from isotherm.streaming.job import StreamJob
from isotherm.workspace import persisted


def parse_events(events: DataFrame) -> DataFrame:
    """Add the parsed ``record``, with its city trimmed, and the ``reason`` if the event is unusable."""
    payload_format = col("payload_format")
    payload = col("payload")
    record = col("record")
    reason = (
        when(
            payload_format.isNull() | ~payload_format.isin(*FEED_FORMATS),
            "unknown_format",
        )
        .when(payload.isNull(), "no_payload")
        .when(record.isNull(), "malformed")
        .when(record["timestamp"].isNull(), "bad_timestamp")
        .when(record["temp"].isNull(), "bad_temp")
        .when(record["city"].isNull() | (record["city"] == ""), "no_city")
    )
    return (
        events.withColumn(
            "record", with_pushdown_barrier(feed_record(payload_format, payload))
        )
        .withColumn("record", record.withField("city", trim(record["city"])))
        .withColumn("reason", reason)
    )


class FeedWarehouse(StreamJob):
    """Puts every event in the lake once, and then in either the warehouse or the quarantine.

    An event may be delivered again at any later time, so no watermark could bound the ids to
    remember. They are kept in a table instead, sliced by ``slice_days`` days of publication. Copies
    share their ``published_at``, so a batch reads only the slices of its own events.
    """

    slice_days = 7

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        return [self._sink("events", events, self._write)]

    def result(self) -> DataFrame:
        """The warehouse: ``event_id``, ``feed`` and the record of each accepted event."""
        return self._log("warehouse").read()

    def lake(self) -> DataFrame:
        """Every distinct event as it was delivered."""
        return _restore_empty_feed_name(self._lake().read())

    def quarantine(self) -> DataFrame:
        """The rejected events, each with its ``reason``."""
        return self._log("quarantine").read()

    def _lake(self) -> BatchLog:
        return self._log("lake", "feed")

    def _seen(self) -> MergeOnReadTable:
        days = floor_div(
            to_micros(col("published_at")), self.slice_days * MICROS_PER_DAY
        )
        return self._folded("seen", days, lambda events: events)

    def _write(self, events: DataFrame, batch: int) -> None:
        lake, seen = self._lake(), self._seen()
        if seen.current() is None and lake.current() is not None:
            seen.add(lake.read().select("event_id", "published_at"), lake.last_batch())
        fresh = events.distinct()
        if seen.current() is not None:
            fresh = fresh.join(seen.slices_touched_by(events), "event_id", "left_anti")
        captured = _restore_empty_feed_name(lake.append(fresh, batch))
        seen.add(captured.select("event_id", "published_at"), batch)

        accepted = col("reason").isNull()
        with persisted(parse_events(captured)) as checked:
            self._log("warehouse").append(
                checked.filter(accepted).select("event_id", "feed", "record.*"), batch
            )
            self._log("quarantine").append(
                checked.filter(~accepted).drop("record"), batch
            )


def _restore_empty_feed_name(stored: DataFrame) -> DataFrame:
    """A feed with an empty name is read back from its folder as null."""
    return stored.fillna({"feed": ""})
