"""Weather service health monitoring from the lookup and reply streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, when, window
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions.clock import from_instant, to_year_month
from isotherm.functions.lookups import has_valid_choice
from isotherm.operators.replies import REPLY_KEY, THROTTLED, is_accepted
from isotherm.sources.tables import CopyOnWriteTable
from isotherm.streaming.event_time import filter_after_watermark, with_event_time
from isotherm.streaming.job import StreamJob

# How far a lookup or reply may lag its stream's latest event time. Later rows are dropped and counted.
WATERMARK_DELAY = "10 minutes"


def _distinct_replies(replies: DataFrame) -> DataFrame:
    """Deduplicate replies. Duplicates share an event time, so state can be evicted once the watermark passes it."""
    watermarked = with_event_time(
        replies.drop("body"), col("received_at"), WATERMARK_DELAY, name="reply_time"
    )
    return watermarked.dropDuplicates([*REPLY_KEY, "reply_time"])


class FailureRate(StreamJob):
    """Maintains the service's failure, throttling and latency metrics per sliding window."""

    length = "10 minutes"
    slide = "5 minutes"

    def start(self, replies: DataFrame) -> list[StreamingQuery]:
        failures = count_if(~is_accepted())
        metrics = {
            "calls": count("*"),
            "failures": failures,
            "throttled": count_if(col("http_status") == THROTTLED),
            "failure_rate": failures / count("*"),
            "mean_latency_ms": avg("latency_ms"),
        }
        window_metrics = (
            _distinct_replies(replies)
            .groupBy(window("reply_time", self.length, self.slide))
            .agg(*[metric.alias(name) for name, metric in metrics.items()])
            .select(from_instant(col("window.start")).alias("window_start"), *metrics)
        )
        return [
            self._upsert("windows", window_metrics, self._windows(), ["window_start"])
        ]

    def result(self) -> DataFrame:
        return self._windows().read()

    def _windows(self) -> CopyOnWriteTable:
        return self._table("windows", to_year_month("window_start"))


class LookupOutcomes(StreamJob):
    """Classifies each lookup as answered, failed or overdue.

    The outcome is emitted once the watermarks of both streams pass the lookup's ``deadline``. After a
    restart, each stream must deliver a row or a heartbeat before the watermark advances.
    """

    deadline = "10 minutes"

    def start(self, lookups: DataFrame, replies: DataFrame) -> list[StreamingQuery]:
        lookups = self._until_finished(lookups)
        replies = self._until_finished(replies)
        request_time = col("request_time")
        reply_time = col("reply_time")
        watermarked = with_event_time(
            lookups, col("requested_at"), WATERMARK_DELAY, name="request_time"
        )
        requests = filter_after_watermark(
            watermarked, has_valid_choice(), "request_time"
        ).select("request_id", request_time)
        accepted_at = when(is_accepted(), col("received_at")).alias("accepted_at")
        responses = _distinct_replies(replies).select(
            col("request_id").alias("reply_to"), reply_time, accepted_at
        )
        within_deadline = (reply_time >= request_time) & (
            reply_time <= request_time + expr(f"INTERVAL {self.deadline}")
        )
        is_answered = col("answered_at").isNotNull()
        has_replies = col("replies") > 0
        outcome = (
            when(is_answered, "answered")
            .when(has_replies, "failed")
            .otherwise("overdue")
        )
        outcomes = (
            requests.join(
                responses,
                (col("request_id") == col("reply_to")) & within_deadline,
                "left",
            )
            .drop("reply_time")
            .groupBy("request_id", "request_time")
            .agg(
                count("reply_to").alias("replies"),
                F.min("accepted_at").alias("answered_at"),
            )
            .select("request_id", "replies", "answered_at", outcome.alias("outcome"))
        )
        return [self._append("outcomes", outcomes)]

    def result(self) -> DataFrame:
        return self._log("outcomes").read()
