"""Late data handling and watermarks.

Whether an observation is on time depends only on its own ``timestamp`` and ``landed_at``, never on
micro-batch boundaries. Watermarks use the same allowed delay, so as long as rows arrive in
``landed_at`` order, Spark drops no on-time rows and can evict older state.

The watermark advances only when rows arrive. A source that may go idle should send heartbeats: rows
containing only the current time. These finalize any state that is waiting on the watermark. When a
source has ended permanently, ``StreamJob.finish`` finalizes that state instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from isotherm.functions.clock import to_instant

ALLOWED_DELAY = "24 hours"


def is_on_time() -> Column:
    """Check whether an observation landed at its timestamp or within the allowed delay after it. Never null."""
    landed_at = col("landed_at")
    earliest_allowed = landed_at - expr(f"INTERVAL {ALLOWED_DELAY}")
    return coalesce(col("timestamp").between(earliest_allowed, landed_at), lit(False))


def with_event_time(
    df: DataFrame, time_col: Column, delay: str = "0 seconds", name: str = "event_time"
) -> DataFrame:
    """Add ``time_col`` as a watermarked column, accepting rows at most ``delay`` behind the maximum event time."""
    # Spark treats a row exactly on the watermark as late, hence the extra millisecond.
    return df.withColumn(name, to_instant(time_col)).withWatermark(
        name, f"{delay} 1 millisecond"
    )


def on_time_observations(observations_df: DataFrame) -> DataFrame:
    """Filter to on-time observations and add their timestamp as the watermarked ``event_time`` column."""
    return with_event_time(
        observations_df.filter(is_on_time()), col("timestamp"), ALLOWED_DELAY
    )


def filter_after_watermark(
    df: DataFrame, condition: Column, name: str = "event_time"
) -> DataFrame:
    """Filter a watermarked stream while still letting the rejected rows advance the watermark.

    Spark would push a plain filter below the watermark, so a summer without frost would stall the
    watermark for frost episodes. Referencing the event-time column prevents this predicate pushdown.
    """
    return df.filter(when(condition, col(name)) == col(name))
