"""Backfill of missed daily runs in a single pass over the data."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    unix_date,
    when,
    year,
)

from isotherm.functions.clock import to_calendar_date, timestamp_literal
from isotherm.operators.readings import as_readings
from isotherm.operators.summaries import running_tally, summary_of_tally, tally
from isotherm.sources.tables import CopyOnWriteTable
from isotherm.workspace import checkpoint


def daily_runs(
    observations: DataFrame,
    start_date: datetime.date | None = None,
    end_date: datetime.date | None = None,
) -> DataFrame:
    """Compute the cumulative summary as of the end of each ``run_date`` from ``start_date`` to ``end_date``.

    The range defaults to the first and last arrival dates, and never starts before the first arrival.
    Rows are aggregated once by arrival date, so the running total is computed over one row per day.
    """
    if end_date is not None:
        observations = observations.filter(
            col("landed_at")
            < timestamp_literal(str(end_date + datetime.timedelta(days=1)))
        )
    landed_on = col("landed_on")
    run_date = col("run_date")
    date_window = Window.orderBy(landed_on)
    valid_through = coalesce(
        date_sub(lead(landed_on).over(date_window), 1),
        lit(end_date).cast("date"),
        landed_on,
    )
    runs = (
        as_readings(observations, to_calendar_date("landed_at").alias("landed_on"))
        .groupBy(landed_on)
        .agg(*tally())
        .withColumns({"arrivals": col("readings"), "stands_until": valid_through})
        .select(landed_on, "arrivals", "stands_until", *running_tally(date_window))
        .withColumn(
            "run_date",
            explode(sequence(unix_date(landed_on), unix_date("stands_until"))),
        )
        .withColumn("run_date", date_from_unix_date(run_date))
        .select(
            run_date,
            when(run_date == landed_on, col("arrivals"))
            .otherwise(0)
            .alias("rows_landed"),
            col("readings").alias("rows_seen"),
            *summary_of_tally(),
        )
    )
    return runs if start_date is None else runs.filter(run_date >= start_date)


def backfill(
    observations: DataFrame,
    path: str,
    start_date: datetime.date | None = None,
    end_date: datetime.date | None = None,
) -> DataFrame:
    """Upsert ``daily_runs`` by run date, replacing only the dates in the range, and return all stored runs."""
    table = CopyOnWriteTable(observations.sparkSession, path, year("run_date"))
    table.upsert(
        checkpoint(daily_runs(observations, start_date, end_date)), ["run_date"]
    )
    return table.read()
