"""Location history of each city's station (SCD Type 2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    struct,
)

from isotherm.operators.readings import top_row_per_key
from isotherm.operators.series import time_block
from isotherm.records import BY_CITY
from isotherm.workspace import checkpoint


def location_history(observations: DataFrame) -> DataFrame:
    """Return one row per city and ``version_no``, with the station's position and its validity period.

    Only lookups by city report the station's own position. Any position change starts a new version,
    even a return to an earlier one. Runs are detected within time blocks and then numbered across
    blocks, so no task processes a whole city, however often its station moves.
    """
    runs = checkpoint(_position_runs_per_block(observations))
    block_window = Window.partitionBy("city", "block").orderBy("stay_no")
    return (
        runs.join(_compute_block_offsets(runs), ["city", "block"])
        .withColumn(
            "until", coalesce(lead("since").over(block_window), "next_block_since")
        )
        .groupBy(
            "city",
            (col("versions_before") + col("stay_no")).cast("int").alias("version_no"),
        )
        .agg(
            F.min("latitude").alias("latitude"),
            F.min("longitude").alias("longitude"),
            F.min("since").alias("valid_from"),
            max_by("until", "since").alias("valid_to"),
            F.sum("readings").alias("readings"),
        )
    )


def _position_runs_per_block(observations: DataFrame) -> DataFrame:
    """Group consecutive readings at the same position into runs, numbered from 1 within each city and block."""
    key_cols = ["city", "timestamp"]
    order_cols = ["landed_at", "latitude", "longitude"]
    reports = (
        observations.filter(col("source") == BY_CITY)
        .select(*key_cols, *order_cols)
        .dropna()
    )
    positions = top_row_per_key(reports, key_cols, order_cols)
    block_window = Window.partitionBy("city", "block").orderBy("timestamp")
    position = struct("latitude", "longitude")
    return (
        positions.withColumn("block", time_block())
        .withColumn("moved", ~position.eqNullSafe(lag(position).over(block_window)))
        .withColumn("stay_no", count_if("moved").over(block_window))
        .groupBy("city", "block", "stay_no", "latitude", "longitude")
        .agg(F.min("timestamp").alias("since"), count("*").alias("readings"))
    )


def _compute_block_offsets(runs: DataFrame) -> DataFrame:
    """For each block, compute how many versions ended before its first run and when the next block starts."""
    position = struct("latitude", "longitude")
    blocks = runs.groupBy("city", "block").agg(
        count("*").alias("stays"),
        F.min("since").alias("since"),
        min_by(position, "stay_no").alias("first_position"),
        max_by(position, "stay_no").alias("last_position"),
    )
    city_window = Window.partitionBy("city").orderBy("block")
    continues_previous_run = (
        col("first_position")
        .eqNullSafe(lag("last_position").over(city_window))
        .cast("int")
    )
    return blocks.withColumn(
        "new_versions", col("stays") - continues_previous_run
    ).select(
        "city",
        "block",
        (F.sum("new_versions").over(city_window) - col("stays")).alias(
            "versions_before"
        ),
        lead("since").over(city_window).alias("next_block_since"),
    )
