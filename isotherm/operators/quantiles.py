"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from isotherm.functions.clock import floor_div
from isotherm.functions.columns import any_of

_BAND_WIDTH = 1 << 16


def exact_percentiles(
    histogram: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    percentiles: dict[str, int],
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the integer column ``value_col`` for each key.

    ``histogram`` has one row per key and value, with its ``count``; keys must not be null. Counts
    are first aggregated into fixed-width bands to locate the band containing each percentile. Only
    those bands are then sorted.
    """
    banded = histogram.withColumn("band", floor_div(col(value_col), _BAND_WIDTH))
    group_window = Window.partitionBy(*key_cols)
    preceding_count = col("before")
    band_count = col("in_band")
    target_ranks = {
        name: floor_div(col("in_group") * percentile + 99, 100)
        for name, percentile in percentiles.items()
    }
    target_bands = (
        banded.groupBy(*key_cols, "band")
        .agg(F.sum("count").alias("in_band"))
        .withColumn(
            "before", F.sum(band_count).over(group_window.orderBy("band")) - band_count
        )
        .withColumn("in_group", F.sum(band_count).over(group_window))
        .filter(
            any_of(
                rank.between(preceding_count + 1, preceding_count + band_count)
                for rank in target_ranks.values()
            )
        )
    )
    candidates = {
        name: when(col("up_to_value") >= rank, col(value_col))
        for name, rank in target_ranks.items()
    }
    return (
        banded.join(target_bands, [*key_cols, "band"])
        .withColumn(
            "up_to_value",
            preceding_count
            + F.sum("count").over(
                Window.partitionBy(*key_cols, "band").orderBy(value_col)
            ),
        )
        .groupBy(*key_cols)
        .agg(*[F.min(candidate).alias(name) for name, candidate in candidates.items()])
    )
