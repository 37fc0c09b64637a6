"""Monthly temperature index per country, estimated from places with incomplete time series."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count, explode, inline, struct

from isotherm.functions.clock import month_start
from isotherm.operators.places import place_means

_RESULT_SCHEMA = "country string, month_start date, place_count bigint, raw_mean double, index_temp double"


def compute_country_temperature_index(
    observations: DataFrame, places: DataFrame
) -> DataFrame:
    """Compute each country's monthly level, ``index_temp``, and the unadjusted mean of its reporting places.

    A place's monthly mean is modelled as the month's level plus a per-place offset, with an L2
    penalty on the offsets. This keeps the index from rising when a cold place stops reporting.

    Given the levels, a place's optimal offset is the sum of its residuals divided by ``n_months + 1``.
    Substituting that leaves one linear equation per month. Spark aggregates the coefficients over
    all places, so the size of the remaining system depends only on the number of months.
    """
    month = month_start("timestamp").alias("month_start")
    series = (
        place_means(observations, places, month, "country")
        .where(col("country").isNotNull())
        .groupBy("city", "country")
        .agg(
            collect_list(struct("month_start", "mean_temp")).alias("months"),
            (1 / (count("*") + 1)).alias("share"),
            F.sum("mean_temp").alias("total"),
        )
    )
    offset_weight = col("share")
    mean_temp = col("mean_temp")
    on_diagonal = (col("month_start") == col("other_month")).cast("int")
    equations = (
        series.select(
            "country",
            "share",
            "total",
            col("months.month_start").alias("calendar"),
            inline("months"),
        )
        .withColumn("other_month", explode("calendar"))
        .groupBy("country", "month_start", "other_month")
        .agg(
            F.sum(on_diagonal - offset_weight).alias("coefficient"),
            F.sum(mean_temp - offset_weight * col("total")).alias("target"),
            count("*").alias("place_count"),
            avg(mean_temp).alias("raw_mean"),
        )
    )
    return equations.groupBy("country").applyInPandas(_solve_levels, _RESULT_SCHEMA)


def _solve_levels(equations: pd.DataFrame) -> pd.DataFrame:
    months = equations[equations["month_start"] == equations["other_month"]]
    month_indexer = pd.Index(months["month_start"]).get_indexer
    matrix = np.zeros((len(months), len(months)))
    matrix[
        month_indexer(equations["month_start"]), month_indexer(equations["other_month"])
    ] = equations["coefficient"]
    levels = np.linalg.solve(matrix, months["target"].to_numpy())
    return months[["country", "month_start", "place_count", "raw_mean"]].assign(
        index_temp=levels
    )
