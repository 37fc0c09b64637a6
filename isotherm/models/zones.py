"""Climate zones: clusters of cities with similar monthly temperature profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    forall,
    lit,
    posexplode,
    transform,
    when,
    zip_with,
)

from isotherm.errors import FitError
from isotherm.operators.series import filter_plausible
from isotherm.sources.tables import Table

Centres = list[list[float]]

_MONTHS = range(1, 13)
_MAX_STARTS = 10


def build_city_profiles(observations: DataFrame) -> DataFrame:
    """Build a ``profile`` of twelve monthly means per city, dropping cities with a missing month."""
    month = F.month("timestamp")
    means = array(
        *[avg(when(month == month_number, col("temp"))) for month_number in _MONTHS]
    )
    profiles = (
        filter_plausible(observations).groupBy("city").agg(means.alias("profile"))
    )
    return profiles.filter(forall("profile", lambda mean: mean.isNotNull()))


def fit_zone_centres(
    profiles: DataFrame,
    num_zones: int = 5,
    min_starts: int = 2,
    max_iterations: int = 10_000,
) -> Centres:
    """Fit k-means and return the cluster centres, coldest first. ``profiles`` is scanned many times.

    Try several initializations and select the lowest-cost model that converged with no empty clusters. Raise
    ``FitError`` if there is none.
    """
    distinct_profiles = profiles.select("profile").distinct().take(num_zones + 1)
    if len(distinct_profiles) <= num_zones:
        return sorted((row.profile for row in distinct_profiles), key=sum)
    training_df = profiles.select(array_to_vector("profile").alias("features"))
    models = []
    for seed in range(max(min_starts, _MAX_STARTS)):
        # Later initializations sample more candidate centres, in case earlier ones produced an empty cluster.
        models.append(
            KMeans(
                k=num_zones,
                seed=seed,
                initSteps=2 + seed,
                tol=0.0,
                maxIter=max_iterations,
            ).fit(training_df)
        )
        valid_models = [
            model
            for model in models
            if model.summary.numIter < max_iterations
            and _count_nonempty_zones(model) == num_zones
        ]
        if valid_models and len(models) >= min_starts:
            best_model = min(valid_models, key=lambda model: model.summary.trainingCost)
            return sorted(
                (centre.tolist() for centre in best_model.clusterCenters()), key=sum
            )
    raise FitError(
        f"None of {len(models)} starts converged to {num_zones} occupied zones"
    )


def _count_nonempty_zones(model: KMeansModel) -> int:
    return sum(size > 0 for size in model.summary.clusterSizes)


def assign_zones(profiles: DataFrame, centres: Centres) -> DataFrame:
    """Return each city's ``annual_mean`` and ``zone``, the 1-based index of the nearest cluster centre."""

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def squared_distance(centre: Column) -> Column:
        return array_sum(zip_with("profile", centre, lambda x, y: F.pow(x - y, 2)))

    distances = transform(_centres_literal(centres), squared_distance)
    return profiles.select(
        "city",
        (array_sum(col("profile")) / len(_MONTHS)).alias("annual_mean"),
        array_position(distances, array_min(distances)).cast("int").alias("zone"),
    )


def save_centres(spark: SparkSession, centres: Centres, path: str) -> None:
    """Save the cluster centres as a table with ``zone`` and ``centre`` columns."""
    centres_df = spark.range(1, numPartitions=1).select(
        posexplode(_centres_literal(centres)).alias("zone", "centre")
    )
    Table(spark, path).replace(centres_df.withColumn("zone", col("zone") + 1))


def load_centres(spark: SparkSession, path: str) -> Centres:
    """Load the cluster centres stored at ``path``."""
    return [row.centre for row in sorted(Table(spark, path).read().collect())]


def _centres_literal(centres: Centres) -> Column:
    return lit(centres).cast("array<array<double>>")
