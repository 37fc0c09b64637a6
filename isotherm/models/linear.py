"""Linear and logistic models that are trained by MLlib and applied as plain column expressions."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, lit

from isotherm.errors import FitError
from isotherm.functions.columns import sum_columns
from isotherm.sources.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LinearModel:
    """A fitted model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label: Column,
        logistic: bool = False,
        weight: Column | None = None,
        ridge: float = 1e-3,
        max_iterations: int = 200,
    ) -> "LinearModel":
        """Train on ``df``, which is scanned several times. Raise ``FitError`` if a logistic fit does not converge.

        If ``df`` is empty, log a warning and return a model with all-zero weights.
        """
        if df.isEmpty():
            logger.warning(
                "There is nothing to train on, so the model's weights are all zero"
            )
            return cls(0.0, dict.fromkeys(feature_cols, 0.0))
        training_df = df.select(
            array_to_vector(
                array(*[col(name).cast("double") for name in feature_cols])
            ).alias("features"),
            label.cast("double").alias("label"),
            (lit(1) if weight is None else weight).cast("double").alias("weight"),
        )
        family = "binomial" if logistic else "gaussian"
        regression = GeneralizedLinearRegression(
            family=family, regParam=ridge, weightCol="weight", tol=1e-3
        )
        model = regression.setMaxIter(max_iterations).fit(training_df)
        if logistic and model.summary.numIterations >= max_iterations:
            raise FitError(
                f"The logistic model did not converge in {max_iterations} iterations"
            )
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        )

    def score(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        terms = [
            col(name).cast("double") * weight for name, weight in self.weights.items()
        ]
        return sum_columns([lit(self.intercept), *terms])

    def probability(self) -> Column:
        """Convert a logistic model's score to a probability."""
        return 1 / (1 + exp(-self.score()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row table, overwriting any existing one."""
        model_df = spark.range(1, numPartitions=1).select(
            lit(self.intercept).alias("intercept"),
            lit(list(self.weights)).alias("features"),
            lit(list(self.weights.values())).alias("weights"),
        )
        Table(spark, path).replace(model_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load the model stored at ``path``."""
        row = Table(spark, path).read().first()
        return cls(row.intercept, dict(zip(row.features, row.weights)))
