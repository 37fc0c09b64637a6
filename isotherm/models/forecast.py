"""Next-day mean temperature and frost risk models, trained on data pooled across all cities.

Both models use one feature row per city and day. Features are computed only from earlier days,
which prevents target leakage.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_add, unix_date

from isotherm.models.linear import LinearModel
from isotherm.operators.series import aggregate_by_city_day
from isotherm.records import FREEZING_POINT

_WINDOW_DAYS = (3, 7, 21)
_MEAN_FEATURES = tuple(
    f"{kind}_{days}" for days in _WINDOW_DAYS for kind in ("pull", "noisy_pull")
)
_FROST_FEATURES = (
    "frost_before",
    "previous_low",
    "previous_mean",
    *[
        f"{kind}_{days}"
        for days in _WINDOW_DAYS
        for kind in ("mean_low", "frost_share")
    ],
)


def build_forecast_features(observations: DataFrame) -> DataFrame:
    """Build one feature row for each city and ``day`` that follows a day with data.

    ``actual`` and ``frost`` are the labels for that day, and are null if it has no data yet.
    """
    city_window = Window.partitionBy("city").orderBy(unix_date("day"))
    mean, low = col("mean_temp"), col("low_temp")
    has_frost = low <= FREEZING_POINT

    def get_next_day_value(value: Column) -> Column:
        return F.max(value).over(city_window.rangeBetween(1, 1))

    features = {"previous_mean": mean, "previous_low": low, "frost_before": has_frost}
    for days in _WINDOW_DAYS:
        rolling_window = city_window.rangeBetween(1 - days, 0)
        # Daily means tend to revert to the rolling mean, especially when based on few readings.
        mean_reversion = avg(mean).over(rolling_window) - mean
        features[f"pull_{days}"] = mean_reversion
        features[f"noisy_pull_{days}"] = mean_reversion / col("readings")
        features[f"mean_low_{days}"] = avg(low).over(rolling_window)
        features[f"frost_share_{days}"] = avg(has_frost.cast("int")).over(
            rolling_window
        )
    return aggregate_by_city_day(observations).select(
        "city",
        date_add("day", 1).alias("day"),
        get_next_day_value(mean).alias("actual"),
        get_next_day_value(has_frost).alias("frost"),
        *[value.alias(name) for name, value in features.items()],
    )


def split_train_test(
    features_df: DataFrame, first_test_day: datetime.date
) -> tuple[DataFrame, DataFrame]:
    """Split labelled rows into a training set before ``first_test_day`` and a test set from that day on."""
    labelled_df = features_df.filter(col("actual").isNotNull())
    return labelled_df.filter(col("day") < first_test_day), labelled_df.filter(
        col("day") >= first_test_day
    )


def train_mean_model(training: DataFrame) -> LinearModel:
    """Fit a linear regression for the day-over-day change in mean temperature."""
    return LinearModel.fit(
        training, _MEAN_FEATURES, col("actual") - col("previous_mean")
    )


def forecast_means(features_df: DataFrame, model: LinearModel) -> DataFrame:
    """Return each row's daily mean ``forecast``, along with the actual and previous-day means."""
    forecast = col("previous_mean") + model.score()
    return features_df.select(
        "city", "day", "actual", "previous_mean", forecast.alias("forecast")
    )


def train_frost_model(training: DataFrame) -> LinearModel:
    """Fit a logistic regression for the probability that a day has a reading at or below freezing."""
    return LinearModel.fit(training, _FROST_FEATURES, col("frost"), logistic=True)


def forecast_frost(features_df: DataFrame, model: LinearModel) -> DataFrame:
    """Return each row's frost probability as ``risk``, along with the frost flags for that day and the day before."""
    return features_df.select(
        "city", "day", "frost", "frost_before", model.probability().alias("risk")
    )
