"""Forecasting a city's daily AQI one day ahead.

A single linear model is shared by all cities. It uses logarithms of each city's own rolling means, which makes it
independent of the city's baseline level and lets it forecast cities not seen in training.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from airshed.models.features import linear_score_expr, with_feature_vector
from airshed.plans.checkpoints import checkpoint
from airshed.plans.frames import with_columns, project, aggregate_by

# Window lengths for the rolling mean AQI features. Each window ends the day before the forecast day.
_WINDOW_DAYS = (1, 3, 7, 28, 90)

_FEATURES = [
    *(f"log1p(mean_{days})" for days in _WINDOW_DAYS),
    *(f"double(weekday(obs_date) = {weekday})" for weekday in range(1, 7)),
]

# A small ridge penalty stabilises the coefficients of the highly collinear means. It increases for smaller training
# sets, acting as a prior of `_PRIOR_DAYS` extra days with no day-over-day change.
_RIDGE_PENALTY = 0.002
_PRIOR_DAYS = 2


def build_daily_features(history: DataFrame) -> DataFrame:
    """Return trailing mean AQI features per city and day, keeping only days whose previous day has a measurement."""
    daily_df = aggregate_by(history, ["city_key", "obs_date"], actual_aqi="avg(aqi)")
    window_spec = "PARTITION BY city_key ORDER BY unix_date(obs_date)"
    frames = {
        days: f"RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING" for days in _WINDOW_DAYS
    }
    mean_exprs = {
        f"mean_{days}": f"avg(actual_aqi) OVER ({window_spec} {frame})"
        for days, frame in frames.items()
    }
    return with_columns(daily_df, **mean_exprs).where("mean_1 IS NOT NULL")


def fit_forecast(features_df: DataFrame) -> str:
    """Fit the day-over-day change and return the forecast as a SQL expression over `build_daily_features` columns."""
    if not (row_count := features_df.count()):
        return "mean_1"
    training_df = with_feature_vector(
        with_columns(features_df, label="log1p(actual_aqi) - log1p(mean_1)"), _FEATURES
    )
    model = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY + _PRIOR_DAYS / row_count
    ).fit(training_df)
    return f"greatest(0D, expm1(log1p(mean_1) + {linear_score_expr(model, _FEATURES)}))"


def forecast_daily_aqi(history: DataFrame, forecast_from: date) -> DataFrame:
    """Train on the days before `forecast_from`, and return one-day-ahead forecasts from that date onwards."""
    features_df = checkpoint(build_daily_features(history))
    is_training = f"obs_date < DATE '{forecast_from.isoformat()}'"
    return project(
        features_df.where(f"NOT {is_training}"),
        "city_key",
        "obs_date",
        "actual_aqi",
        previous_aqi="mean_1",
        forecast_aqi=fit_forecast(features_df.where(is_training)),
    )
