"""Early-warning model for the probability that a city's AQI becomes severe within its next few readings."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from airshed.functions.numbers import finite
from airshed.functions.scoring import SEVERE_AQI
from airshed.functions.text import literal
from airshed.functions.times import DAY, timestamp_literal, seconds_between
from airshed.models.features import linear_score_expr, with_feature_vector
from airshed.operators.readings import build_arrival_order
from airshed.plans.checkpoints import checkpoint
from airshed.plans.frames import with_columns, project
from airshed.plans.sequences import lag_value, rolling_aggregate

HORIZON = 5
_LOOKBACK_READINGS = 24

_DAY_ANGLE = f"2 * pi() * pmod(unix_micros(received_at), {DAY}) / {DAY}"

# Levels are log ratios to the severe threshold, which keeps all features near zero.
_FEATURES = {
    "current_level": "level",
    "particle_level": f"IF({finite('pm25')} > 0, ln(pm25 / 100), level)",
    "recent_level": "short_mean",
    "usual_level": "long_mean",
    "severe_share": "long_severe",
    "polling_gap": f"log1p(greatest(coalesce({seconds_between('received_before', 'received_at')}, 3600), 0) / 3600)",
    "day_sine": f"sin({_DAY_ANGLE})",
    "day_cosine": f"cos({_DAY_ANGLE})",
}


def build_onset_examples(readings: DataFrame) -> DataFrame:
    """Build lookback features and a label for each non-severe reading followed by at least `HORIZON` readings.

    `known_at` is the latest `received_at` among the readings used in the example.
    """
    measured_df = project(
        readings.where("aqi IS NOT NULL"),
        "reading_id",
        "city_key",
        "received_at",
        "aqi",
        "pm25",
        level=f"ln(least(greatest(aqi, 10), 500) / {SEVERE_AQI})",
        severe=f"int(aqi > {SEVERE_AQI})",
    )
    arrival_order = build_arrival_order(measured_df)
    lookback_df = arrival_order.look_back(
        measured_df,
        short_mean=rolling_aggregate("avg", "level", HORIZON),
        long_mean=rolling_aggregate("avg", "level", _LOOKBACK_READINGS),
        long_severe=rolling_aggregate("avg", "severe", _LOOKBACK_READINGS),
        past_known_at=rolling_aggregate("max", "received_at", _LOOKBACK_READINGS),
        received_before=lag_value("received_at"),
    )
    lookahead_df = arrival_order.reversed().look_back(
        arrival_order.settled(lookback_df),
        ahead=rolling_aggregate("count", "aqi", HORIZON + 1),
        peak=rolling_aggregate("max", "aqi", HORIZON + 1),
        future_known_at=rolling_aggregate("max", "received_at", HORIZON + 1),
    )
    return project(
        lookahead_df.where(f"severe = 0 AND ahead > {HORIZON}"),
        "reading_id",
        "city_key",
        "received_at",
        turned_severe=f"peak > {SEVERE_AQI}",
        known_at="greatest(past_known_at, future_known_at)",
        **_FEATURES,
    )


def fit_onset(examples: DataFrame) -> str:
    """Fit a logistic regression and return the probability as a SQL expression over `build_onset_examples` columns.

    Falls back to the Laplace-smoothed positive rate if either class is missing.
    """
    total, positives = examples.selectExpr(
        "count(*)", "count_if(turned_severe)"
    ).first()
    if positives in (0, total):
        return literal((positives + 1) / (total + 2))
    training_df = with_feature_vector(
        with_columns(examples, label="double(turned_severe)"), list(_FEATURES)
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(training_df)
    return f"1 / (1 + exp(-{linear_score_expr(model, list(_FEATURES))}))"


def predict_severe_onset(readings: DataFrame, predict_from: datetime) -> DataFrame:
    """Train on the examples fully observed before `predict_from`, and score those received from that time onwards."""
    examples = checkpoint(build_onset_examples(readings))
    cutoff = timestamp_literal(predict_from)
    probability_expr = fit_onset(examples.where(f"known_at < {cutoff}"))
    holdout_df = examples.where(f"received_at >= {cutoff}")
    return project(
        holdout_df,
        "reading_id",
        "city_key",
        "turned_severe",
        probability=probability_expr,
    )
