"""Imputation of missing AQI values from the particulate concentrations of the same reading.

Each source derives AQI from fine particles using its own curve, which may be smooth or stepwise. The model is
therefore a lookup table of medians per source and narrow concentration bin, backing off to progressively wider bins
for concentrations with too few training examples.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from airshed.functions.numbers import finite
from airshed.functions.times import timestamp_literal
from airshed.plans.checkpoints import written
from airshed.plans.frames import with_columns, project, aggregate_by

# PM2.5 is part of PM10, so the smaller of the two is the fine fraction even if a source swapped them.
_CAPPED_PM25 = "IF(pm10 > 0, least(pm25, pm10), pm25)"

_HAS_VALID_AQI = "aqi BETWEEN 1 AND 500"
# Below this many examples, a context's median is weighted proportionally and blended with the broader contexts.
_FULL_SUPPORT = 2

# Backoff contexts from most to least specific, each defined by a source key and the number of bins per unit of ln(PM2.5).
_CONTEXTS = [
    f"struct({rank} AS rank, {source_expr} AS sender, floor(ln({_CAPPED_PM25}) * {bins}) AS band)"
    for rank, (source_expr, bins) in enumerate(
        [("source_name", 32), ("source_name", 8), ("''", 3), ("''", 0)]
    )
]

# Used only when there is no training data: the AQI is roughly twice the concentration in micrograms per cubic metre.
_FALLBACK_ESTIMATE = f"least(500D, 2 * {_CAPPED_PM25})"


def filter_with_particulates(readings: DataFrame) -> DataFrame:
    """Keep readings with a finite, positive PM2.5 value, which is required to estimate AQI."""
    return readings.where(f"{finite('pm25')} > 0")


def fit_aqi_model(readings: DataFrame) -> DataFrame:
    """Compute the median AQI for each `context` in the readings, with a `weight` based on its sample count."""
    training_df = filter_with_particulates(readings).where(_HAS_VALID_AQI)
    contexts = project(
        training_df, "aqi", context=f"explode(array({', '.join(_CONTEXTS)}))"
    )
    # An exact median keeps a count per distinct value, and there are at most 500 of those.
    return aggregate_by(
        contexts,
        ["context"],
        estimate="median(aqi)",
        weight=f"least(1D, count(*) / {_FULL_SUPPORT})",
    )


def with_estimated_aqi(readings: DataFrame, model: DataFrame) -> DataFrame:
    """Add `estimated_aqi` to the readings that have particulates, blending matching contexts from least to most specific."""
    global_rank = len(_CONTEXTS) - 1
    # The most general context is the same for all readings, so use a scalar subquery instead of a constant join key.
    global_estimate = aggregate_by(
        model.where(f"context.rank = {global_rank}"), estimate="max(estimate)"
    )
    df = filter_with_particulates(readings).withColumn(
        "estimated_aqi", global_estimate.scalar()
    )
    df = with_columns(
        df, estimated_aqi=f"coalesce(estimated_aqi, {_FALLBACK_ESTIMATE})"
    )
    blend_expr = (
        "coalesce(weight * estimate, 0) + (1 - coalesce(weight, 0)) * estimated_aqi"
    )
    for rank in reversed(range(global_rank)):
        joined_df = with_columns(df, context=_CONTEXTS[rank]).join(
            model.where(f"context.rank = {rank}"), "context", "left"
        )
        df = project(joined_df, *readings.columns, estimated_aqi=blend_expr)
    return df


def impute_missing_aqi(readings: DataFrame, holdout_from: datetime) -> DataFrame:
    """Train on readings received before `holdout_from`, impute missing AQI, and estimate holdout values for validation."""
    is_training = f"received_at < {timestamp_literal(holdout_from)}"
    model = written(fit_aqi_model(readings.where(is_training)))
    target_df = readings.where(
        f"aqi IS NULL OR ({_HAS_VALID_AQI} AND NOT {is_training})"
    )
    estimated_df = with_columns(
        with_estimated_aqi(target_df, model),
        row_kind="IF(aqi IS NULL, 'IMPUTED', 'HOLDOUT')",
    )
    return estimated_df.select("reading_id", "row_kind", "aqi", "estimated_aqi")
