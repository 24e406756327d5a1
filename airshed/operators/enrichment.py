"""Enrich readings with their baseline, rolling signals, health score, risk level and recommendation."""

from pyspark.sql import DataFrame

from airshed.functions import scoring, wording
from airshed.functions.times import EVENT_TIME, utc_date
from airshed.operators.baselines import with_baseline
from airshed.operators.readings import (
    UNSLICED_ARRIVAL_ORDER,
    build_arrival_order,
    get_latest_n_per_city,
)
from airshed.operators.signals import with_rolling_signals
from airshed.plans.frames import with_columns, split_codegen_stage, union_by_name
from airshed.plans.sequences import Sequences
from airshed.settings import DEFAULTS, Settings

PENALTY_COLUMNS = {
    f"{measure}_penalty": scoring.penalty(measure) for measure in scoring.PENALTIES
}


def with_health(readings: DataFrame) -> DataFrame:
    """Add the four penalty columns, `health_score`, `risk_level` and `primary_driver` to prepared readings."""
    with_penalties = with_columns(
        readings,
        **PENALTY_COLUMNS,
        risk_level=scoring.risk_level("aqi"),
        primary_driver=scoring.dominant_stress_factor(),
    )
    return with_columns(
        with_penalties, health_score=" - ".join(["100", *PENALTY_COLUMNS])
    )


def with_recommendation(scored: DataFrame) -> DataFrame:
    """Add the health `recommendation`, which does not require a baseline."""
    return with_columns(scored, recommendation=wording.recommendation())


def score_readings(
    readings: DataFrame, settings: Settings = DEFAULTS, arrival: Sequences | None = None
) -> DataFrame:
    """Add rolling signals and health columns to prepared readings. Both depend only on the live feed."""
    return with_health(with_rolling_signals(readings, settings, arrival))


def score_latest(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each city's latest `score_readings` row. Only one window of readings per city is shuffled and scored."""
    last_window = get_latest_n_per_city(readings, settings.window_size)
    return (
        score_readings(last_window, settings, UNSLICED_ARRIVAL_ORDER)
        .where("recency = 1")
        .drop("recency")
    )


def enrich_scored_readings(
    scored: DataFrame, baselines: DataFrame, arrival: Sequences = UNSLICED_ARRIVAL_ORDER
) -> DataFrame:
    """Enrich scored readings with their baseline, alert message and recommendation."""
    compared = split_codegen_stage(with_baseline(scored, baselines, arrival))
    return with_columns(
        compared,
        alert_message=wording.alert_message(),
        recommendation=wording.recommendation(),
    )


def enrich_readings(
    readings: DataFrame,
    baselines: DataFrame,
    settings: Settings = DEFAULTS,
    arrival: Sequences | None = None,
) -> DataFrame:
    """Enrich prepared readings. The result has the `schemas.ENRICHED_SCHEMA` columns plus intermediate columns.

    Windows and the baseline join use the same slices, so readings are shuffled once regardless of baseline size.
    """
    arrival = arrival or build_arrival_order(readings)
    scored = score_readings(arrival.with_slices(readings), settings, arrival)
    return enrich_scored_readings(scored, baselines, arrival)


def enrich_since(
    readings: DataFrame,
    first_id: int,
    baselines: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally enrich readings from `first_id` on. Only each city's lookback window of earlier AQIs is shuffled."""
    is_new = f"reading_id >= {first_id}"
    earlier = readings.where(f"NOT {is_new}").select("city_key", "reading_id", "aqi")
    lookback = get_latest_n_per_city(earlier, settings.window_size).drop("recency")
    new_rows = readings.where(is_new)
    return enrich_readings(
        union_by_name(new_rows, lookback),
        baselines,
        settings,
        build_arrival_order(new_rows),
    ).where(is_new)


def with_record_time(df: DataFrame) -> DataFrame:
    """Add `recorded_at` and `record_date` from event time, so a late reading is stored under the date it was observed."""
    return with_columns(df, recorded_at=EVENT_TIME, record_date=utc_date(EVENT_TIME))
