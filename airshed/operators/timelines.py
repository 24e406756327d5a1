"""Time-series aggregations at the city and network level."""

from pyspark.sql import DataFrame

from airshed.functions import scoring
from airshed.functions.numbers import population_stddev, square
from airshed.functions.scoring import HIGH_RISK_AQI
from airshed.functions.times import (
    DAY,
    EVENT_TIME,
    HOUR,
    SECOND,
    micros_between,
    period_start,
    utc_date,
)
from airshed.operators.network import IS_REGIONAL_EVENT, TREND_CONSENSUS
from airshed.plans.checkpoints import checkpoint
from airshed.plans.frames import with_columns, project, aggregate_by
from airshed.plans.sequences import RunningAggregate, Sequences, lag_value
from airshed.settings import DEFAULTS, Settings

# SQL templates for the contribution of a city's latest `reading` to each network total.
_CONTRIBUTIONS = {
    "city_count": "int({reading} IS NOT NULL)",
    "aqi_total": "bigint({reading}.aqi)",
    "aqi_squares": square("{reading}.aqi"),
    "anomalous_count": "int({reading}.anomaly)",
    "high_risk_count": f"int({{reading}}.aqi > {HIGH_RISK_AQI})",
    "rising_count": "int({reading}.aqi_trend = 'RISING')",
    "falling_count": "int({reading}.aqi_trend = 'FALLING')",
}


def compute_time_rollups(scored: DataFrame) -> DataFrame:
    """Compute hourly and daily rollups per city and for the network. Network rows have an empty `city_key`.

    Readings are aggregated once by city and hour. The three coarser levels are rolled up from that result.
    """
    hourly = aggregate_by(
        with_columns(scored, pm25="IF(pm25 >= 0, pm25, NULL)"),
        ["city_key", f"{period_start(EVENT_TIME, HOUR)} AS hour"],
        readings="count(*)",
        aqi_total="sum(aqi)",
        lowest="min(aqi)",
        highest="max(aqi)",
        pm25_total="sum(pm25)",
        pm25_count="count(pm25)",
        score_total="sum(health_score)",
        anomalies="count_if(anomaly)",
    )
    grains = f"stack(2, 'HOUR', hour, 'DAY', {period_start('hour', DAY)}) AS (grain, period_start)"
    return aggregate_by(
        with_columns(
            hourly.selectExpr("*", grains), city_key="explode(array(city_key, ''))"
        ),
        ["grain", "period_start", "city_key"],
        reading_count="sum(readings)",
        avg_aqi="sum(aqi_total) / sum(readings)",
        min_aqi="min(lowest)",
        max_aqi="max(highest)",
        avg_pm25="try_divide(sum(pm25_total), sum(pm25_count))",
        avg_health_score="sum(score_total) / sum(readings)",
        anomaly_count="sum(anomalies)",
    )


def daily_rank_movement(readings: DataFrame) -> DataFrame:
    """Rank cities by daily mean health score (1 is the worst) and compute the day-over-day rank change."""
    group_keys = [f"{utc_date(EVENT_TIME)} AS record_date", "city_key"]
    daily = checkpoint(
        aggregate_by(readings, group_keys, avg_health_score="avg(health_score)")
    )
    ranked = Sequences.of(
        daily, ["record_date"], ["avg_health_score", "city_key"]
    ).number(daily, "city_rank")
    previous_day_window = "PARTITION BY city_key ORDER BY unix_date(record_date) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    with_previous = with_columns(
        ranked, previous_rank=f"max(city_rank) OVER ({previous_day_window})"
    )
    return with_columns(with_previous, rank_change="city_rank - previous_rank")


def build_report_timeline(
    signals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute network metrics at the end of each hour with arrivals, carrying forward cities with no new reading.

    Rather than building hourly snapshots, this computes the delta in each city's contribution for every hour in
    which it reports. A running sum over one row per hour then gives the totals.
    """
    hourly = aggregate_by(
        signals,
        ["city_key", f"{period_start('received_at', HOUR)} AS hour_start"],
        newest="max(struct(reading_id, aqi, anomaly, aqi_trend))",
    )
    window_prefix = (
        "PARTITION BY city_key ORDER BY hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    states = with_columns(
        hourly,
        new=f"max(newest) OVER ({window_prefix} CURRENT ROW)",
        old=f"max(newest) OVER ({window_prefix} 1 PRECEDING)",
    )
    deltas = aggregate_by(
        states,
        ["hour_start"],
        **{
            name: f"sum({template.format(reading='new')} - coalesce({template.format(reading='old')}, 0))"
            for name, template in _CONTRIBUTIONS.items()
        },
    )
    totals = with_columns(
        deltas,
        **{name: f"sum({name}) OVER (ORDER BY hour_start)" for name in _CONTRIBUTIONS},
    )
    return totals.where(f"city_count >= {settings.min_cities}").selectExpr(
        "hour_start",
        "city_count",
        "aqi_total / city_count AS avg_aqi",
        f"{population_stddev('city_count', 'aqi_total', 'aqi_squares')} AS aqi_spread",
        "anomalous_count",
        "high_risk_count",
        f"{IS_REGIONAL_EVENT} AS regional_event",
        f"{TREND_CONSENSUS} AS trend_consensus",
    )


def _build_observation_order(readings: DataFrame) -> tuple[DataFrame, Sequences]:
    aqi_readings = project(
        readings.where("aqi IS NOT NULL"),
        "city_key",
        "reading_id",
        "aqi",
        event_time=EVENT_TIME,
    )
    return aqi_readings, Sequences.of(
        aqi_readings, ["city_key"], ["event_time", "reading_id"]
    )


def pollution_episodes(readings: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Sessionise high-risk readings per city. A lower-risk reading or a gap over `max_gap_hours` ends an episode."""
    aqi_readings, time_order = _build_observation_order(readings)
    with_previous = time_order.look_back(
        aqi_readings, aqi_before=lag_value("aqi"), time_before=lag_value("event_time")
    )
    gap = micros_between("time_before", "event_time")
    is_same_episode = (
        f"aqi_before > {HIGH_RISK_AQI} AND {gap} <= {max_gap_hours * HOUR}"
    )
    high_risk = with_columns(
        with_previous.where(f"aqi > {HIGH_RISK_AQI}"),
        opener=f"IF({is_same_episode}, NULL, struct(event_time, reading_id))",
    )
    return aggregate_by(
        time_order.running(
            time_order.settled(high_risk), episode=RunningAggregate("max", "opener")
        ),
        ["episode.reading_id AS first_reading_id", "city_key"],
        started_at="min(event_time)",
        ended_at="max(event_time)",
        reading_count="count(*)",
        peak_aqi="max(aqi)",
        avg_aqi="avg(aqi)",
    )


def time_in_risk_level(readings: DataFrame, max_hold_hours: int = 3) -> DataFrame:
    """Sum seconds per city, day and risk level. Each reading applies until the next, capped at `max_hold_hours`."""
    aqi_readings, time_order = _build_observation_order(readings)
    intervals = with_columns(
        time_order.reversed().look_back(
            aqi_readings, next_time=lag_value("event_time")
        ),
        since="unix_micros(event_time)",
        until=f"least(unix_micros(next_time), unix_micros(event_time) + {max_hold_hours * HOUR})",
    )
    day_starts = f"sequence(since - pmod(since, {DAY}), until - 1, {DAY})"
    daily_intervals = with_columns(
        intervals.where("until > since"), midnight=f"explode({day_starts})"
    )
    return aggregate_by(
        with_columns(
            daily_intervals,
            record_date=utc_date("timestamp_micros(midnight)"),
            risk_level=scoring.risk_level("aqi"),
        ),
        ["city_key", "record_date", "risk_level"],
        seconds_held=f"sum(least(until, midnight + {DAY}) - greatest(since, midnight)) / {SECOND}",
    )
