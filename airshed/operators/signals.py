"""Rolling AQI signals. Windows are row-based rather than time-based, and include the current row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airshed.functions.numbers import percent_change, round_half_even
from airshed.functions.text import literal
from airshed.functions.times import EVENT_TIME
from airshed.operators.readings import build_arrival_order
from airshed.plans.frames import with_columns, project, aggregate_by
from airshed.plans.sequences import Sequences, lag_value, rolling_aggregate
from airshed.schemas import ENRICHED_SCHEMA, select_fields
from airshed.settings import DEFAULTS, Settings

MIN_READINGS_FOR_AVERAGE = 3

# A trend requires the means of two consecutive TREND_SPAN-row windows to differ by more than TREND_MARGIN AQI points.
TREND_SPAN = 5
TREND_MARGIN = 5

# Schema of a reading with its published signals.
SIGNALS_SCHEMA = {
    **select_fields(
        ENRICHED_SCHEMA,
        "reading_id",
        "city_key",
        "aqi",
        "rolling_aqi_average",
        "anomaly",
    ),
    "rolling_delta_pct": "double",
    **select_fields(ENRICHED_SCHEMA, "aqi_trend", "aqi_time_change_pct"),
    "momentum": "bigint",
}

# Signal columns corrected by a backfill, keyed by short name.
CORRECTED_SIGNALS = {
    "average": "rolling_aqi_average",
    "trend": "aqi_trend",
    "anomaly": "anomaly",
}


def _rolling_average(total: str, count: str) -> str:
    return f"IF({count} >= {MIN_READINGS_FOR_AVERAGE}, {round_half_even(f'{total} / {count}')}, NULL)"


def _is_anomaly(average: str, multiplier: float) -> str:
    return f"coalesce({average} > 0 AND aqi > {average} * {literal(float(multiplier))}, false)"


def with_rolling_signals(
    readings: DataFrame,
    settings: Settings = DEFAULTS,
    arrival_order: Sequences | None = None,
) -> DataFrame:
    """Add rolling signals to each prepared reading, computed over its city's last `window_size` readings.

    Adds `rolling_aqi_average`, `anomaly`, `rolling_delta_pct`, `aqi_trend`, `aqi_time_change_pct`, `momentum`
    and `previous_aqi`. A signal is null (STABLE for the trend) if the window has too few readings to compute it.
    """
    window_size = settings.window_size
    window_exprs = {
        "_count": rolling_aggregate("count", "aqi", window_size),
        "_total": rolling_aggregate("sum", "aqi", window_size),
        "_one_span": rolling_aggregate("sum", "aqi", TREND_SPAN),
        "_two_spans": rolling_aggregate("sum", "aqi", 2 * TREND_SPAN),
        "_start_of_one": lag_value("aqi", TREND_SPAN - 1),
        "_start_of_two": lag_value("aqi", 2 * TREND_SPAN - 1),
    }
    has_two_spans = f"_count >= {2 * TREND_SPAN}"
    recent_avg = f"_one_span / {TREND_SPAN}"
    prior_avg = f"(_two_spans - _one_span) / {TREND_SPAN}"
    change_pct = round_half_even(percent_change("aqi", "_start_of_two"))
    windowed = with_columns(
        (arrival_order or build_arrival_order(readings)).look_back(
            readings, **window_exprs, previous_aqi=lag_value("aqi")
        ),
        rolling_aqi_average=_rolling_average("_total", "_count"),
        aqi_trend=f"""CASE
            WHEN {has_two_spans} AND {recent_avg} > {prior_avg} + {TREND_MARGIN} THEN 'RISING'
            WHEN {has_two_spans} AND {recent_avg} < {prior_avg} - {TREND_MARGIN} THEN 'FALLING'
            ELSE 'STABLE'
        END""",
        aqi_time_change_pct=f"IF({has_two_spans} AND _start_of_two > 0, {change_pct}, NULL)",
        momentum=f"IF(_count >= {TREND_SPAN}, bigint(aqi) - _start_of_one, NULL)",
    )
    return with_columns(
        windowed.drop(*window_exprs),
        anomaly=_is_anomaly("rolling_aqi_average", settings.anomaly_multiplier),
        rolling_delta_pct=f"IF(rolling_aqi_average > 0, {percent_change('aqi', 'rolling_aqi_average')}, 0D)",
    )


def anomaly_settings_sweep(
    readings: DataFrame,
    window_sizes: Sequence[int] = (5, 10, 20),
    multiplier_pcts: Sequence[int] = (120, 130, 150),
) -> DataFrame:
    """Count tested and anomalous readings per city for each window size and multiplier, in a single sorted pass."""
    window_exprs = {
        f"{agg}_{size}": rolling_aggregate(agg, "aqi", size)
        for size in window_sizes
        for agg in ("sum", "count")
    }
    averages = with_columns(
        build_arrival_order(readings).look_back(readings, **window_exprs),
        **{
            f"average_{size}": _rolling_average(f"sum_{size}", f"count_{size}")
            for size in window_sizes
        },
    )
    result_structs = ", ".join(
        f"""struct({size} AS window_size, {pct} AS multiplier_pct, count_if(average_{size} > 0) AS tested_count,
            count_if({_is_anomaly(f"average_{size}", pct / 100)}) AS anomaly_count)"""
        for size in window_sizes
        for pct in multiplier_pcts
    )
    return aggregate_by(
        averages, ["city_key"], results=f"array({result_structs})"
    ).selectExpr("city_key", "inline(results)")


def compute_event_time_corrections(
    signals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recompute each city's signals in event-time order and return old and new values for the readings that change."""
    stored = project(
        signals,
        "reading_id",
        "city_key",
        "aqi",
        event_time=EVENT_TIME,
        **{f"old_{name}": column for name, column in CORRECTED_SIGNALS.items()},
    )
    recomputed = with_rolling_signals(
        stored,
        settings,
        Sequences.of(stored, ["city_key"], ["event_time", "reading_id"]),
    )
    comparison = recomputed.withColumnsRenamed(
        {column: f"new_{name}" for name, column in CORRECTED_SIGNALS.items()}
    )
    changed = comparison.where(
        " OR ".join(
            f"old_{name} IS DISTINCT FROM new_{name}" for name in CORRECTED_SIGNALS
        )
    )
    columns = (
        f"{prefix}_{name}" for name in CORRECTED_SIGNALS for prefix in ("old", "new")
    )
    return project(changed, "reading_id", "city_key", *columns)


def apply_corrections(signals: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace stored signal values with the new values from `compute_event_time_corrections`."""
    fields = ", ".join(
        f"new_{name} AS {column}" for name, column in CORRECTED_SIGNALS.items()
    )
    joined = signals.join(
        project(corrections, "reading_id", fix=f"struct({fields})"),
        "reading_id",
        "left",
    )
    correction_exprs = {
        column: f"IF(fix IS NULL, {column}, fix.{column})"
        for column in CORRECTED_SIGNALS.values()
    }
    return with_columns(joined, **correction_exprs).drop("fix")
