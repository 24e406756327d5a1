"""Daily history, the per-city baselines built from it, and baseline comparisons."""

from pyspark.sql import DataFrame

from airshed.functions import numbers
from airshed.functions.numbers import finite, is_finite, percent_change
from airshed.functions.text import (
    bucketize,
    display_name,
    history_key,
    is_blank,
    live_key,
    format_template,
    trim_whitespace,
)
from airshed.functions.times import EVENT_TIME, utc_date
from airshed.plans.frames import with_columns, project, union_by_name, aggregate_by
from airshed.plans.screening import filter_accepted, validate_rows
from airshed.plans.sequences import SLICE, Sequences, skew_join, last_row_per_key
from airshed.schemas import BASELINE_SCHEMA, DAILY_MEASURE_FIELDS

HISTORY_KEYS = ["city_key", "obs_date"]

# Partial aggregates that baselines are computed from. Totals from separate loads merge without loss of precision.
BASELINE_TOTALS_SCHEMA = {
    "city_key": "string",
    "min_aqi": "double",
    "max_aqi": "double",
    **{f"{measure}_total": numbers.EXACT_SUM_TYPE for measure in DAILY_MEASURE_FIELDS},
}

# Measures required in every history record and submitted observation.
REQUIRED_MEASURES = ("aqi", "pm25", "pm10")

# Observation risk levels, keyed by the maximum absolute percent deviation from the baseline.
DEVIATION_LEVELS = {20: "NORMAL", 50: "ELEVATED"}

# Message templates by risk level, as (above baseline, below baseline).
DEVIATION_MESSAGES = {
    "NORMAL": ("Environmental conditions are normal for {city}.",) * 2,
    "ELEVATED": (
        "AQI is {percent}% above baseline for {city}. Monitor the situation.",
        "AQI is {percent}% below baseline for {city}. Conditions improving.",
    ),
    "HIGH_RISK": (
        "ALERT: AQI is {percent}% above baseline for {city}. High pollution risk!",
        "NOTE: AQI is significantly below baseline. Unusual conditions detected.",
    ),
    "UNKNOWN": ("No baseline data available for {city}",) * 2,
}


def validate_history(records: DataFrame) -> DataFrame:
    """Add `city_key` and a validation `outcome` to daily records. Temperature and humidity are optional."""
    keyed = with_columns(
        records,
        city_key=history_key("city"),
        temperature=finite("temperature"),
        humidity=finite("humidity"),
    )
    rules = {
        "NO_CITY": f"""NOT {is_blank("substring_index(city, ',', 1)")} AND lower({trim_whitespace("city")}) != 'na'""",
        "NO_DATE": "obs_date IS NOT NULL",
        **{
            f"BAD_{measure.upper()}": f"{finite(measure)} >= 0"
            for measure in REQUIRED_MEASURES
        },
    }
    return validate_rows(keyed, rules)


def clean_history(records: DataFrame) -> DataFrame:
    """Return the valid daily records, with `city_key` in place of `city`. Duplicate rows and dates are retained."""
    return filter_accepted(validate_history(records)).drop("city")


def compute_baseline_totals(history: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate clean history into `BASELINE_TOTALS_SCHEMA`, grouped by city and any `extra_keys`."""
    totals = {
        f"{measure}_total": numbers.exact_sum(measure)
        for measure in DAILY_MEASURE_FIELDS
    }
    return aggregate_by(
        history,
        ["city_key", *extra_keys],
        min_aqi="min(aqi)",
        max_aqi="max(aqi)",
        **totals,
    )


def merge_totals(*partial_totals: DataFrame) -> DataFrame:
    """Merge several `compute_baseline_totals` results into one row per city."""
    totals = {
        f"{measure}_total": numbers.merge_exact_sums(f"{measure}_total")
        for measure in DAILY_MEASURE_FIELDS
    }
    return aggregate_by(
        union_by_name(*partial_totals),
        ["city_key"],
        min_aqi="min(min_aqi)",
        max_aqi="max(max_aqi)",
        **totals,
    )


def baselines_from_totals(totals: DataFrame) -> DataFrame:
    """Compute baselines from totals. The average defaults to 0 for a measure that a city never reported."""
    averages = {
        f"average_{measure}": f"coalesce({numbers.exact_mean_half_up(f'{measure}_total')}, 0D)"
        for measure in DAILY_MEASURE_FIELDS
    }
    return project(
        with_columns(
            totals,
            city=display_name("city_key"),
            record_count="aqi_total.count",
            **averages,
        ),
        *BASELINE_SCHEMA,
    )


def compute_city_baselines(history: DataFrame) -> DataFrame:
    """Compute each city's exact averages (rounded to one decimal place), AQI range and record count."""
    return baselines_from_totals(compute_baseline_totals(history))


def with_baseline(
    readings: DataFrame, baselines: DataFrame, arrival: Sequences
) -> DataFrame:
    """Add `baseline_aqi` and each reading's deviation from it, which is 0 unless the baseline is positive.

    `aqi_deviation_percent` is rounded; `baseline_delta_pct` is not. Baselines grow with the number of cities,
    so there is no broadcast hint and Spark decides based on their size. Skewed city keys are joined per slice
    of the `arrival` order.
    """
    averages = arrival.per_slice(
        project(baselines, "city_key", baseline_aqi="average_aqi")
    )
    join_keys = [key for key in ("city_key", SLICE) if key in averages.columns]
    joined = arrival.with_slices(readings).join(averages, join_keys, "left").drop(SLICE)
    compared = with_columns(
        joined,
        baseline_delta_pct=f"IF(baseline_aqi > 0, {percent_change('aqi', 'baseline_aqi')}, 0D)",
    )
    return with_columns(
        compared, aqi_deviation_percent=numbers.round_half_even("baseline_delta_pct")
    )


def validate_observations(observations: DataFrame) -> DataFrame:
    """Add a validation `outcome` to each submitted observation. A city and three finite measures are required."""
    measure_rules = {
        f"BAD_{measure.upper()}": is_finite(f"current_{measure}")
        for measure in REQUIRED_MEASURES
    }
    return validate_rows(
        observations, {"NO_CITY": f"NOT {is_blank('city')}", **measure_rules}
    )


def compare_with_baseline(observations: DataFrame, baselines: DataFrame) -> DataFrame:
    """Classify valid observations by absolute deviation from the baseline, so unusually clean air is flagged too.

    A city without a baseline gets risk level UNKNOWN and null for every measure.
    """
    valid = with_columns(
        filter_accepted(validate_observations(observations)), city_key=live_key("city")
    )
    averages = project(
        baselines,
        "city_key",
        **{f"baseline_{m}": f"average_{m}" for m in REQUIRED_MEASURES},
    )
    compared = with_columns(
        skew_join(valid, averages, ["city_key"], "observation_id", "left"),
        deviation=f"IF(baseline_aqi = 0, 0D, {percent_change('current_aqi', 'baseline_aqi')})",
        **{
            f"current_{m}": f"IF(baseline_aqi IS NULL, NULL, current_{m})"
            for m in REQUIRED_MEASURES
        },
    )
    classified = with_columns(
        compared,
        aqi_deviation_percent=numbers.round_half_up("deviation"),
        risk_level=f"coalesce({bucketize('abs(deviation)', '<=', DEVIATION_LEVELS, 'HIGH_RISK')}, 'UNKNOWN')",
        percent="format_string('%.1f', abs(deviation))",
    )
    when_clauses = " ".join(
        f"WHEN '{level}' THEN IF(deviation > 0, {format_template(above)}, {format_template(below)})"
        for level, (above, below) in DEVIATION_MESSAGES.items()
    )
    return project(
        classified,
        "observation_id",
        "city",
        "current_aqi",
        "baseline_aqi",
        "aqi_deviation_percent",
        "current_pm25",
        "baseline_pm25",
        "current_pm10",
        "baseline_pm10",
        "risk_level",
        alert_message=f"CASE risk_level {when_clauses} END",
    )


def deduplicate_export_records(records: DataFrame) -> DataFrame:
    """Return the most recently delivered valid export record for each city and date."""
    return last_row_per_key(
        clean_history(records), HISTORY_KEYS, ["file_id", "record_no"]
    ).drop("record_no")


def upsert_daily_history(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the existing history, replacing all rows with the same city and date.

    `change_type` records each row's origin: KEPT from the initial load, or UPDATED or INSERTED by the export in
    `file_id`. An update that is no newer than the existing record is ignored.
    """
    existing_days = aggregate_by(
        existing,
        HISTORY_KEYS,
        stored_file="max(file_id)",
        stored_change="max(change_type)",
    )
    newer = updates.join(existing_days, HISTORY_KEYS, "left").where(
        "stored_file IS NULL OR file_id > stored_file"
    )
    changes = with_columns(
        newer,
        change_type="IF(stored_change IN ('KEPT', 'UPDATED'), 'UPDATED', 'INSERTED')",
    )
    update_versions = project(updates, *HISTORY_KEYS, new_file="file_id")
    unchanged = existing.join(update_versions, HISTORY_KEYS, "left").where(
        "new_file IS NULL OR new_file <= file_id"
    )
    return project(union_by_name(unchanged, changes), *existing.columns)


def compute_seasonal_deviation(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each city's live daily mean AQI with its history for the same calendar month across all years."""
    join_keys = ["city_key", "month"]
    daily = aggregate_by(
        readings.where("aqi >= 0"),
        ["city_key", f"{utc_date(EVENT_TIME)} AS record_date"],
        avg_aqi="avg(aqi)",
    )
    histogram = aggregate_by(
        history, ["city_key", "month(obs_date) AS month", "aqi"], records="count(*)"
    )
    compared = aggregate_by(
        with_columns(daily, month="month(record_date)").join(
            histogram, join_keys, "left"
        ),
        ["city_key", "record_date", "avg_aqi"],
        season_count="coalesce(sum(records), 0)",
        season_aqi="sum(aqi * records) / sum(records)",
        share_below="sum(IF(aqi < avg_aqi, records, 0)) / sum(records)",
    )
    return with_columns(
        compared,
        deviation_pct=f"IF(season_aqi > 0, {percent_change('avg_aqi', 'season_aqi')}, NULL)",
    )
