"""Data quality metrics for the live feed, including agreement with the secondary source."""

from pyspark.sql import DataFrame

from airshed.functions.confidence import (
    CORE_MEASURES,
    PLAUSIBILITY_CHECKS,
    source_gap_pct,
)
from airshed.functions.numbers import is_finite
from airshed.functions.text import live_key
from airshed.functions.times import SECOND, micros_between, utc_date
from airshed.plans.frames import with_columns, project, aggregate_by
from airshed.schemas import PARTICULATE_FIELDS


def feed_quality_daily(readings: DataFrame, late_after_seconds: int = 300) -> DataFrame:
    """Count raw readings that are incomplete, implausible, late, missing a timestamp or resent, per day and city.

    The resend count is the number of readings with a city and observation time minus the first occurrence of each
    observation, so duplicates only need to be counted.
    """
    group_keys = ["arrival_date", "city_key"]
    keyed = with_columns(
        readings,
        arrival_date=utc_date("received_at"),
        city_key=f"coalesce({live_key('city')}, '')",
    )
    has_dedup_key = "city_key != '' AND observed_at IS NOT NULL"
    count_exprs = {
        "reading_count": "count(*)",
        "incomplete_count": f"count_if(NOT ({' AND '.join(map(is_finite, CORE_MEASURES))}))",
        "implausible_count": f"count_if(NOT ({' AND '.join(f'({check})' for check in PLAUSIBILITY_CHECKS)}))",
        "late_count": f"count_if({micros_between('observed_at', 'received_at')} > {late_after_seconds * SECOND})",
        "untimed_count": "count_if(observed_at IS NULL)",
    }
    observations = aggregate_by(
        keyed.where(has_dedup_key),
        ["city_key", "observed_at"],
        arrival_date="min_by(arrival_date, reading_id)",
    )
    daily = aggregate_by(
        keyed, group_keys, **count_exprs, copies=f"count_if({has_dedup_key})"
    ).join(
        aggregate_by(observations, group_keys, first_copies="count(*)"),
        group_keys,
        "left",
    )
    return project(
        daily,
        *group_keys,
        *count_exprs,
        resent_count="copies - coalesce(first_copies, 0)",
    )


def source_agreement(readings: DataFrame) -> DataFrame:
    """Compute error metrics between the secondary and primary sources per city and pollutant, from prepared readings."""
    stack_args = ", ".join(
        f"'{name}', {name}, open_aq_{name}" for name in PARTICULATE_FIELDS
    )
    pairs = readings.selectExpr(
        "city_key",
        f"stack({len(PARTICULATE_FIELDS)}, {stack_args}) AS (pollutant, own, other)",
    )
    return aggregate_by(
        pairs.where("own > 0 AND other IS NOT NULL"),
        ["city_key", "pollutant"],
        pair_count="count(*)",
        mean_primary="avg(own)",
        mean_secondary="avg(other)",
        mean_abs_error="avg(abs(other - own))",
        root_mean_square_error="sqrt(avg(pow(other - own, 2)))",
        mean_deviation_pct=f"avg({source_gap_pct('own', 'other')})",
    )
