"""Export stored metrics as daily history files, so live data outlives retention and can be used for baselines."""

from datetime import datetime

from pyspark.sql import DataFrame

from airshed.functions.numbers import exact_sum, exact_mean_half_up
from airshed.functions.text import history_key
from airshed.functions.times import timestamp_literal, utc_date
from airshed.plans.frames import project, aggregate_by
from airshed.schemas import DAILY_MEASURE_FIELDS
from airshed.sources.exports import read_exports, write_exports
from airshed.sources.files import StorageFolder
from airshed.sources.stores import Histories


def aggregate_daily_records(metrics: DataFrame, now: datetime) -> DataFrame:
    """Compute exact means per city and completed UTC day, identifying each city by its daily history key.

    Rows with an AQI of 0 are excluded because 0 may represent a missing value. Rows missing either particulate
    measurement are also excluded.
    """
    # The export format only supports four-digit years.
    is_completed_day = f"record_date >= DATE '0000-01-01' AND record_date < {utc_date(timestamp_literal(now))}"
    valid_metrics = metrics.where(
        f"{is_completed_day} AND aqi > 0 AND pm25 >= 0 AND pm10 >= 0"
    )
    sum_exprs = {
        measure: exact_sum(f"double({measure})") for measure in DAILY_MEASURE_FIELDS
    }
    daily_totals = aggregate_by(
        valid_metrics,
        [f"{history_key('city_key')} AS city", "record_date AS obs_date"],
        **sum_exprs,
    )
    mean_exprs = {
        measure: exact_mean_half_up(measure) for measure in DAILY_MEASURE_FIELDS
    }
    return project(
        daily_totals.where("city NOT IN ('', 'na')"), "city", "obs_date", **mean_exprs
    )


def export_daily_history(histories: Histories, target: str, now: datetime) -> None:
    """Append the output of `aggregate_daily_records` to a CSV directory, skipping records already exported.

    Each (city, day) is exported once and never updated, since retention may later delete some of its source rows.
    """
    records = aggregate_daily_records(histories.metrics.read(), now)
    if StorageFolder(records.sparkSession, target).exists(""):
        records = records.join(
            read_exports(records.sparkSession, target), ["city", "obs_date"], "anti"
        )
    write_exports(records, target)
