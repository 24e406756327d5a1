"""Clean and order live readings for analysis."""

from pyspark.sql import DataFrame

from airshed.functions.confidence import NOT_VALIDATED, normalised_confidence
from airshed.functions.numbers import finite
from airshed.functions.text import is_blank, live_key
from airshed.plans.frames import with_columns
from airshed.plans.sequences import Sequences, first_n_per_key
from airshed.schemas import MEASUREMENT_FIELDS

# Arrival order without skew handling. Only use it for tables where every city has few rows.
UNSLICED_ARRIVAL_ORDER = Sequences(("city_key",), ("reading_id",))


def key_by_city(readings: DataFrame) -> DataFrame:
    """Add `city_key` and drop readings with a null or blank city. Existing values are unchanged."""
    return with_columns(
        readings.where(f"NOT {is_blank('city')}"), city_key=live_key("city")
    )


def prepare_readings(readings: DataFrame) -> DataFrame:
    """Key readings by city and fill in defaults for scoring. A null AQI becomes 0, and NaN is treated as null."""
    cleaning_exprs = {
        name: finite(name)
        for name, dtype in MEASUREMENT_FIELDS.items()
        if dtype == "double"
    }
    cleaning_exprs["aqi"] = "coalesce(aqi, 0)"
    cleaning_exprs["validation_status"] = (
        f"IF(validation_status != '', validation_status, '{NOT_VALIDATED}')"
    )
    cleaning_exprs["data_confidence_score"] = normalised_confidence(
        "data_confidence_score"
    )
    return with_columns(key_by_city(readings), **cleaning_exprs)


def build_arrival_order(readings: DataFrame, row_count: int | None = None) -> Sequences:
    """Build the per-city ordering by log offset. Late and resent readings keep their arrival position.

    Pass the result to operators as `arrival_order` so that each does not have to recompute it.
    """
    return Sequences.of(readings, ["city_key"], ["reading_id"], row_count)


def get_latest_n_per_city(df: DataFrame, n: int) -> DataFrame:
    """Return the last `n` rows per city in arrival order, ranked by `recency` (1 is the latest)."""
    return first_n_per_key(
        df, ["city_key"], ["reading_id"], n, "recency", descending=True
    )


def latest_per_city(df: DataFrame) -> DataFrame:
    """Return the last row per city in arrival order, regardless of its age."""
    return get_latest_n_per_city(df, 1).drop("recency")
