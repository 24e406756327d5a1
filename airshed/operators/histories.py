"""Queries over the stored metrics and alert history tables."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from airshed.functions.scoring import URGENT_LEVELS
from airshed.functions.text import literal, is_in
from airshed.functions.times import timestamp_literal, utc_date
from airshed.operators.readings import get_latest_n_per_city
from airshed.plans.frames import with_columns, project, union_by_name, aggregate_by
from airshed.plans.sequences import Sequences, first_n_per_key

# Supported lookback ranges in hours, and the default for unrecognised values.
RANGE_HOURS = {"1h": 1, "6h": 6, "12h": 12, "24h": 24, "48h": 48, "7d": 168}
DEFAULT_RANGE_HOURS = 6

# Maximum number of alerts shown on the network and city panels.
NETWORK_ALERT_LIMIT = 100
CITY_ALERT_LIMIT = 20

_STORED_ORDER = ("recorded_at", "reading_id")


def of_city(df: DataFrame, city: str | None) -> DataFrame:
    """Filter rows by city name (case-insensitive). Return all rows if `city` is None."""
    return df if city is None else df.where(f"city_key = lower({literal(city)})")


def stored_order(history: DataFrame) -> Sequences:
    """Build the per-city ordering by observation time. Pass it as `order` to avoid recomputing it in each query."""
    return Sequences.of(history, ["city_key"], _STORED_ORDER)


def newest_records(
    history: DataFrame,
    city: str | None = None,
    limit: int | None = None,
    order: Sequences | None = None,
) -> DataFrame:
    """Return up to `limit` of the latest records per city, ranked by `city_position` (1 is the latest)."""
    records = of_city(history, city)
    if limit is not None:
        return first_n_per_key(
            records,
            ["city_key"],
            _STORED_ORDER,
            limit,
            "city_position",
            descending=True,
        )
    return (order or stored_order(records)).reversed().number(records, "city_position")


def range_start(now: datetime, time_range: str) -> datetime:
    return now - timedelta(
        hours=RANGE_HOURS.get(time_range.lower(), DEFAULT_RANGE_HOURS)
    )


def history_range(
    metrics: DataFrame,
    now: datetime,
    time_range: str = "6h",
    city: str | None = None,
    order: Sequences | None = None,
) -> DataFrame:
    """Apply `newest_records` to the inclusive time range ending at `now`, pruning partitions by date."""
    start = timestamp_literal(range_start(now, time_range))
    end = timestamp_literal(now)
    pruned = metrics.where(f"record_date BETWEEN {utc_date(start)} AND {utc_date(end)}")
    return newest_records(
        pruned.where(f"recorded_at BETWEEN {start} AND {end}"), city, order=order
    )


def filter_alerts_by_risk(
    alerts: DataFrame, levels: Sequence[str] = URGENT_LEVELS
) -> DataFrame:
    """Return alerts with the given risk levels, ranked network-wide by `list_position` (1 is the latest)."""
    filtered = alerts.where(is_in("risk_level", tuple(levels)))
    return (
        Sequences.of(filtered, [], _STORED_ORDER)
        .reversed()
        .number(filtered, "list_position")
    )


def get_latest_network_alerts(
    alerts: DataFrame, limit: int = NETWORK_ALERT_LIMIT
) -> DataFrame:
    """Return the most recently raised alerts across the network, ranked by `network_position`."""
    latest = alerts.orderBy(desc("reading_id")).limit(limit)
    return with_columns(
        latest, network_position="row_number() OVER (ORDER BY reading_id DESC)"
    )


def get_latest_city_alerts(
    alerts: DataFrame, limit: int = CITY_ALERT_LIMIT, city: str | None = None
) -> DataFrame:
    """Return the most recently raised alerts for each city, ranked by `city_position`."""
    return get_latest_n_per_city(of_city(alerts, city), limit).withColumnRenamed(
        "recency", "city_position"
    )


def recent_alerts(
    alerts: DataFrame,
    network_limit: int = NETWORK_ALERT_LIMIT,
    city_limit: int = CITY_ALERT_LIMIT,
) -> DataFrame:
    """Union and deduplicate the network and city panel alerts. A position is null if that panel omits the alert."""
    combined = union_by_name(
        get_latest_network_alerts(alerts, network_limit),
        get_latest_city_alerts(alerts, city_limit),
    )
    return aggregate_by(
        combined,
        alerts.columns,
        network_position="max(network_position)",
        city_position="int(max(city_position))",
    )


def record_counts(metrics: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count the stored metrics and alerts for each city."""
    records = union_by_name(
        project(metrics, "city_key", is_alert="false"),
        project(alerts, "city_key", is_alert="true"),
    )
    return aggregate_by(
        records,
        ["city_key"],
        metric_count="count_if(NOT is_alert)",
        alert_count="count_if(is_alert)",
    )


def build_retention_report(counts_before: DataFrame, retained: DataFrame) -> DataFrame:
    """Count the rows a cleanup removed and retained per `record_date`, given the original `rows_before` counts."""
    counts_after = aggregate_by(
        retained, ["record_date"], kept="count(*)", oldest="min(recorded_at)"
    )
    return project(
        counts_before.join(counts_after, "record_date", "left"),
        "record_date",
        "rows_before",
        rows_removed="rows_before - coalesce(kept, 0)",
        rows_kept="coalesce(kept, 0)",
        oldest_kept="oldest",
    )
