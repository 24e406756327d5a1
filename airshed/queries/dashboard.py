"""Queries for dashboard views and API requests."""

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs import lookups
from airshed.operators import comparisons, dashboard, enrichment, requests
from airshed.plans.actions import run_concurrently
from airshed.plans.checkpoints import checkpoint, new_scratch_path
from airshed.plans.frames import project
from airshed.plans.screening import filter_rejected
from airshed.queries.archive import Archive
from airshed.sources.inputs import read_input
from airshed.sources.stores import BaselineTable
from airshed.streaming.notifications import NotificationStores


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the current state of all cities into the dashboard's summary metrics."""
    archive = Archive(spark, data_dir)
    return dashboard.dashboard_summary(archive.conditions, archive.decisions())


def recent_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 readings per city, oldest first."""
    return project(
        enrichment.with_health(
            dashboard.get_recent_series(Archive(spark, data_dir).prepared)
        ),
        "reading_id",
        "city_key",
        "city_position",
        "observed_at",
        "aqi",
        "pm25",
        "pm10",
        "temperature",
        "humidity",
        "health_score",
        "risk_level",
    )


def aqi_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 AQI changes per city."""
    changes_df = dashboard.aqi_change_points(Archive(spark, data_dir).keyed)
    return changes_df.select(
        "reading_id", "city_key", "city_position", "received_at", "aqi"
    )


def trend_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each city's AQI history for charting, preserving peaks and troughs."""
    return dashboard.trend_chart_points(Archive(spark, data_dir).keyed)


def city_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate up to five plain-language insights per city."""
    return dashboard.build_city_insights(
        checkpoint(
            project(Archive(spark, data_dir).latest, *dashboard.INSIGHT_INPUT_COLUMNS)
        )
    )


def lookup_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all requests that look up a city's current state or baseline by name."""
    archive = Archive(spark, data_dir)
    return requests.lookup_cities(
        archive.table("api_requests"), archive.conditions, archive.baselines
    )


def stored_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the same requests as `lookup_cities` by reading the latest-state and baseline tables by city."""
    archive = Archive(spark, data_dir)
    base_path = new_scratch_path(spark, "lookups")
    latest = NotificationStores(spark, base_path).latest
    baselines = BaselineTable(spark, f"{base_path}/baselines")
    run_concurrently(
        spark,
        lambda: latest.replace(archive.latest),
        lambda: baselines.replace(archive.baselines),
    )
    return lookups.resolve_lookups(archive.table("api_requests"), latest, baselines)


def search_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and first match among reporting cities for each search request."""
    archive = Archive(spark, data_dir)
    reporting_cities_df = checkpoint(archive.keyed.select("city_key").distinct())
    return requests.search_cities(archive.table("api_requests"), reporting_cities_df)


def range_request_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise readings for the city and lookback period of each time-range request."""
    archive = Archive(spark, data_dir)
    return requests.summarise_range_requests(
        archive.table("api_requests"), archive.prepared
    )


def compare_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cities in each comparison request, flagging the best and worst."""
    archive = Archive(spark, data_dir)
    return comparisons.compare_cities(archive.table("api_requests"), archive.latest)


def best_worst_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per resolved comparison request with its city count, best city and worst city."""
    return comparisons.summarise_comparisons(compare_cities(spark, data_dir))


def rejected_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comparison requests rejected for having too few or too many cities."""
    validated_df = comparisons.validate_comparison_requests(
        read_input(spark, data_dir, "api_requests")
    )
    return filter_rejected(validated_df).select("request_id", "city_text", "reason")


def comparison_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the metric-by-city matrix and radar profile for each comparison request."""
    archive = Archive(spark, data_dir)
    return comparisons.build_comparison_matrix(
        archive.table("api_requests"), archive.conditions
    )


def comparison_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the radar chart table: one row per comparison request and axis, with cities pivoted into columns."""
    archive = Archive(spark, data_dir)
    return comparisons.comparison_profile(
        archive.table("api_requests"), archive.conditions
    )
