"""Network-wide queries: current snapshots and time series."""

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs.reports import publish_report
from airshed.operators import enrichment, network, sketches, timelines
from airshed.plans.checkpoints import new_scratch_path
from airshed.plans.frames import project
from airshed.queries.archive import Archive
from airshed.schemas import ANALYTICS_FIELDS
from airshed.sources.topics import FolderTopics


def latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently received enriched reading for each city."""
    latest = Archive(spark, data_dir).latest
    return project(
        latest,
        "city_key",
        "reading_id",
        "city",
        "received_at",
        "observed_at",
        *ANALYTICS_FIELDS
    )


def city_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities by current health score, worst first."""
    return project(
        network.rank_cities(Archive(spark, data_dir).snapshot),
        "city_key",
        "city_rank",
        "city",
        "health_score",
        "aqi",
        "risk_level",
        "aqi_trend",
        "data_confidence_score",
    )


def spotlight_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-risk city and the most improved city."""
    return network.spotlight_cities(Archive(spark, data_dir).latest)


def moving_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per city whose AQI is currently rising or falling."""
    return network.find_moving_cities(Archive(spark, data_dir).latest_scored)


def co_moving_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of cities whose AQI is moving in the same direction."""
    return network.find_co_moving_pairs(Archive(spark, data_dir).snapshot)


def flagged_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomalous or high-risk cities that count toward a regional event."""
    return network.filter_flagged_cities(Archive(spark, data_dir).latest_scored)


def network_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network-wide averages, spread, counts and status indicators as one fixed-size row."""
    return network.compute_network_metrics(Archive(spark, data_dir).latest_scored)


def cross_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report from each city's latest reading, and publish it with the rankings."""
    snapshot = Archive(spark, data_dir).snapshot
    publish_report(
        snapshot, FolderTopics(spark, new_scratch_path(spark, "topics")), "archive"
    )
    return network.cross_city_report(snapshot)


def network_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text summary of the cross-city report."""
    return network.cross_city_report(Archive(spark, data_dir).snapshot).select(
        "insight"
    )


def network_report_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly report metrics, showing when regional events were active."""
    return timelines.build_report_timeline(Archive(spark, data_dir).scored)


def city_time_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly and daily aggregates, per city and network-wide."""
    return timelines.compute_time_rollups(Archive(spark, data_dir).scored)


def daily_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily city rankings with each city's day-over-day rank change."""
    return timelines.daily_rank_movement(
        enrichment.with_health(Archive(spark, data_dir).prepared)
    )


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's contiguous high-risk periods, with their duration and peak."""
    return timelines.pollution_episodes(Archive(spark, data_dir).keyed)


def time_in_risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time each city spent at each risk level per day."""
    return timelines.time_in_risk_level(Archive(spark, data_dir).keyed)


def approx_busiest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which cities account for at least one percent of all readings."""
    return sketches.busiest_cities(Archive(spark, data_dir).keyed)


def approx_pollutant_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AQI and particulate percentiles, per city and network-wide."""
    return sketches.pollutant_percentiles(Archive(spark, data_dir).keyed)


def approx_affected_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct cities reached each risk level per day and over the trailing week."""
    return sketches.affected_cities(Archive(spark, data_dir).prepared)
