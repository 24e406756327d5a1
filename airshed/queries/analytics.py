"""Queries for reading enrichment and derived signals."""

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs import corrections
from airshed.operators import enrichment, signals
from airshed.plans.checkpoints import new_scratch_path
from airshed.plans.frames import project
from airshed.queries.archive import Archive
from airshed.queries.ingestion import publish_and_read_back
from airshed.schemas import ENRICHED_SCHEMA
from airshed.sources import messages


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its baseline, trend, anomaly flag, health score, risk level and recommendation."""
    return project(Archive(spark, data_dir).enriched, *ENRICHED_SCHEMA)


def rolling_aqi_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AQI average, anomaly flag, trend, change and momentum over a ten-reading rolling window per city."""
    return project(Archive(spark, data_dir).scored, *signals.SIGNALS_SCHEMA)


def health_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's health score, penalties, risk level and primary risk driver."""
    health_df = enrichment.with_health(Archive(spark, data_dir).prepared)
    return project(
        health_df,
        "reading_id",
        *enrichment.PENALTY_COLUMNS,
        "health_score",
        "risk_level",
        "primary_driver"
    )


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert message comparing each reading with its baseline, recent trend and the secondary source."""
    return Archive(spark, data_dir).enriched.select("reading_id", "alert_message")


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a health recommendation for each reading, based on risk level and trend."""
    return enrichment.with_recommendation(Archive(spark, data_dir).scored).select(
        "reading_id", "recommendation"
    )


def alert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enriched readings that are above normal risk or flagged as anomalies."""
    return enrich_readings(spark, data_dir).where(messages.NEEDS_ATTENTION)


def route_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all enriched readings and return the messages in the enriched and alert-event topics."""
    return publish_and_read_back(
        Archive(spark, data_dir).enriched,
        messages.route_enriched,
        messages.ENRICHED_ROUTES,
    )


def anomaly_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies per city for each combination of window size and multiplier."""
    return signals.anomaly_settings_sweep(Archive(spark, data_dir).prepared)


def event_time_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored rolling signals in event-time order and return the corrections."""
    table = corrections.signal_table(spark, new_scratch_path(spark, "signals"))
    corrections.store_signals(Archive(spark, data_dir).scored, table)
    return corrections.correct_signals(table)
