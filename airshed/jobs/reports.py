"""Publish the cross-city report."""

from pyspark.sql import DataFrame

from airshed.operators.network import build_report_cities, build_report_header
from airshed.plans.checkpoints import checkpoint_with_count
from airshed.settings import DEFAULTS, Settings
from airshed.sources.reports import ReportMetadata, build_report_messages
from airshed.sources.topics import Topics

# Snapshot aggregates that populate the leading fields of `ReportMetadata`.
LATEST_READING_AGGREGATES = ("max(reading_id)", "unix_micros(max(received_at))")


def publish_report(
    snapshot: DataFrame, topics: Topics, delivery_id: str, settings: Settings = DEFAULTS
) -> None:
    """Publish the report header and city entries if the snapshot has at least `settings.min_cities` cities."""
    snapshot, city_count, aggregates = checkpoint_with_count(
        snapshot, *LATEST_READING_AGGREGATES
    )
    publish_materialized_report(
        snapshot, ReportMetadata(*aggregates, city_count), topics, delivery_id, settings
    )


def publish_materialized_report(
    snapshot: DataFrame,
    metadata: ReportMetadata,
    topics: Topics,
    delivery_id: str,
    settings: Settings,
) -> None:
    """Publish a report like `publish_report`, from a materialized snapshot and precomputed metadata."""
    if metadata.city_count >= settings.min_cities:
        header = build_report_header(snapshot, settings)
        entries = build_report_cities(snapshot, metadata.city_count)
        topics.publish(
            build_report_messages(header, entries, metadata),
            delivery_id,
            metadata.city_count + 1,
        )
