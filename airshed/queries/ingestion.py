"""Ingestion and data quality queries for provider responses and raw messages."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.times import EVENT_TIME
from airshed.jobs.ingestion import Responses, ingest_and_publish
from airshed.operators import ingestion, quality
from airshed.plans.checkpoints import checkpoint, new_scratch_path
from airshed.plans.frames import with_columns, project, union_by_name
from airshed.queries.archive import Archive
from airshed.schemas import (
    GAS_FIELDS,
    MEASUREMENT_FIELDS,
    PARTICULATE_FIELDS,
    POSITION_FIELDS,
    WEATHER_FIELDS,
)
from airshed.sources import messages
from airshed.sources.inputs import read_input
from airshed.sources.responses import (
    SECONDARY_NUMERIC_FIELDS,
    parse_pollution,
    parse_secondary,
    parse_weather,
)
from airshed.sources.topics import FolderTopics, Router

POLL_READING_COLUMNS = (
    "reading_id AS poll_id",
    "city",
    "observed_at",
    *MEASUREMENT_FIELDS,
)


def flatten_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid weather responses into typed rows."""
    flat_df = ingestion.flatten_weather(read_input(spark, data_dir, "weather_polls"))
    return project(
        flat_df, "poll_id", "city", "fetched_at", *POSITION_FIELDS, *WEATHER_FIELDS
    )


def flatten_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid pollution responses and map the provider's level to an AQI."""
    flat_df = ingestion.flatten_pollution(
        read_input(spark, data_dir, "pollution_polls")
    )
    return project(
        flat_df,
        "poll_id",
        "city",
        "fetched_at",
        "aqi_level",
        "aqi",
        *PARTICULATE_FIELDS,
        *GAS_FIELDS,
    )


def flatten_secondary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each secondary-source fetch into a row. Empty or malformed responses yield null values."""
    return ingestion.flatten_secondary(read_input(spark, data_dir, "secondary_fetches"))


def merge_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the weather and pollution data for each poll, before validation."""
    return ingestion.merge_observations(
        flatten_weather(spark, data_dir), flatten_pollution(spark, data_dir)
    )


def attach_secondary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each poll to the latest secondary-source measurement for its location, if under five minutes old."""
    _, polls_df, secondary_df = Responses.read(spark, data_dir)
    joined_df = ingestion.attach_secondary(
        polls_df.drop("city", "body").distinct(), parse_secondary(secondary_df)
    )
    return joined_df.select("poll_id", "fetch_id", *SECONDARY_NUMERIC_FIELDS)


def signal_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each merged observation's quality based on completeness and plausibility."""
    scored_df = ingestion.with_signal_confidence(merge_observations(spark, data_dir))
    return scored_df.select(
        "poll_id", "fields_present", "signal_count", "signal_confidence"
    )


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each observation against the secondary source and return its deviation, status and confidence score."""
    weather_df, pollution_df, secondary_df = Responses.read(spark, data_dir)
    flat_pollution_df = checkpoint(ingestion.flatten_pollution(pollution_df))
    validated_df = ingestion.build_validated_observations(
        ingestion.flatten_weather(weather_df),
        flat_pollution_df,
        parse_secondary(secondary_df),
    )
    return validated_df.select(
        "poll_id", "source_deviation_pct", "validation_status", "data_confidence_score"
    )


def ingest_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion job on the landed responses and return the published readings."""
    topics = FolderTopics(spark, new_scratch_path(spark, "topics"))
    return project(
        ingest_and_publish(Responses.read(spark, data_dir), topics),
        *POLL_READING_COLUMNS,
    )


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and rejected polls per day and city, broken down by rejection reason."""
    weather_df, pollution_df, _ = Responses.read(spark, data_dir)
    return ingestion.poll_outcomes(
        ingestion.validate_polls(
            parse_weather(weather_df), parse_pollution(pollution_df)
        )
    )


def publish_and_read_back(
    records: DataFrame, router: Router, topic_names: Iterable[str]
) -> DataFrame:
    """Publish records to scratch topics and read back the messages in each topic."""
    topics = FolderTopics(
        records.sparkSession, new_scratch_path(records.sparkSession, "topics")
    )
    topics.publish_routed(records, router, "archive")
    return read_topic_messages(topics, topic_names)


def read_topic_messages(topics: FolderTopics, names: Iterable[str]) -> DataFrame:
    """Read all messages from the given topics, aliasing `message_id` as `reading_id`."""
    messages_df = union_by_name(
        *(with_columns(topics.read(name), topic=f"'{name}'") for name in names)
    )
    return messages_df.selectExpr(
        "message_id AS reading_id", "topic", "message_key", "payload"
    )


def route_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all readings as keyed JSON and return the messages in the raw topics."""
    return publish_and_read_back(
        read_input(spark, data_dir, "readings"),
        messages.route_readings,
        messages.READING_ROUTES,
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw messages, flagging malformed payloads rather than dropping them."""
    return messages.decode(read_input(spark, data_dir, "reading_messages")).drop(
        "received_at"
    )


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event time stored for each raw message and the rule used to derive it."""
    decoded_df = messages.decode(
        read_input(spark, data_dir, "reading_messages"), {"reported_time": "string"}
    )
    event_times_df = with_columns(
        messages.with_observed_time(decoded_df), recorded_at=EVENT_TIME
    )
    return event_times_df.select(
        "message_id", "reported_time", "recorded_at", "time_source"
    )


def feed_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise incomplete, implausible, late and duplicate readings per day and city."""
    return quality.feed_quality_daily(read_input(spark, data_dir, "readings"))


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the primary and secondary sources per city and pollutant."""
    return quality.source_agreement(Archive(spark, data_dir).prepared)
