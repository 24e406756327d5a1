"""Ingest landed provider responses and publish them as readings."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import ingestion
from airshed.plans.actions import run_concurrently
from airshed.plans.checkpoints import checkpoint
from airshed.plans.screening import log_outcomes
from airshed.sources.inputs import read_input
from airshed.sources.messages import route_readings
from airshed.sources.responses import parse_pollution, parse_secondary, parse_weather
from airshed.sources.topics import Topics


class Responses(NamedTuple):
    """The three landed feeds, as batch or streaming DataFrames. Each field is named after its input table."""

    weather_polls: DataFrame
    pollution_polls: DataFrame
    secondary_fetches: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> "Responses":
        return cls(
            *(read_input(spark, input_dir, table_name) for table_name in cls._fields)
        )


def ingest(responses: Responses) -> DataFrame:
    """Return validated readings for all complete polls and log counts of rejected polls by reason."""
    spark = responses.weather_polls.sparkSession
    weather, pollution = run_concurrently(
        spark,
        lambda: checkpoint(parse_weather(responses.weather_polls)),
        lambda: checkpoint(parse_pollution(responses.pollution_polls)),
    )
    observations = ingestion.build_validated_observations(
        ingestion.deduplicate_valid_responses(weather),
        ingestion.deduplicate_valid_responses(pollution),
        parse_secondary(responses.secondary_fetches),
    )
    readings, _ = run_concurrently(
        spark,
        lambda: checkpoint(ingestion.to_readings(observations)),
        lambda: log_outcomes(ingestion.validate_polls(weather, pollution), "Polls"),
    )
    return readings


def ingest_and_publish(
    responses: Responses, topics: Topics, run_id: str | None = None
) -> DataFrame:
    """Ingest, publish and return the readings. Schedulers pass their `run_id` to avoid duplicate delivery on retry."""
    readings = ingest(responses)
    topics.publish_routed(
        readings, route_readings, run_id or str(uuid.uuid4()), readings.count()
    )
    return readings
