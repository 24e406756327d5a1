"""Access to a directory of input tables and the derived views shared across queries."""

from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.times import EPOCH, timestamp_literal
from airshed.operators import (
    alerts,
    baselines,
    enrichment,
    geography,
    histories,
    network,
    readings,
)
from airshed.plans.checkpoints import checkpoint, written
from airshed.plans.frames import project
from airshed.plans.sequences import Sequences
from airshed.schemas import ALERT_RECORD_SCHEMA
from airshed.settings import DEFAULTS, Settings
from airshed.sources.inputs import read_input


class Archive:
    """Shared views of the input tables, built on first access and lazy unless documented as materialised."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._settings = settings

    def table(self, name: str) -> DataFrame:
        return read_input(self._spark, self._data_dir, name)

    @cached_property
    def now(self) -> datetime:
        """Arrival time of the latest reading, used as the current time."""
        micros = (
            self.table("readings")
            .selectExpr("unix_micros(max(received_at))")
            .first()[0]
        )
        return EPOCH + timedelta(microseconds=micros or 0)

    @cached_property
    def registry(self) -> DataFrame:
        return geography.city_registry(self.table("cities"))

    @cached_property
    def history(self) -> DataFrame:
        return baselines.clean_history(self.table("city_days"))

    @cached_property
    def baselines(self) -> DataFrame:
        return baselines.compute_city_baselines(self.history)

    @cached_property
    def keyed(self) -> DataFrame:
        """Raw readings keyed by city, excluding those without a city."""
        return readings.key_by_city(self.table("readings"))

    @cached_property
    def prepared(self) -> DataFrame:
        return readings.prepare_readings(self.table("readings"))

    @cached_property
    def arrival(self) -> Sequences:
        return readings.build_arrival_order(self.keyed)

    @cached_property
    def scored(self) -> DataFrame:
        return enrichment.score_readings(self.prepared, self._settings, self.arrival)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrichment.enrich_readings(
            self.prepared, self.baselines, self._settings, self.arrival
        )

    def enriched_once(self, *columns: str) -> DataFrame:
        """Materialise the given columns of `enriched` plus those required by the alert rules."""
        required_columns = dict.fromkeys(
            [*alerts.RULE_INPUT_COLUMNS, "aqi", "previous_aqi", "risk_level", *columns]
        )
        return written(project(self.enriched, *required_columns))

    def metrics_since(self, start: datetime) -> DataFrame:
        """Return metrics history rows starting from the lowest reading ID recorded at or after `start`."""
        start_sql = timestamp_literal(start)
        recent_df = self.keyed.where(
            f"observed_at >= {start_sql} OR observed_at IS NULL AND received_at >= {start_sql}"
        )
        if (first_id := recent_df.selectExpr("min(reading_id)").first()[0]) is None:
            return self.metrics.limit(0)
        enriched_df = enrichment.enrich_since(
            self.prepared, first_id, self.baselines, self._settings
        )
        return enrichment.with_record_time(enriched_df)

    @cached_property
    def metrics(self) -> DataFrame:
        """The rows of the metrics history."""
        return enrichment.with_record_time(self.enriched)

    @cached_property
    def stored_order(self) -> Sequences:
        """The row ordering of both histories, computed from their source readings."""
        return histories.stored_order(enrichment.with_record_time(self.keyed))

    def decisions(self, *extra_columns: str) -> DataFrame:
        """Return the raised alerts with `extra_columns` carried over from their readings."""
        return alerts.decide_alerts(
            self.enriched, self._settings, self.arrival, extra_columns
        )

    @cached_property
    def alerts(self) -> DataFrame:
        """The materialised rows of the alert history."""
        return checkpoint(
            project(
                alerts.build_alert_records(
                    self.decisions(*alerts.RECORD_INPUT_COLUMNS)
                ),
                *ALERT_RECORD_SCHEMA,
            )
        )

    @cached_property
    def conditions(self) -> DataFrame:
        """The latest reading per city, with health metrics but without rolling signals."""
        return enrichment.with_health(readings.latest_per_city(self.prepared))

    @cached_property
    def latest_scored(self) -> DataFrame:
        return enrichment.score_latest(self.prepared, self._settings)

    @cached_property
    def snapshot(self) -> DataFrame:
        """A materialised projection of `latest_scored` for the network views."""
        return checkpoint(project(self.latest_scored, *network.SNAPSHOT_SCHEMA))

    @cached_property
    def latest(self) -> DataFrame:
        """The latest enriched reading per city."""
        return enrichment.enrich_scored_readings(self.latest_scored, self.baselines)
