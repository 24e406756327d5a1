"""Streaming alerting and the tables that back the dashboard."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.times import EVENT_TIME, utc_date
from airshed.operators import alerts
from airshed.operators.dashboard import SERIES_LENGTH, SERIES_POINT_SCHEMA
from airshed.operators.enrichment import with_record_time
from airshed.operators.histories import NETWORK_ALERT_LIMIT
from airshed.operators.readings import build_arrival_order
from airshed.plans.actions import run_concurrently
from airshed.plans.checkpoints import CheckpointResult, checkpoint_with_count
from airshed.plans.frames import (
    broadcast_if_small,
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from airshed.schemas import ALERT_RECORD_SCHEMA, ENRICHED_SCHEMA, Schema
from airshed.settings import DEFAULTS, Settings
from airshed.sources.messages import decode_enriched
from airshed.sources.stores import CityTable, Histories
from airshed.sources.tables import Table, is_bulk_write
from airshed.streaming.batches import (
    DEFAULT_TRIGGER,
    MicroBatch,
    Trigger,
    start_batches,
)
from airshed.streaming.state import IS_NEW_READING, with_alert_state

# The timestamps whose dates partition the metrics history and the feed, respectively.
_RECORD_TIME_COLUMNS = (EVENT_TIME, "received_at")


class LatestRowsTable(CityTable):
    """A table that retains each city's latest `rows_per_city` rows by reading id, regardless of age."""

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, rows_per_city: int
    ):
        super().__init__(
            spark, path, schema, ["city_key"] if rows_per_city == 1 else ["reading_id"]
        )
        self._count = rows_per_city

    def offer(self, df: DataFrame, partitions: Collection[str] | None = None) -> None:
        """Merge rows into the table idempotently, keeping only the latest ones for each city.

        Pass the affected `partitions`, if known, to avoid an extra scan of `df`.
        """
        recency_window = "OVER (PARTITION BY city_key ORDER BY reading_id DESC)"

        def merge_latest_rows(existing: DataFrame) -> DataFrame:
            ranked = with_columns(
                union_by_name(existing, project(df, *self._schema)),
                recency=f"dense_rank() {recency_window}",
            )
            latest = with_columns(
                ranked.where(f"recency <= {self._count}"),
                before=f"lag(reading_id) {recency_window}",
            )
            return latest.where("reading_id IS DISTINCT FROM before")

        self.rewrite(
            self.partitions_of(df) if partitions is None else partitions,
            merge_latest_rows,
        )


class NotificationStores(Histories):
    """The two history tables, the dashboard feed, and the retention-exempt per-city state, series and recent alerts."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.latest = LatestRowsTable(spark, f"{folder}/latest", ENRICHED_SCHEMA, 1)
        self.series = LatestRowsTable(
            spark, f"{folder}/series", SERIES_POINT_SCHEMA, SERIES_LENGTH
        )
        # Retain the network-wide limit per city, since one city may have raised every alert on the network panel.
        self.recent_alerts = LatestRowsTable(
            spark, f"{folder}/recent_alerts", ALERT_RECORD_SCHEMA, NETWORK_ALERT_LIMIT
        )
        partitioning = {"day": utc_date("timestamp_millis(sent_at_ms)")}
        self.feed = Table(
            spark,
            f"{folder}/feed",
            alerts.FEED_SCHEMA,
            ["reading_id", "message_type"],
            partitioning,
        )

    def summary(self) -> DataFrame:
        """Return one row per city summarizing the history tables, the latest state and the feed."""
        history_stats = aggregate_by(
            self.metrics.read(),
            ["city_key"],
            stored_rows="count(*)",
            first_recorded_at="min(recorded_at)",
            last_recorded_at="max(recorded_at)",
        )
        latest_state = self.latest.read().selectExpr(
            "city_key",
            "reading_id AS latest_reading_id",
            "aqi",
            "health_score",
            "risk_level",
        )
        alert_stats = aggregate_by(
            self.alerts.read(),
            ["city_key"],
            alert_count="count(*)",
            last_alert_type="max_by(alert_type, reading_id)",
        )
        feed_stats = aggregate_by(self.feed.read(), ["city_key"], feed_count="count(*)")
        city_stats = (
            history_stats.join(latest_state, "city_key")
            .join(alert_stats, "city_key", "left")
            .join(feed_stats, "city_key")
        )
        return with_columns(city_stats, alert_count="coalesce(alert_count, 0)")


def start_alerts(
    enriched: DataFrame,
    target: Table,
    folder: str,
    settings: Settings = DEFAULTS,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Generate alerts from a stream of enriched rows and append them to an alert history table."""

    def process_batch(batch: MicroBatch) -> None:
        alert_records, alert_count, (partition_count,) = _build_alert_records(
            batch, settings, target.folder_count()
        )
        if alert_count:
            batch.append(
                target,
                alert_records,
                is_bulk_write(alert_records.sparkSession, alert_count, partition_count),
            )

    return start_batches(
        with_alert_state(project(enriched, *alerts.ALERT_INPUT_COLUMNS), settings),
        process_batch,
        folder,
        trigger,
    )


def start_notifications(
    messages: DataFrame,
    stores: NotificationStores,
    folder: str,
    settings: Settings = DEFAULTS,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Run `start_storing` on messages from the enriched topic. Null payloads and records without a city are skipped."""
    return start_storing(
        decode_enriched(messages), stores, folder, settings, trigger, is_costly=True
    )


def start_storing(
    enriched: DataFrame,
    stores: NotificationStores,
    folder: str,
    settings: Settings = DEFAULTS,
    trigger: Trigger = DEFAULT_TRIGGER,
    is_costly: bool = False,
) -> StreamingQuery:
    """Maintain history and latest state for a stream of enriched rows, raise alerts, and write the dashboard feed.

    Set `is_costly` if the rows are parsed or computed rather than just read; see `with_alert_state`.
    """
    spark = enriched.sparkSession

    def process_batch(batch: MicroBatch) -> None:
        records = batch.rows.where(IS_NEW_READING)
        latest_partitions, series_partitions, day_count = batch.figures
        is_bulk = is_bulk_write(stores.spark, batch.count, day_count)

        def write_alerts_and_feed() -> None:
            alert_aggregates = (
                stores.recent_alerts.partition_set(),
                stores.alerts.folder_count(),
            )
            alert_records, alert_count, (recent_alert_partitions, partition_count) = (
                _build_alert_records(batch, settings, *alert_aggregates)
            )
            writes = [
                lambda: batch.append(
                    stores.feed,
                    alerts.build_feed_messages(records, alert_records),
                    is_bulk,
                )
            ]
            if alert_count:
                writes.append(
                    lambda: stores.recent_alerts.offer(
                        alert_records, recent_alert_partitions
                    )
                )
                writes.append(
                    lambda: batch.append(
                        stores.alerts,
                        alert_records,
                        is_bulk_write(stores.spark, alert_count, partition_count),
                    )
                )
            run_concurrently(spark, *writes)

        run_concurrently(
            spark,
            write_alerts_and_feed,
            lambda: stores.latest.offer(
                _get_latest_records(records) if is_bulk else records, latest_partitions
            ),
            lambda: stores.series.offer(records, series_partitions),
            lambda: batch.append(stores.metrics, with_record_time(records), is_bulk),
        )

    stateful_stream = with_alert_state(
        enriched.drop("previous_aqi"), settings, is_costly
    )
    partition_aggregates = (
        f"{stores.latest.partition_set()} AS in_latest",
        f"{stores.series.partition_set()} AS in_series",
    )
    day_count_exprs = ", ".join(
        f"size(collect_set({utc_date(f'IF({IS_NEW_READING}, {time_column}, NULL)')}))"
        for time_column in _RECORD_TIME_COLUMNS
    )
    return start_batches(
        stateful_stream,
        process_batch,
        folder,
        trigger,
        figures=(*partition_aggregates, f"greatest({day_count_exprs}) AS days"),
    )


def _get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each city, using a semi join on its highest reading id.

    A window function would sort all records and shuffle one per city per task.
    """
    latest_ids, city_count, _ = checkpoint_with_count(
        aggregate_by(records, ["city_key"], reading_id="max(reading_id)").drop(
            "city_key"
        )
    )
    return records.join(
        broadcast_if_small(latest_ids, city_count), "reading_id", "semi"
    )


def _build_alert_records(
    batch: MicroBatch, settings: Settings, *figures: str
) -> CheckpointResult:
    """Build the alert records for a batch from `with_alert_state`.

    Each city's previous alert is included as its first candidate, so duplicates are suppressed across batches.
    """
    arrival_order = build_arrival_order(batch.rows, batch.count)
    previous_alerts = batch.rows.select(
        "city_key", "reading_id", "received_at", "fingerprint"
    ).dropna(subset="fingerprint")
    candidates = project(
        alerts.find_alert_candidates(batch.rows, arrival_order),
        *alerts.DECISION_COLUMNS,
        *alerts.RECORD_INPUT_COLUMNS,
    )
    deduplicated = alerts.suppress_duplicate_alerts(
        union_by_name(candidates, previous_alerts),
        arrival_order,
        [settings.cooldown_seconds],
    )
    return checkpoint_with_count(
        alerts.build_alert_records(deduplicated.where(IS_NEW_READING)), *figures
    )
