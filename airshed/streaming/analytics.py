"""Streaming jobs for rolling signals, enrichment and cross-city reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.scoring import PENALTIES
from airshed.jobs.reports import LATEST_READING_AGGREGATES, publish_materialized_report
from airshed.operators.enrichment import (
    enrich_scored_readings,
    score_latest,
    score_readings,
    with_record_time,
)
from airshed.operators.network import SNAPSHOT_SCHEMA
from airshed.operators.readings import build_arrival_order, prepare_readings
from airshed.operators.signals import SIGNALS_SCHEMA, with_rolling_signals
from airshed.plans.actions import run_concurrently
from airshed.plans.checkpoints import checkpoint_with_count
from airshed.plans.frames import with_columns, project, union_by_name
from airshed.plans.sequences import last_row_per_key
from airshed.settings import DEFAULTS, Settings
from airshed.sources.messages import decode_readings, route_enriched
from airshed.sources.reports import ReportMetadata
from airshed.sources.stores import RECORD_DATE_PARTITIONING, CityTable
from airshed.sources.tables import Table
from airshed.sources.topics import Topics
from airshed.streaming.baselines import RefreshingBaselines
from airshed.streaming.batches import (
    DEFAULT_TRIGGER,
    MicroBatch,
    Trigger,
    start_batches,
)
from airshed.streaming.state import IS_NEW_READING, with_city_windows

_REPORT_INPUT_COLUMNS = (
    "city_key",
    "reading_id",
    "received_at",
    "city",
    *PENALTIES,
    "data_confidence_score",
)


def open_live_signal_table(spark: SparkSession, path: str) -> Table:
    """Open the table of per-reading signals (`SIGNALS_SCHEMA`), partitioned by observation date."""
    return Table(
        spark,
        path,
        {**SIGNALS_SCHEMA, "record_date": "date"},
        ["reading_id"],
        RECORD_DATE_PARTITIONING,
        ["city_key"],
    )


def start_signals(
    readings: DataFrame,
    target: Table,
    folder: str,
    settings: Settings = DEFAULTS,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Compute rolling signals for a stream of raw readings and append them to `target`.

    No baselines are required. See `open_live_signal_table` for the target table.
    """

    def process_batch(batch: MicroBatch) -> None:
        signals = with_rolling_signals(
            batch.rows, settings, build_arrival_order(batch.rows, batch.count)
        )
        batch.append(target, signals.where(IS_NEW_READING))

    aqi_readings = with_record_time(prepare_readings(readings)).select(
        "reading_id", "city_key", "aqi", "record_date"
    )
    return start_batches(
        with_city_windows(aqi_readings, settings), process_batch, folder, trigger
    )


def start_analytics(
    messages: DataFrame,
    baselines: RefreshingBaselines,
    topics: Topics,
    folder: str,
    settings: Settings = DEFAULTS,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Enrich raw messages and publish the records, the alert events and one cross-city report per batch.

    Malformed messages are skipped, and a batch with no valid readings writes nothing.
    """
    spark = messages.sparkSession
    snapshot = CityTable(spark, f"{folder}/snapshot", SNAPSHOT_SCHEMA)

    def publish_records(batch: MicroBatch) -> None:
        arrival_order = build_arrival_order(batch.rows, batch.count)
        scored = score_readings(
            arrival_order.with_slices(batch.rows), settings, arrival_order
        ).where(IS_NEW_READING)
        topics.publish_routed(
            enrich_scored_readings(scored, baselines.current(), arrival_order),
            route_enriched,
            batch.name,
            batch.count,
        )

    def process_batch(batch: MicroBatch) -> None:
        run_concurrently(
            spark,
            lambda: _update_snapshot_and_publish_report(
                batch, snapshot, topics, settings
            ),
            lambda: publish_records(batch),
        )

    readings = prepare_readings(decode_readings(messages))
    return start_batches(
        with_city_windows(readings, settings), process_batch, folder, trigger
    )


def start_reports(
    readings: DataFrame,
    topics: Topics,
    folder: str,
    settings: Settings = DEFAULTS,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Publish only the cross-city report, covering all cities seen so far, for each batch with a valid raw reading."""
    snapshot = CityTable(readings.sparkSession, f"{folder}/snapshot", SNAPSHOT_SCHEMA)
    windowed = with_city_windows(
        project(prepare_readings(readings), *_REPORT_INPUT_COLUMNS), settings
    )
    return start_batches(
        windowed,
        lambda batch: _update_snapshot_and_publish_report(
            batch, snapshot, topics, settings
        ),
        folder,
        trigger,
    )


def _update_snapshot_and_publish_report(
    batch: MicroBatch, snapshot: CityTable, topics: Topics, settings: Settings
) -> None:
    """Upsert the batch's cities into the snapshot table and publish a report covering all cities."""
    scored = project(
        score_latest(project(batch.rows, *_REPORT_INPUT_COLUMNS), settings),
        *SNAPSHOT_SCHEMA,
    )
    snapshot.restore()
    combined = union_by_name(
        with_columns(snapshot.read(), is_new="false"),
        with_columns(scored, is_new="true"),
    )
    merged = last_row_per_key(combined, ["city_key"], ["is_new"])
    latest, city_count, (changed_partitions, *latest_reading_values) = (
        checkpoint_with_count(
            merged, snapshot.partition_set("is_new"), *LATEST_READING_AGGREGATES
        )
    )
    run_concurrently(
        latest.sparkSession,
        lambda: publish_materialized_report(
            latest,
            ReportMetadata(*latest_reading_values, city_count),
            topics,
            batch.name,
            settings,
        ),
        lambda: snapshot.rewrite(
            changed_partitions,
            lambda existing: snapshot.belonging_in(changed_partitions, latest),
        ),
    )
