"""Queries for alerts and the alert and metrics history tables."""

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs import exports, lookups, restatements
from airshed.jobs import histories as jobs
from airshed.jobs.baselines import IncrementalBaselines
from airshed.jobs.ingestion import Responses
from airshed.operators import alerts, enrichment, histories
from airshed.plans.checkpoints import new_scratch_path
from airshed.plans.frames import project, union_by_name
from airshed.queries.archive import Archive
from airshed.schemas import ALERT_RECORD_SCHEMA, CITY_DAY_SCHEMA, ENRICHED_SCHEMA
from airshed.sources.exports import read_exports
from airshed.sources.stores import Histories

_PANEL_COLUMNS = (
    "recorded_at",
    "alert_type",
    "alert_state",
    "risk_level",
    "aqi",
    "message",
)


def _new_histories(spark: SparkSession) -> Histories:
    return Histories(spark, new_scratch_path(spark, "histories"))


def risk_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's current and previous risk level with a recovery flag."""
    transitions_df = alerts.with_risk_transitions(
        enrichment.with_health(Archive(spark, data_dir).prepared)
    )
    return transitions_df.select(
        "reading_id", "city_key", "risk_level", "previous_risk", "recovered"
    )


def alert_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised by the readings, suppressing repeats within the cooldown."""
    return Archive(spark, data_dir).decisions()


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts into incidents, from the first warning to the recovery."""
    archive = Archive(spark, data_dir)
    return alerts.alert_incidents(archive.decisions("aqi"), archive.arrival)


def cooldown_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per city under alternative cooldown settings."""
    archive = Archive(spark, data_dir)
    return alerts.sweep_cooldowns(archive.enriched, arrival=archive.arrival)


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest network-wide and per-city alerts for the alert panels."""
    recent_df = histories.recent_alerts(
        Archive(spark, data_dir).alerts.select(
            "reading_id", "city_key", *_PANEL_COLUMNS
        )
    )
    return project(
        recent_df,
        "reading_id",
        "city_key",
        "network_position",
        "city_position",
        *_PANEL_COLUMNS,
    )


def urgent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all high-risk and severe alerts, ranked newest first."""
    urgent_df = histories.filter_alerts_by_risk(Archive(spark, data_dir).alerts)
    return project(
        urgent_df, "reading_id", "list_position", "city_key", *_PANEL_COLUMNS
    )


def stored_urgent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-risk and severe alerts from the alert history table, scanning only those partitions."""
    stores = _new_histories(spark)
    jobs.store_alerts(
        Archive(spark, data_dir).decisions(*alerts.RECORD_INPUT_COLUMNS), stores
    )
    return project(
        lookups.get_alerts_by_risk_level(stores),
        "reading_id",
        "list_position",
        "city_key",
        *_PANEL_COLUMNS,
    )


def update_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard feed: one update per reading and one message per alert, sequenced per city."""
    archive = Archive(spark, data_dir)
    enriched_df = archive.enriched_once(*ENRICHED_SCHEMA)
    alerts_df = alerts.build_alert_records(
        alerts.decide_alerts(enriched_df, arrival=archive.arrival)
    )
    feed_df = alerts.build_feed_messages(enriched_df, alerts_df, archive.arrival)
    return feed_df.select(
        "reading_id",
        "message_type",
        "city_key",
        "city",
        "city_position",
        "sent_at_ms",
        "payload",
    )


def write_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all enriched readings to the metrics history and return the table."""
    stores = _new_histories(spark)
    jobs.store_metrics(Archive(spark, data_dir).enriched, stores)
    return stores.metrics.read()


def write_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all alerts with their ID, state and final message to the alert history and return the table."""
    stores = _new_histories(spark)
    jobs.store_alerts(
        Archive(spark, data_dir).decisions(*alerts.RECORD_INPUT_COLUMNS), stores
    )
    return project(stores.alerts.read(), *ALERT_RECORD_SCHEMA)


def apply_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply seven-day retention to both histories as of the last arrival and report what is deleted and retained."""
    archive = Archive(spark, data_dir)
    stores = _new_histories(spark)
    jobs.analyse_archive(archive.table("readings"), archive.baselines, stores)
    return jobs.apply_retention(stores, archive.now)


def export_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily records for the days before the last arrival and read the files back."""
    archive = Archive(spark, data_dir)
    stores = _new_histories(spark)
    export_path = new_scratch_path(spark, "exports")
    jobs.store_metrics(archive.enriched, stores)
    exports.export_daily_history(stores, export_path, archive.now)
    return project(read_exports(spark, export_path), *CITY_DAY_SCHEMA)


def restate_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update baselines from the CSV exports, backfill the histories and report the corrected readings and alerts."""
    archive = Archive(spark, data_dir)
    stores = _new_histories(spark)
    baselines = IncrementalBaselines(spark, new_scratch_path(spark, "baselines"))
    baselines.load(archive.table("city_days"))
    jobs.analyse_archive(archive.table("readings"), baselines.table.read(), stores)
    snapshots = restatements.snapshot_histories(stores)
    baselines.add_exports(archive.table("history_files"))
    restatements.restate_histories(
        archive.table("readings"), baselines.table.read(), stores
    )
    return restatements.restatement_report(*snapshots, stores)


def replay_polls_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the landed provider responses and return the stored alerts."""
    stores = _new_histories(spark)
    jobs.replay_polls(
        Responses.read(spark, data_dir), Archive(spark, data_dir).baselines, stores
    )
    return project(
        stores.alerts.read().join(
            stores.metrics.read().select("reading_id", "validation_status"),
            "reading_id",
        ),
        "reading_id AS poll_id",
        "city_key",
        "recorded_at",
        "alert_type",
        "alert_state",
        "aqi",
        "risk_level",
        "health_score",
        "validation_status",
        "message",
    )


def history_range(
    spark: SparkSession, data_dir: str, time_range: str = "24h", city: str | None = None
) -> DataFrame:
    """Return per-city metrics for `time_range` up to the last arrival, newest first. Older readings are not enriched."""
    archive = Archive(spark, data_dir)
    recent_df = archive.metrics_since(histories.range_start(archive.now, time_range))
    return project(
        histories.history_range(
            recent_df, archive.now, time_range, city, order=archive.stored_order
        ),
        "reading_id",
        "city_key",
        "city_position",
        "recorded_at",
        "aqi",
        "pm25",
        "pm10",
        "rolling_aqi_average",
        "aqi_deviation_percent",
        "health_score",
        "risk_level",
    )


def newest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all metrics and alerts for each city, ranked by descending observation time."""
    archive = Archive(spark, data_dir)
    output_columns = (
        "reading_id",
        "city_key",
        "city_position",
        "recorded_at",
        "aqi",
        "health_score",
        "risk_level",
    )

    def rank_records(store_name: str, df: DataFrame) -> DataFrame:
        ranked_df = histories.newest_records(
            enrichment.with_record_time(df), order=archive.stored_order
        )
        return project(ranked_df, f"'{store_name}' AS store_name", *output_columns)

    extra_columns = ("observed_at", "aqi", "health_score", "risk_level")
    enriched_df = archive.enriched_once(*extra_columns)
    alerts_df = alerts.decide_alerts(
        enriched_df, arrival=archive.arrival, keep=extra_columns
    )
    return union_by_name(
        rank_records("metrics", enriched_df), rank_records("alerts", alerts_df)
    )


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the metrics and alert history records for each city."""
    archive = Archive(spark, data_dir)
    return histories.record_counts(archive.metrics, archive.decisions())
