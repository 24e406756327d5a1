"""Restate the history tables after baselines are rebuilt."""

from pyspark.sql import DataFrame

from airshed.operators.alerts import build_alert_records, decide_alerts
from airshed.operators.enrichment import enrich_readings, with_record_time
from airshed.operators.readings import build_arrival_order, prepare_readings
from airshed.plans.checkpoints import working_tables, written
from airshed.plans.frames import broadcast_if_small, project, union_by_name
from airshed.schemas import ENRICHED_SCHEMA
from airshed.settings import DEFAULTS, Settings
from airshed.sources.stores import Histories


def restate_histories(
    readings: DataFrame,
    baselines: DataFrame,
    histories: Histories,
    settings: Settings = DEFAULTS,
) -> None:
    """Recompute stored metrics and alerts for cities whose stored baseline differs from `baselines`.

    The alert cooldown has an unbounded lookback, so all raw `readings` for those cities are re-enriched. Only
    readings still in the metrics history are written, so expired rows are not reinserted. Metrics are rewritten last
    because their stale baselines identify the remaining work, which makes an interrupted run safe to retry.
    """
    for history in histories.by_name().values():
        history.restore()
    with working_tables(readings.sparkSession) as materialize:

        def prepare_join_keys(keys: DataFrame) -> DataFrame:
            materialized_keys = materialize(keys)
            return broadcast_if_small(materialized_keys, materialized_keys.count())

        stored_baselines = materialize(
            histories.metrics.read()
            .select("city_key", "record_date", "baseline_aqi")
            .distinct()
        )
        stale_baselines = stored_baselines.join(baselines, "city_key", "left").where(
            "baseline_aqi IS DISTINCT FROM average_aqi"
        )
        affected_cities = prepare_join_keys(
            stale_baselines.select("city_key").distinct()
        )
        if not (
            partitions := histories.metrics.partitions_of(
                stored_baselines.join(affected_cities, "city_key", "semi")
            )
        ):
            return

        affected_readings = prepare_readings(readings).join(
            affected_cities, "city_key", "semi"
        )
        arrival_order = build_arrival_order(affected_readings)
        enriched = materialize(
            project(
                enrich_readings(affected_readings, baselines, settings, arrival_order),
                *ENRICHED_SCHEMA,
                "previous_aqi",
            )
        )
        stored_ids = project(
            histories.metrics.read(partitions).join(
                affected_cities, "city_key", "semi"
            ),
            "reading_id",
            is_held="true",
        )
        all_ids = materialize(
            project(enriched, "reading_id", is_archived="true").join(
                stored_ids, "reading_id", "full"
            )
        )
        restated_ids = all_ids.where("is_held AND is_archived").select("reading_id")

        restated_alerts = build_alert_records(
            decide_alerts(enriched, settings, arrival_order).join(
                restated_ids, "reading_id", "semi"
            )
        )
        histories.alerts.rewrite(
            partitions,
            lambda existing: union_by_name(
                existing.join(restated_ids, "reading_id", "anti"), restated_alerts
            ),
            allow_bulk=True,
        )

        # The metrics table is large and wide. Filter by city and by the unmatched IDs on each side to avoid shuffling it.
        expired_ids = prepare_join_keys(
            all_ids.where("is_held IS NULL").select("reading_id")
        )
        unarchived_ids = prepare_join_keys(
            all_ids.where("is_archived IS NULL").select("reading_id")
        )

        def restate_metrics(existing: DataFrame) -> DataFrame:
            unaffected_metrics = existing.join(affected_cities, "city_key", "anti")
            unarchived_metrics = existing.join(
                affected_cities, "city_key", "semi"
            ).join(unarchived_ids, "reading_id", "semi")
            return union_by_name(
                unaffected_metrics,
                unarchived_metrics,
                with_record_time(enriched.join(expired_ids, "reading_id", "anti")),
            )

        histories.metrics.rewrite(partitions, restate_metrics, allow_bulk=True)


def snapshot_histories(histories: Histories) -> tuple[DataFrame, DataFrame]:
    """Snapshot the columns that `restatement_report` needs from both history tables."""
    metrics = histories.metrics.read()
    alerts = histories.alerts.read()
    return written(metrics.select("reading_id", "baseline_aqi")), written(
        alerts.select("reading_id")
    )


def restatement_report(
    old_metrics: DataFrame, old_alerts: DataFrame, histories: Histories
) -> DataFrame:
    """Return each stored reading whose baseline changed since the snapshot, with the change in its alert status."""
    old_baselines = project(old_metrics, "reading_id", old_baseline_aqi="baseline_aqi")
    changed_metrics = (
        histories.metrics.read()
        .join(old_baselines, "reading_id")
        .where("NOT baseline_aqi <=> old_baseline_aqi")
    )
    old_alert_flags = project(old_alerts, "reading_id", had_alert="true")
    alerts = histories.alerts.read().select("reading_id", "alert_type", "message")
    change_expr = "IF(had_alert, IF(alert_type IS NULL, 'WITHDRAWN', 'KEPT'), IF(alert_type IS NULL, 'NONE', 'ADDED'))"
    return project(
        changed_metrics.join(old_alert_flags, "reading_id", "left").join(
            alerts, "reading_id", "left"
        ),
        "reading_id",
        "city_key",
        "old_baseline_aqi",
        "baseline_aqi",
        "aqi_deviation_percent",
        "alert_message",
        f"{change_expr} AS alert_change",
        "alert_type",
        "message",
    )
